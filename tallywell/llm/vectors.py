"""Shared helpers for reading, normalizing, sampling and searching embeddings in the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywell.functions.sql import is_finite, project, quote
from tallywell.llm.frames import bounded_sample
from tallywell.session import configure_session

# 128-bit content hash; identical vectors have the same digest.
DIGEST = "struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high)"
PRODUCT_CELLS = 2**21


def read_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping null ids. Vectors that are all zero or not entirely finite become null."""
    configure_session(df.sparkSession)
    vector = quote(vector_column)
    is_valid = f"forall({vector}, x -> {is_finite('x')} <=> true) AND exists({vector}, x -> x <> 0)"
    columns = {
        "id": f"bigint({quote(id_column)})",
        "vector": f"if({is_valid}, {vector}, NULL)",
    }
    return project(df, derived=columns).filter("id IS NOT NULL")


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension."""
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(max(array_size(vector)), 1)").first()
    )


def l2_normalize(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, zero-padding shorter ones to ``dimension``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring huge or tiny components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def sample_rows(
    vectors: DataFrame, num_rows: int, dimension: int, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and unit vectors for up to ``limit`` rows, in a random order that depends only on the ids and seed."""
    sample = bounded_sample(
        vectors.select("id", "vector"), "id", num_rows, limit, seed
    ).toArrow()
    return sample["id"].to_numpy(), l2_normalize(sample["vector"], dimension)


def find_nearest_points(
    unit_vectors: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each unit vector's ``k`` nearest points, nearest first."""
    k = min(k, len(points))
    indices = np.empty((len(unit_vectors), k), np.int32)
    cosines = np.empty((len(unit_vectors), k))
    batch_size = max(PRODUCT_CELLS // len(points), 1)
    for start in range(0, len(unit_vectors), batch_size):
        scores = unit_vectors[start : start + batch_size] @ points.T
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_k = np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(scores, top_k, 1), axis=1), 1
        )
        indices[start : start + batch_size], cosines[start : start + batch_size] = (
            top_k,
            np.take_along_axis(scores, top_k, 1),
        )
    return indices, cosines
