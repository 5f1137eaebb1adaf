"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots. Near duplicates have similar signatures,
so each vector is added to the posting lists of its first few pivots. Two vectors in a list are candidates
if their signatures share enough pivots, and candidates are verified by exact cosine similarity. Identical
vectors are indexed once, long lists are compared in tiles, and each tile returns a spanning forest with
link counts instead of all matching pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, first
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tallywell.llm.arrays import overlap_counts
from tallywell.llm.links import FOREST_SCHEMA, build_link_forest, summarize_links
from tallywell.llm.vectors import (
    DIGEST,
    get_count_and_dimension,
    find_nearest_points,
    read_vectors,
    sample_rows,
    l2_normalize,
)
from tallywell.operators.partitioning import (
    checkpoint_frame,
    top_n_per_key,
    repartition_across_cores,
)

PIVOT_BATCH_SIZE = 256


@dataclass(frozen=True)
class PivotSettings:
    """Configuration for the pivot index.

    A signature has ``described`` pivots, and the vector is indexed under the first ``posted`` of them.
    Candidates share at least ``min_shared`` pivots. Pivots are selected from a sample of
    ``posted * sqrt(n)`` vectors, which balances signature cost against comparison cost, capped at
    ``max_pivots``. ``tile_rows`` only affects task size.
    """

    described: int = 16
    posted: int = 6
    min_shared: int = 5
    max_pivots: int = 65_536
    tile_rows: int = 512
    seed: int = 0


def embedding_components(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Link the index's candidate pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether ``vec_id`` equals
    ``component_id``). Identical vectors are always linked.

    Null, zero and non-finite vectors are never linked, and shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. Rows with a null id are dropped, and other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    rows = top_n_per_key(
        read_vectors(vectors, id_column, vector_column), ["id"], [desc("vector")]
    )
    rows = checkpoint_frame(
        rows.selectExpr(
            "*",
            f"if(vector IS NULL, struct(id AS low, id AS high), {DIGEST}) AS digest",
        )
    )
    nodes = checkpoint_frame(
        rows.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    members = rows.join(
        nodes.selectExpr("digest", "id AS node", "copies"), "digest", "left"
    ).selectExpr(
        "id AS vec_id", "coalesce(node, id) AS node", "coalesce(copies, 1) AS copies"
    )
    components = summarize_links(
        members, _build_link_forests(nodes.drop("digest"), threshold, settings)
    )
    return components.withColumn("kept", col("vec_id") == col("component_id"))


def select_spaced_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily select sampled unit vectors more than twice the threshold angle from all earlier pivots.

    Without this spacing, a large cluster of near duplicates would supply many pivots, and its members
    would rank them inconsistently.
    """
    max_similarity = min(2 * threshold**2 - 1, 1 - 1e-9)
    pivots = sample[:0]
    for start in range(0, len(sample), PIVOT_BATCH_SIZE):
        batch = sample[start : start + PIVOT_BATCH_SIZE]
        is_eligible = (
            find_nearest_points(batch, pivots, 1)[1][:, 0] < max_similarity
            if len(pivots)
            else np.ones(len(batch), bool)
        )
        conflicts = batch @ batch.T >= max_similarity
        for i in range(1, len(batch)):
            is_eligible[i] &= not (conflicts[i, :i] & is_eligible[:i]).any()
        pivots = np.concatenate([pivots, batch[is_eligible]])
    return pivots


def _build_link_forests(
    nodes: DataFrame, threshold: float, settings: PivotSettings
) -> DataFrame:
    count, dim = get_count_and_dimension(nodes)
    sample_size = min(
        math.ceil(settings.posted * math.sqrt(count)), settings.max_pivots
    )
    _, sample = sample_rows(nodes, count, dim, sample_size, settings.seed)
    pivots = nodes.sparkSession.sparkContext.broadcast(
        select_spaced_pivots(sample, threshold)
    )

    def add_nearest_pivots(batches):
        for batch in batches:
            nearest, _ = find_nearest_points(
                l2_normalize(batch["vector"], dim), pivots.value, settings.described
            )
            offsets = np.arange(len(nearest) + 1) * nearest.shape[1]
            yield batch.append_column(
                "pivots", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    schema = StructType(list(nodes.schema)).add("pivots", ArrayType(IntegerType()))
    with_pivots = checkpoint_frame(nodes.mapInArrow(add_nearest_pivots, schema))
    postings = with_pivots.selectExpr(
        "*", f"explode(slice(pivots, 1, {settings.posted})) AS pivot"
    )
    tiles_per_list = postings.groupBy("pivot").agg(
        ceil(F.count("*") / settings.tile_rows).alias("tiles")
    )
    tiled_postings = (
        postings.join(broadcast(tiles_per_list), "pivot")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (tiles, other)",
            "least(tile, other) AS left_tile",
            "greatest(tile, other) AS right_tile",
        )
    )
    keys = ["pivot", "left_tile", "right_tile"]
    grouped = repartition_across_cores(tiled_postings, keys).groupBy(*keys)
    return grouped.applyInArrow(
        lambda members: _verify_candidate_pairs(members, dim, threshold, settings),
        FOREST_SCHEMA,
    )


def _verify_candidate_pairs(
    members: pa.Table, dim: int, threshold: float, settings: PivotSettings
) -> pa.Table:
    """Return the link forest for two tiles of a posting list.

    A pair that shares several lists is counted only in the lowest-numbered one.
    """
    left, right = (
        members["tile"].to_numpy() == members[side].to_numpy()
        for side in ("left_tile", "right_tile")
    )
    pivots = (
        members["pivots"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
    )
    columns = np.unique(pivots, return_inverse=True)[1]
    rows, rank = np.indices(pivots.shape)
    is_lower_list = (rank < settings.posted) & (pivots < members["pivot"][0].as_py())
    shared_counts = overlap_counts(rows.ravel(), columns.ravel(), left, right)
    shares_lower_list = (
        overlap_counts(rows[is_lower_list], columns[is_lower_list], left, right) > 0
    )

    a, b = np.nonzero(
        (shared_counts >= min(settings.min_shared, pivots.shape[1]))
        & ~shares_lower_list
    )
    a = np.flatnonzero(left)[a]
    b = np.flatnonzero(right)[b]
    is_canonical = (a < b) | ~right[a]
    (left_rows, a), (right_rows, b) = np.unique(
        a[is_canonical], return_inverse=True
    ), np.unique(b[is_canonical], return_inverse=True)
    cosines = (
        l2_normalize(members["vector"].take(left_rows), dim)
        @ l2_normalize(members["vector"].take(right_rows), dim).T
    )
    is_linked = cosines[a, b] >= threshold
    return build_link_forest(
        members["id"].to_numpy(),
        members["copies"].to_numpy(),
        left_rows[a[is_linked]],
        right_rows[b[is_linked]],
    )
