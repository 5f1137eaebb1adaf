"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Each vector is assigned to the list of its nearest centroid, and vectors near a boundary are replicated to
several lists. A query searches the centroid graph and probes the lists whose centroid distance is within
a ratio of the nearest centroid's. The required search width depends on the data, so it is calibrated by
measuring recall against brute force.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, dense_rank, desc, expr
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tallywell.llm.arrays import lengths_to_offsets
from tallywell.llm.centroids import CentroidGraph, fit_balanced_centroids
from tallywell.llm.vectors import (
    DIGEST,
    PRODUCT_CELLS,
    get_count_and_dimension,
    read_vectors,
    sample_rows,
    l2_normalize,
)
from tallywell.operators.partitioning import (
    checkpoint_frame,
    top_n_per_key,
    repartition_across_cores,
)
from tallywell.sources.inputs import create_local_frame

# Rounding in a matrix product varies by position, so candidates this close to the top-k cutoff are rescored.
ROUNDING_TOLERANCE = 1e-12
INITIAL_BEAM_WIDTH = 8

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the posting list index.

    Centroids are fitted on at most ``sample_rows`` vectors, with one centroid per ``list_rows`` vectors up
    to ``max_lists``. A list's vectors or queries are split when they exceed ``task_rows``, and all splits
    are searched. Recall is measured on at most ``calibration_queries`` queries.
    """

    list_rows: int = 128
    max_lists: int = 16_384
    sample_rows: int = 65_536
    replicas: int = 8
    boundary_ratio: float = 1.5
    task_rows: int = 4096
    target_recall: float = 0.97
    calibration_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class ProbeSettings:
    """Beam width of the centroid search, maximum distance ratio to probe, and the measured recall."""

    beam: int
    ratio: float
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> tuple[DataFrame, ProbeSettings]:
    """Return the approximate ``k`` nearest neighbours of each query, and the probe settings used.

    The DataFrame has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine
    similarity in double precision. A query never matches its own id, and ties go to the smaller id.

    Null, zero and non-finite vectors and rows with a null id are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the greatest vector. A query with fewer than ``k`` candidates
    returns all of them. Other columns are ignored, and empty inputs produce an empty result.
    """
    vectors, queries = (
        top_n_per_key(
            read_vectors(df, id_column, vector_column).dropna(),
            ["id"],
            [desc("vector")],
        )
        for df in (vectors, queries)
    )
    # Identical vectors tie, so their k + 1 smallest ids are enough, even if one is the query's own id.
    vectors = checkpoint_frame(top_n_per_key(vectors, [expr(DIGEST)], ["id"], k + 1))
    queries = checkpoint_frame(queries)
    (n_vectors, dim), (n_queries, query_dim) = get_count_and_dimension(
        vectors
    ), get_count_and_dimension(queries)
    if not n_vectors or not n_queries:
        return _rank_matches(
            create_local_frame(vectors.sparkSession, [], _MATCH_SCHEMA), k
        ), ProbeSettings(0, 1.0, 1.0)
    dim = max(dim, query_dim)

    _, sample = sample_rows(
        vectors, n_vectors, dim, settings.sample_rows, settings.seed
    )
    n_lists = min(
        math.ceil(n_vectors / settings.list_rows), settings.max_lists, len(sample)
    )
    graph = CentroidGraph.over(fit_balanced_centroids(sample, n_lists))
    calibration_ids, calibration_vectors = sample_rows(
        queries, n_queries, dim, settings.calibration_queries, settings.seed
    )
    probe_settings = _calibrate_probing(
        graph, vectors, calibration_ids, calibration_vectors, k, settings
    )

    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)
    postings, list_sizes = _assign_posting_lists(
        vectors,
        dim,
        n_lists,
        lambda unit_vectors: broadcast_graph.value.assign(
            unit_vectors, settings.replicas, settings.boundary_ratio
        ),
    )
    probes, probe_counts = _assign_posting_lists(
        queries,
        dim,
        n_lists,
        lambda unit_vectors: _select_probe_lists(
            broadcast_graph.value, unit_vectors, probe_settings, list_sizes, k
        ),
    )
    vector_splits, query_splits = (
        np.maximum(-(-counts // settings.task_rows), 1).tolist()
        for counts in (list_sizes, probe_counts)
    )
    splits = create_local_frame(
        vectors.sparkSession,
        zip(range(n_lists), vector_splits, query_splits),
        "list int, shard int, lane int",
    )

    def search_shard(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_ids = query_table["id"].to_numpy()
        ids = vector_table["id"].to_numpy()
        unit_queries = l2_normalize(query_table["vector"], dim)
        unit_vectors = l2_normalize(vector_table["vector"], dim)
        query_idx, vector_idx, score = _find_top_k(
            query_ids, unit_queries, ids, unit_vectors, k
        )
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[vector_idx],
                "score": score,
            }
        )

    tasks = _group_by_task(probes, splits, "lane", "shard").cogroup(
        _group_by_task(postings, splits, "shard", "lane")
    )
    return (
        _rank_matches(tasks.applyInArrow(search_shard, _MATCH_SCHEMA), k),
        probe_settings,
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query.

    Replicas produce duplicate pairs with the same score; a dense rank lets matches be pruned before the shuffle.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _assign_posting_lists(
    vectors: DataFrame,
    dim: int,
    n_lists: int,
    select_lists: Callable[[np.ndarray], np.ndarray],
) -> tuple[DataFrame, np.ndarray]:
    """Add a ``lists`` column with each vector's posting lists, and count the vectors per list."""

    def add_lists_column(batches):
        for batch in batches:
            list_ids = select_lists(l2_normalize(batch["vector"], dim))
            is_assigned = list_ids >= 0
            column = pa.ListArray.from_arrays(
                lengths_to_offsets(is_assigned.sum(axis=1)),
                list_ids[is_assigned].astype(np.int32),
            )
            yield batch.append_column("lists", column)

    schema = StructType(list(vectors.schema)).add("lists", ArrayType(IntegerType()))
    assigned_df = checkpoint_frame(vectors.mapInArrow(add_lists_column, schema))
    counts = (
        assigned_df.selectExpr("explode(lists) AS list")
        .groupBy("list")
        .count()
        .toArrow()
    )
    return assigned_df, np.bincount(
        counts["list"].to_numpy(), counts["count"].to_numpy(), n_lists
    ).astype(np.int64)


def _select_probe_lists(
    graph: CentroidGraph,
    unit_vectors: np.ndarray,
    probe_settings: ProbeSettings,
    list_sizes: np.ndarray,
    k: int,
) -> np.ndarray:
    """Select each query's lists within the distance ratio, adding fallbacks if none is sure to hold ``k`` other vectors."""
    list_ids, ratios = graph.search(unit_vectors, probe_settings.beam)
    probed = np.where(ratios <= probe_settings.ratio, list_ids, -1)
    needs_fallback = ~((probed >= 0) & (list_sizes[list_ids] > k)).any(axis=1)
    fallback_lists = (
        np.array([list_sizes.argmax()])
        if list_sizes.max() > k
        else np.flatnonzero(list_sizes)
    )
    is_new = ~(probed[:, :, None] == fallback_lists).any(axis=1)
    return np.hstack(
        [probed, np.where(needs_fallback[:, None] & is_new, fallback_lists, -1)]
    )


def _group_by_task(
    assigned_df: DataFrame, splits: DataFrame, salt_column: str, replica_column: str
):
    """Group rows by list, shard and lane.

    Each row is hashed to one ``salt_column`` value and replicated across all ``replica_column`` values.
    """
    rows = assigned_df.selectExpr("id", "vector", "explode(lists) AS list").join(
        broadcast(splits), "list"
    )
    split_exprs = [
        f"int(pmod(xxhash64(id), {salt_column})) AS {salt_column}",
        f"explode(sequence(0, {replica_column} - 1)) AS {replica_column}",
    ]
    keys = ["list", "shard", "lane"]
    return repartition_across_cores(
        rows.selectExpr("id", "vector", "list", *split_exprs), keys
    ).groupBy(*keys)


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return (query index, vector index, cosine) for each query's top ``k`` vectors, excluding self-matches."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = max(PRODUCT_CELLS // max(len(ids), 1), 1)
    for start in range(0, len(queries) if len(ids) else 0, batch_size):
        is_candidate = query_ids[start : start + batch_size, None] != ids
        similarities = np.where(
            is_candidate, queries[start : start + batch_size] @ unit_vectors.T, -np.inf
        )
        cutoff = np.partition(similarities, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        query_idx, vector_idx = np.nonzero(
            is_candidate & (similarities >= cutoff[:, None] - ROUNDING_TOLERANCE)
        )
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * unit_vectors.shape[1] // PRODUCT_CELLS + 1,
        )
        score = np.concatenate(
            [
                (
                    queries[start + query_idx[chunk]] * unit_vectors[vector_idx[chunk]]
                ).sum(axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort((ids[vector_idx], -score, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        parts.append((start + query_idx[order], vector_idx[order], score[order]))
    return [np.concatenate(column) for column in zip(*parts)]


def _calibrate_probing(
    graph: CentroidGraph,
    vectors: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    settings: IndexSettings,
) -> ProbeSettings:
    """Find the narrowest probe settings that reach the target recall on the given queries."""
    dim = queries.shape[1]

    def brute_force_top_k(batches):
        top_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*top_batches, batch]).combine_chunks()
            unit_vectors = l2_normalize(table["vector"], dim)
            query_idx, vector_idx, score = _find_top_k(
                query_ids, queries, table["id"].to_numpy(), unit_vectors, k
            )
            top_batches = table.take(np.unique(vector_idx)).to_batches()
        if top_batches:
            yield from table.take(vector_idx).append_column(
                "query", [query_idx]
            ).append_column("score", [score]).to_batches()

    schema = (
        StructType(list(vectors.schema)).add("query", "long").add("score", "double")
    )
    ground_truth = top_n_per_key(
        vectors.mapInArrow(brute_force_top_k, schema),
        ["query"],
        [desc("score"), "id"],
        k,
    ).toArrow()
    if not len(ground_truth):
        return ProbeSettings(INITIAL_BEAM_WIDTH, 1.0, 1.0)
    query_indices = ground_truth["query"].to_numpy()
    neighbour_lists = graph.assign(
        l2_normalize(ground_truth["vector"], dim),
        settings.replicas,
        settings.boundary_ratio,
    )

    # Allow the beam search up to half of the recall loss budget; the ratio cutoff uses the rest.
    beam = INITIAL_BEAM_WIDTH
    while True:
        ratio_by_list = np.full((len(queries), len(graph.centroids) + 1), np.inf)
        np.put_along_axis(ratio_by_list, *graph.search(queries, beam), axis=1)
        required_ratios = ratio_by_list[query_indices[:, None], neighbour_lists].min(
            axis=1
        )
        if np.isfinite(required_ratios).mean() >= (
            1 + settings.target_recall
        ) / 2 or beam >= len(graph.centroids):
            ratio = np.quantile(
                required_ratios, settings.target_recall, method="inverted_cdf"
            ) * (1 + ROUNDING_TOLERANCE)
            return ProbeSettings(
                beam, float(ratio), float((required_ratios <= ratio).mean())
            )
        beam += beam // 2
