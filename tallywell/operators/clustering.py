"""Distributed exemplar clustering and nearest-centre assignment."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywell.functions.sql import (
    aggregate,
    all_finite,
    array_of,
    extend,
    project,
    quote,
)
from tallywell.operators import cells
from tallywell.operators.affinity import SETTLED_SHARE, Clusters, condense, turned
from tallywell.operators.neighbours import closest_rows, nearest_neighbours
from tallywell.operators.partitioning import checkpoint_frame, repartition_across_cores
from tallywell.operators.vectors import as_list_array, as_matrix, map_features

DAMPING = 0.7
MAX_BROADCAST_CENTRES = 4096
_PAIRING_SAMPLE_ROWS = 65_536
# ``vector`` determines a cluster's cell in the next iteration; ``point`` holds its exemplar's original coordinates.
_CLUSTER_SCHEMA = "id bigint, point array<double>, weight double, mean array<double>, vector array<double>"


def find_exemplars(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    damping: float = DAMPING,
    cell_rows: int = cells.CELL_ROWS // 2,
) -> DataFrame:
    """Select rows as cluster centres and return their ``exemplar_id`` and features. The cluster count is inferred.

    The objective is the sum of squared distances to the nearest exemplar, plus a per-exemplar penalty equal
    to the median squared pairwise distance. Every distinct row starts as its own cluster. Each iteration
    partitions the space differently and merges the clusters within each cell in parallel, until the cost
    stops decreasing.
    """
    vectors_df = project(
        df,
        derived={
            "group": "0",
            "id": f"bigint({quote(key)})",
            "vector": array_of(features),
        },
    )
    penalty = median_squared_distance(vectors_df)
    points_df = aggregate(
        vectors_df, ["group", "vector"], {"id": "min(id)", "weight": "double(count(*))"}
    )
    clusters_df = extend(
        checkpoint_frame(points_df), {"point": "vector", "mean": "vector"}
    )
    for iteration in count(1):
        trees = cells.build_cell_trees(clusters_df, cell_rows)
        assigned_df = cells.with_cells(clusters_df, trees)
        cell_sizes = cells.count_rows_per_cell(assigned_df)
        salted_df = cells.salt_cells(
            assigned_df, cell_sizes, cells.MAX_TASK_ROWS, "shard"
        )
        clusters_df = extend(
            checkpoint_frame(
                _merge_clusters_per_cell(salted_df, penalty, damping, iteration)
            ),
            {"group": "0"},
        )
        if sum(
            cell_sizes.values()
        ) <= cell_rows or clusters_df.count() > SETTLED_SHARE * sum(
            cell_sizes.values()
        ):
            break
    coordinates = {name: f"point[{i}]" for i, name in enumerate(features)}
    return project(clusters_df, derived={"exemplar_id": "id", **coordinates})


def median_squared_distance(vectors_df: DataFrame) -> float:
    """Estimate the median squared pairwise distance by pairing each ``vector`` with the next in hash order."""
    window_spec = f"PARTITION BY pmod(xxhash64(id, 1), {1 + vectors_df.count() // _PAIRING_SAMPLE_ROWS}) ORDER BY xxhash64(id, 2)"
    pairs_df = vectors_df.selectExpr(
        "vector", f"lead(vector) OVER ({window_spec}) AS other"
    )
    squared_distance = "reduce(zip_with(vector, other, (a, b) -> (a - b) * (a - b)), 0D, (total, square) -> total + square)"
    return pairs_df.selectExpr(
        f"coalesce(approx_percentile({squared_distance}, 0.5), 0)"
    ).first()[0]


def with_nearest_centre(
    df: DataFrame,
    centres_df: DataFrame,
    features: Sequence[str],
    key: str,
    passthrough_cols: Sequence[str] = (),
    max_broadcast: int = MAX_BROADCAST_CENTRES,
) -> DataFrame:
    """Return the key and passthrough columns with the nearest centre's ``exemplar_id`` and ``distance``.

    Both are null for rows with a non-finite feature. Ties go to the smallest ID. Up to ``max_broadcast``
    centres are broadcast; larger sets use a distributed nearest-neighbour search.
    """
    reference_df = project(
        centres_df,
        derived={
            "group": "0",
            "id": "exemplar_id",
            "label": "0",
            "vector": array_of(features),
        },
    )
    local_centres = reference_df.limit(max_broadcast + 1).toArrow().sort_by("id")
    if not 0 < len(local_centres) <= max_broadcast:
        queries_df = project(
            df.filter(all_finite(features)),
            derived={"group": "0", "id": quote(key), "vector": array_of(features)},
        )
        neighbours_df = nearest_neighbours(reference_df, queries_df, 1)
        nearest = project(
            neighbours_df,
            derived={key: "id", "exemplar_id": "neighbour_id", "distance": "distance"},
        )
        return project(df, [key, *passthrough_cols]).join(nearest, key, "left")
    ids = local_centres["id"].to_numpy()
    vectors = as_matrix(local_centres["vector"])

    def nearest(x: np.ndarray) -> list[pa.Array]:
        is_missing = ~np.isfinite(x).all(axis=1)
        squared_distances, indices = closest_rows(
            np.where(is_missing[:, None], 0, x), vectors, 1
        )
        return [
            pa.array(values[:, 0], mask=is_missing)
            for values in (ids[indices], np.sqrt(squared_distances))
        ]

    return map_features(
        df,
        features,
        nearest,
        "exemplar_id bigint, distance double",
        [key, *passthrough_cols],
    )


def _merge_clusters_per_cell(
    salted_df: DataFrame, penalty: float, damping: float, iteration: int
) -> DataFrame:
    def merge_clusters(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        weights = shard["weight"].to_numpy()
        merged = condense(
            Clusters(ids, as_matrix(shard["point"]), weights, as_matrix(shard["mean"])),
            penalty,
            damping,
        )
        matrices = {
            "point": merged.points,
            "mean": merged.means,
            "vector": turned(merged.points, iteration),
        }
        list_arrays = {name: as_list_array(matrix) for name, matrix in matrices.items()}
        return pa.table({"id": merged.ids, "weight": merged.weights, **list_arrays})

    return (
        repartition_across_cores(salted_df, ["cell", "shard"])
        .groupBy("cell", "shard")
        .applyInArrow(merge_clusters, _CLUSTER_SCHEMA)
    )
