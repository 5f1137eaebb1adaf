"""Spatial partitioning of vectors into cells of bounded size, so that nearby points are processed in the same task.

Points have the columns ``group``, ``id`` and ``vector``. Each group is partitioned independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from tallywell.functions.sql import extend
from tallywell.operators.partitioning import collect_at_most
from tallywell.operators.vectors import as_matrix
from tallywell.sources.inputs import create_local_frame
from tallywell.sources.state import from_json, to_json

CELL_ROWS = 8192
MAX_TASK_ROWS = 131_072
MAX_CELLS = 8192
MAX_GROUPS = 10_000
_SAMPLE_ROWS_PER_CELL = 32


@dataclass(frozen=True)
class CellTree:
    """An array-backed k-d tree. Leaves (cells) point to themselves, and a right child is stored at ``left + 1``."""

    left: np.ndarray
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, cell_rows: int, min_rows: int) -> "CellTree":
        """Split near the median of the highest-variance axis until cells fit ``cell_rows`` or can't be split."""
        left = []
        axes = []
        thresholds = []
        queue = [np.arange(len(sample))]
        for node, indices in enumerate(queue):
            split = (
                _find_balanced_split(sample[indices], min_rows)
                if len(indices) > cell_rows
                else None
            )
            axis, threshold = split or (0, np.inf)
            left.append(len(queue) if split else node)
            axes.append(axis)
            thresholds.append(threshold)
            if split:
                queue += [
                    indices[sample[indices, axis] <= threshold],
                    indices[sample[indices, axis] > threshold],
                ]
        return cls(np.array(left), np.array(axes), np.array(thresholds))

    @property
    def is_divided(self) -> bool:
        return len(self.left) > 1

    def cell_of(self, x: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(x), np.intp)
        indices = np.arange(len(x))
        while (self.left[nodes] != nodes).any():
            nodes = self.left[nodes] + (x[indices, self.axis[nodes]] > self.cut[nodes])
        return nodes


def build_cell_trees(
    points_df: DataFrame, cell_rows: int = CELL_ROWS, min_rows: int = 1
) -> dict[int, CellTree]:
    """Build a k-d tree per group from a bounded sample.

    Every cell has at least ``min_rows`` points unless its group is smaller. The total cell count is limited
    to a small multiple of ``MAX_CELLS``, so larger inputs produce larger cells.
    """
    group_sizes = dict(
        collect_at_most(
            points_df.groupBy("group").count(), MAX_GROUPS, "groups of points"
        )
    )
    cell_rows = max(cell_rows, math.ceil(sum(group_sizes.values()) / MAX_CELLS))
    trees = dict.fromkeys(group_sizes, CellTree.grow(np.empty((0, 1)), 1, 1))
    if large_groups := [
        group for group, size in group_sizes.items() if size > cell_rows
    ]:
        samples_per_cell = min(cell_rows, max(_SAMPLE_ROWS_PER_CELL, 4 * min_rows))
        sample_df = points_df.filter(col("group").isin(large_groups)).filter(
            f"pmod(xxhash64(id), {cell_rows}) < {samples_per_cell}"
        )

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree = CellTree.grow(
                as_matrix(sample.sort_by("id")["vector"]),
                samples_per_cell,
                max(min_rows, samples_per_cell // 8),
            )
            return pa.table({"group": sample["group"][:1], "tree": [to_json(tree)]})

        trees_df = (
            sample_df.select("group", "id", "vector")
            .groupBy("group")
            .applyInArrow(fit_tree, "group int, tree string")
        )
        trees |= {
            group: from_json(tree_json) for group, tree_json in trees_df.collect()
        }
    return trees


def with_cells(points_df: DataFrame, trees: dict[int, CellTree]) -> DataFrame:
    """Add a ``cell`` column that assigns each point to a leaf of its group's tree."""
    split_trees = {group: tree for group, tree in trees.items() if tree.is_divided}
    if not split_trees:
        return extend(points_df, {"cell": "0"})

    @arrow_udf("int")
    def assign_cells(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        group_ids = groups.to_numpy()
        x = as_matrix(vectors)
        cell_ids = np.zeros(len(groups), np.int32)
        for group_id in split_trees.keys() & set(np.unique(group_ids)):
            cell_ids[group_ids == group_id] = split_trees[group_id].cell_of(
                x[group_ids == group_id]
            )
        return pa.array(cell_ids)

    return points_df.withColumn("cell", assign_cells("group", "vector"))


def count_rows_per_cell(assigned_df: DataFrame) -> dict[tuple[int, int], int]:
    """Collect row counts by group and cell. The result size is bounded by the number of tree leaves."""
    return {
        (group, cell): size
        for group, cell, size in assigned_df.groupBy("group", "cell").count().collect()
    }


def salt_cells(
    df: DataFrame,
    cell_sizes: dict[tuple[int, int], int],
    rows_per_salt: int,
    salt_col: str,
    replicate: bool = False,
) -> DataFrame:
    """Salt oversized cells so each bucket fits in a task. A row gets one salt, or every salt with ``replicate``."""
    salt_counts = [
        (*cell, math.ceil(size / rows_per_salt))
        for cell, size in cell_sizes.items()
        if size > rows_per_salt
    ]
    if not salt_counts:
        return extend(df, {salt_col: "0"})
    salt_counts_df = broadcast(
        create_local_frame(
            df.sparkSession, salt_counts, "group int, cell int, _parts int"
        )
    )
    num_salts = "coalesce(_parts, 1)"
    salt_expr = (
        f"explode(sequence(0, {num_salts} - 1))"
        if replicate
        else f"int(pmod(xxhash64(id, 1), {num_salts}))"
    )
    return extend(
        df.join(salt_counts_df, ["group", "cell"], "left"), {salt_col: salt_expr}
    ).drop("_parts")


def bisect_rows(x: np.ndarray, max_rows: int) -> Iterator[np.ndarray]:
    """Bisect rows along the highest-variance axis within a task, yielding arrays of at most ``max_rows`` indices."""
    stack = [np.arange(len(x))]
    while stack:
        indices = stack.pop()
        if len(indices) <= max_rows:
            yield np.sort(indices)
        else:
            split_axis = x[indices].var(axis=0).argmax()
            stack += np.array_split(
                indices[np.argsort(x[indices, split_axis], kind="stable")], 2
            )


def _find_balanced_split(x: np.ndarray, min_rows: int) -> tuple[int, float] | None:
    for axis in np.argsort(-x.var(axis=0), kind="stable"):
        sorted_values = np.sort(x[:, axis])
        candidates = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
        if len(
            candidates := candidates[
                (candidates >= min_rows) & (candidates <= len(x) - min_rows)
            ]
        ):
            return (
                axis,
                sorted_values[candidates[np.abs(2 * candidates - len(x)).argmin()] - 1],
            )
    return None
