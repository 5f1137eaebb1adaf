"""A tree ensemble as flat arrays, small enough to travel with every task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from tallywell.operators.vectors import iter_chunk_slices

_TRAVERSAL_BATCH_CELLS = 2**14
# Testing whole columns beats walking if there are this many rows, and trees have at most this many nodes.
_SWEEP_ROWS = 4096
_SWEEP_NODES = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees. The output is the sum of the reached leaves' ``value`` rows.

    A row goes ``left`` if its feature is at most the threshold, to ``default`` if it is NaN, and
    otherwise ``right``. At a leaf all three point to the leaf itself.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    default: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def join(cls, parts: Sequence["TreeEnsemble"]) -> "TreeEnsemble":
        """One ensemble whose output is the sum of the parts' outputs."""
        starts = np.cumsum([0, *(len(part.left) for part in parts)])

        def joined(name: str) -> np.ndarray:
            is_pointer = name in ("roots", "left", "right", "default")
            return np.concatenate(
                [
                    getattr(part, name) + start * is_pointer
                    for part, start in zip(parts, starts)
                ]
            )

        return cls(*(joined(field.name) for field in fields(cls)))

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The inner nodes, grouped by depth."""
        levels, nodes = [], self.roots
        while len(inner := nodes[~self.is_leaf[nodes]]):
            levels.append(inner)
            nodes = np.r_[self.left[inner], self.right[inner]]
        return levels

    @cached_property
    def expectations(self) -> np.ndarray:
        """Each node's value: its own at a leaf, else its children's mean weighted by cover."""
        value = self.value.copy()
        for nodes in reversed(self.levels):
            left, right = self.left[nodes], self.right[nodes]
            share = (self.cover[left] / (self.cover[left] + self.cover[right]))[:, None]
            value[nodes] = share * value[left] + (1 - share) * value[right]
        return value

    @property
    def expected_output(self) -> np.ndarray:
        return self.expectations[self.roots].sum(axis=0)

    def walk(self, x: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """For one chunk of rows after the other: the nodes they are at on every level, as trees by rows."""
        children = np.stack([self.left, self.right, self.default], axis=1).ravel()
        cells = x.ravel(order="F")
        column_starts = self.feature.astype(np.intp) * len(x)
        has_gaps = x.dtype.kind == "f" and np.isnan(cells).any()
        for rows in iter_chunk_slices(
            len(x), _TRAVERSAL_BATCH_CELLS // len(self.roots)
        ):
            numbers = np.arange(*rows.indices(len(x)))
            path = [self.roots[:, None].repeat(len(numbers), axis=1)]
            for _ in self.levels:
                nodes = path[-1]
                tested = cells.take(column_starts.take(nodes) + numbers)
                branch = 3 * nodes + (tested > self.threshold.take(nodes))
                path.append(
                    children.take(branch + 2 * np.isnan(tested) if has_gaps else branch)
                )
            yield rows, path

    def leaf_entries(self, x: np.ndarray, per_node: np.ndarray) -> np.ndarray:
        """Trees by rows: the entry of ``per_node`` for the leaf that the row reaches."""
        if self._suits_sweep(x):
            return np.array(
                [
                    per_node.take(nodes).take(reached)
                    for nodes, reached in self._sweep(x)
                ]
            )
        return np.hstack([per_node.take(path[-1]) for _, path in self.walk(x)])

    def output(self, x: np.ndarray) -> np.ndarray:
        """Rows by outputs. A running sum adds the trees in order, so equal rows get exactly equal outputs."""
        if self._suits_sweep(x):
            totals = np.zeros((self.value.shape[1], len(x)), self.value.dtype)
            for nodes, reached in self._sweep(x):
                values = self.value[nodes].T
                for output in np.flatnonzero(values.any(axis=1)):
                    totals[output] += values[output].take(reached)
            return np.ascontiguousarray(totals.T)
        return np.concatenate(
            [
                self.value.take(path[-1], axis=0).cumsum(axis=0)[-1].copy()
                for _, path in self.walk(x)
            ]
        )

    def summed_upward(self, at_leaves: np.ndarray) -> np.ndarray:
        """Per node, the sum of a quantity over the leaves below it."""
        totals = at_leaves.copy()
        for nodes in reversed(self.levels):
            totals[nodes] = totals[self.left[nodes]] + totals[self.right[nodes]]
        return totals

    def _suits_sweep(self, x: np.ndarray) -> bool:
        is_shallow = (
            len(self.left) <= _SWEEP_NODES * len(self.roots) and len(self.levels) < 8
        )
        return (
            len(x) >= _SWEEP_ROWS
            and is_shallow
            and not (x.dtype.kind == "f" and np.isnan(x).any())
        )

    def _sweep(self, x: np.ndarray) -> Iterator[tuple[list[int], np.ndarray]]:
        """Per tree: its nodes, and the place among them of each row's leaf. On the way, a row takes one byte."""
        columns = np.ascontiguousarray(x.T)
        thresholds = self.threshold
        if x.dtype == np.uint8 and ((thresholds >= 0) & (thresholds < 256)).all():
            thresholds = thresholds.astype(np.uint8)
        for root in self.roots.tolist():
            nodes = [root]
            reached = np.zeros(len(x), np.uint8)
            for place, node in enumerate(nodes):
                if not self.is_leaf[node]:
                    step = (columns[self.feature[node]] > thresholds[node]).view(
                        np.uint8
                    )
                    step += len(nodes) - place
                    step *= (reached == place).view(np.uint8)
                    reached += step
                    nodes += [self.left[node], self.right[node]]
            yield nodes, reached.astype(np.intp)
