"""Exact Shapley values of tree ensembles for batches of rows.

An ensemble's cooperative game is a sum over leaves, and each leaf's game is a product with one factor per
feature on its path. For a known feature, the factor indicates whether the row satisfies that feature's split
conditions; for an unknown feature, it is a fixed fraction. A leaf's attributions therefore depend on a row only
through its pattern, a bitmask of the features whose conditions it fails. Attributions are precomputed for every
pattern (Yang, 2021), so explaining a row takes one lookup per leaf and feature.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.operators.vectors import iter_chunk_slices, runs

MAX_PATH_FEATURES = 16
MAX_PATH_FEATURES_WITH_BACKGROUND = 10
_TABLE_CELLS = 2**22
_MAX_PATTERN_CELLS = 2**22
_LOOKUP_BATCH_SIZE = 2**15


class _AttributionIndex(NamedTuple):
    """One entry per leaf and feature (or feature pair), sorted by ``target``; ``start`` is the offset in ``table``."""

    target: np.ndarray
    leaf: np.ndarray
    start: np.ndarray
    table: np.ndarray


class TreeExplainer:
    """Computes Shapley values (``order`` 1) or Shapley interaction indices (``order`` 2) over ``features`` columns.

    Unknown features are marginalised using the node covers, or over a background dataset if its
    ``pattern_counts`` are passed as ``background``.
    """

    def __init__(
        self,
        trees: TreeEnsemble,
        features: int,
        order: int = 1,
        background: np.ndarray | None = None,
    ):
        self.trees = trees
        self.features = features
        self.order = order
        self.background = background
        # Each node has one slot per distinct feature on its path, holding the cover fraction that passes its splits.
        self.slot_feature = np.full((len(trees.left), len(trees.levels)), -1)
        self.slot_share = np.ones(self.slot_feature.shape)
        self.split_slot = np.zeros(len(trees.left), np.uint16)
        for nodes in trees.levels:
            path_features = self.slot_feature[nodes]
            slot = self.split_slot[nodes] = (
                (path_features == trees.feature[nodes, None]) | (path_features < 0)
            ).argmax(axis=1)
            total_cover = (
                trees.cover[trees.left[nodes]] + trees.cover[trees.right[nodes]]
            )
            for child in (trees.left[nodes], trees.right[nodes]):
                self.slot_feature[child] = path_features
                self.slot_share[child] = self.slot_share[nodes]
                self.slot_feature[child, slot] = trees.feature[nodes]
                self.slot_share[child, slot] *= trees.cover[child] / total_cover
        self.slots = (self.slot_feature >= 0).sum(axis=1)
        self._require_short_paths(MAX_PATH_FEATURES)

    def explain(self, x: np.ndarray) -> np.ndarray:
        """Return attributions with shape (rows, targets, outputs).

        A target is a feature index, or ``a * features + b`` for a feature pair with a < b.
        """
        phi = np.zeros((self.features**self.order, self.trees.value.shape[1], len(x)))
        for index in self._only_part or map(self._tabulate, self._leaf_parts):
            leaf_values = self.trees.value[index.leaf].T
            for rows in iter_chunk_slices(
                len(x), _MAX_PATTERN_CELLS // len(self.slots)
            ):
                patterns = self._patterns(x[rows])
                for entries in runs(
                    index.target, longest=_LOOKUP_BATCH_SIZE // patterns.shape[1]
                ):
                    offsets = patterns.take(index.leaf[entries], axis=0).astype(np.intp)
                    offsets += index.start[entries, None]
                    phi[index.target[entries.start], :, rows] += leaf_values[
                        :, entries
                    ] @ index.table.take(offsets, mode="clip")
        return phi.transpose(2, 0, 1)

    def explain_weighted(
        self, x: np.ndarray, background: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute weighted sums of a single-output ensemble's Shapley values against individual ``background`` rows.

        ``weights`` has shape (rows, sums, background rows). The result has shape (rows, features, sums).
        """
        phi = np.zeros((self.features, *weights.shape[:2]))
        row_patterns = self._patterns(x)
        bg_patterns = self._patterns(background)
        leaves = np.flatnonzero(self.trees.is_leaf & (self.slots > 0))
        for num_slots in np.unique(self.slots[leaves]):
            passes = _build_pass_matrix(num_slots)
            # Indexed by (row pattern, background pattern, attributed slot).
            table = np.stack(
                [
                    values.T
                    for _, values in _compute_product_game_attributions(
                        passes, passes, 1
                    )
                ],
                axis=2,
            )
            for leaf in leaves[self.slots[leaves] == num_slots]:
                unique_patterns = np.unique(bg_patterns[leaf])
                pattern_weights = weights.reshape(-1, len(background)) @ (
                    bg_patterns[leaf][:, None] == unique_patterns
                )
                leaf_phi = (
                    pattern_weights.reshape(len(x), -1, len(unique_patterns))
                    @ (table[:, unique_patterns] * self.trees.value[leaf, 0])[
                        row_patterns[leaf]
                    ]
                )
                phi[self.slot_feature[leaf, :num_slots]] += leaf_phi.transpose(2, 0, 1)
        return phi.transpose(1, 0, 2)

    def pattern_counts(self, x: np.ndarray) -> np.ndarray:
        """Count rows per node and pattern. Counts can be summed across batches to summarise a background dataset."""
        self._require_short_paths(MAX_PATH_FEATURES_WITH_BACKGROUND)
        counts = np.zeros((len(self.slots), 2 ** self.slots.max()), np.int64)
        for rows in iter_chunk_slices(len(x), _MAX_PATTERN_CELLS // len(self.slots)):
            np.add.at(
                counts, (np.arange(len(counts))[:, None], self._patterns(x[rows])), 1
            )
        return counts

    def _patterns(self, x: np.ndarray) -> np.ndarray:
        """Return (nodes, rows) bitmasks, with a bit set for each slot where the row fails a split on the node's path."""
        trees = self.trees
        columns = np.ascontiguousarray(x.T)
        patterns = np.zeros((len(trees.left), len(x)), np.uint16)
        has_nan = np.isnan(columns).any()
        for nodes in (
            level[chunk]
            for level in trees.levels
            for chunk in iter_chunk_slices(len(level), 2**16 // len(x))
        ):
            feature_values = columns[trees.feature[nodes]]
            goes_left = feature_values <= trees.threshold[nodes, None]
            if has_nan:
                goes_left |= (
                    np.isnan(feature_values)
                    & (trees.default[nodes] == trees.left[nodes])[:, None]
                )
            bit = 1 << self.split_slot[nodes, None]
            parent_patterns = patterns[nodes]
            patterns[trees.left[nodes]] = parent_patterns | bit * ~goes_left
            patterns[trees.right[nodes]] = parent_patterns | bit * goes_left
        return patterns

    @cached_property
    def _leaf_parts(self) -> list[np.ndarray]:
        """The leaves that contribute attributions, chunked to bound the size of each lookup table."""
        leaves = np.flatnonzero(self.trees.is_leaf & (self.slots >= self.order))
        table_sizes = np.array(
            [
                comb(num_slots, self.order) << num_slots
                for num_slots in range(MAX_PATH_FEATURES + 1)
            ]
        )
        return [
            leaves[chunk]
            for chunk in runs(
                np.cumsum(table_sizes[self.slots[leaves]]) // _TABLE_CELLS
            )
        ]

    @cached_property
    def _only_part(self) -> list[_AttributionIndex]:
        return (
            [self._tabulate(self._leaf_parts[0])] if len(self._leaf_parts) == 1 else []
        )

    def _tabulate(self, leaves: np.ndarray) -> _AttributionIndex:
        targets, leaf_groups, tables = [], [], []
        for num_slots in np.unique(self.slots[leaves]):
            leaf_group = leaves[self.slots[leaves] == num_slots]
            passes = _build_pass_matrix(num_slots)
            # Against a single background row, an unknown feature's fraction is 1 if that row passes, else 0.
            fractions = (
                self.slot_share[leaf_group, :num_slots].T
                if self.background is None
                else passes
            )
            for target_slots, table in _compute_product_game_attributions(
                fractions, passes, self.order
            ):
                if self.background is not None:
                    table = (
                        self.background[leaf_group, : 2**num_slots]
                        @ table
                        / self.background[0].sum()
                    )
                features = np.sort(
                    self.slot_feature[leaf_group][:, target_slots], axis=1
                )
                targets.append(
                    np.ravel_multi_index(features.T, (self.features,) * self.order)
                )
                leaf_groups.append(leaf_group)
                tables.append(table.ravel())
        target = np.concatenate(targets)
        leaf = np.concatenate(leaf_groups)
        start = np.r_[0, np.cumsum(2 ** self.slots[leaf])]
        sort_order = np.argsort(target, kind="stable")
        return _AttributionIndex(
            target[sort_order],
            leaf[sort_order],
            start[sort_order],
            np.concatenate(tables),
        )

    def _require_short_paths(self, limit: int) -> None:
        if self.slots.max() > limit:
            raise ValueError(
                f"A path tests {self.slots.max()} different features; at most {limit} can be explained."
            )


def _build_pass_matrix(num_slots: int) -> np.ndarray:
    """Build a (slots, patterns) matrix that is 1 where the pattern satisfies the slot's split conditions."""
    return 1.0 - (np.arange(2**num_slots) >> np.arange(num_slots)[:, None] & 1)


def _compute_product_game_attributions(
    fractions: np.ndarray, passes: np.ndarray, order: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each combination of ``order`` slots and its attributions, with shape (games, patterns).

    Games are the columns of ``fractions``, and patterns are the columns of ``passes``. An attribution is an
    integral over the probability that each other slot is known (Owen, 1972). The integrand is a polynomial,
    so Gauss-Legendre quadrature is exact.
    """
    delta = passes[:, None, :] - fractions[:, :, None]
    points, weights = np.polynomial.legendre.leggauss((len(fractions) + 1) // 2)
    factors = [fractions[:, :, None] + (point + 1) / 2 * delta for point in points]
    for target_slots in map(list, combinations(range(len(fractions)), order)):
        integral = sum(
            weight / 2 * np.delete(factor, target_slots, axis=0).prod(axis=0)
            for weight, factor in zip(weights, factors)
        )
        yield target_slots, delta[target_slots].prod(axis=0) * integral


def compute_saabas_attributions(trees: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """Attribute the change in expected value at each split on a row's paths to the split feature (Saabas).

    The result has shape (rows, features, outputs).
    """
    phi = np.zeros((trees.value.shape[1], *x.shape))
    for rows, path in trees.walk(x):
        for nodes, children in zip(path, path[1:]):
            flat_indices = (
                trees.feature.take(nodes) + x.shape[1] * np.arange(nodes.shape[1])
            ).ravel()
            for output_phi, expected in zip(phi[:, rows], trees.expectations.T):
                delta = expected.take(children) - expected.take(nodes)
                output_phi += np.bincount(
                    flat_indices, delta.ravel(), output_phi.size
                ).reshape(output_phi.shape)
    return phi.transpose(1, 2, 0)
