"""Pruned decision trees, random forests and extremely randomised trees for classification or regression."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np

from tallywell.learning.bins import Bins, bin_matrices
from tallywell.learning.growth import TreeGrowthState, TreeModel, weighted_gini_purity
from tallywell.learning.matrices import Block, Matrices, Name
from tallywell.learning.moments import class_weights
from tallywell.learning.resampling import bootstrap_counts
from tallywell.operators.vectors import iter_chunk_slices

# A split must improve on its parent node by more than floating-point error.
_ROUNDING_FACTOR = 1 + 1e-12
_WORD_BITS = 64
_WORDS_PER_BATCH = 2**15
_VALUES_PER_BATCH = 2**17
_COUNTED_TARGETS = 24


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``class_weight`` also accepts 'balanced_subsample', which balances each tree's sample.

    With ``subset_features``, each split considers the square root of the number of features, or a third of them
    for regression. ``pruning`` is the minimum Gini impurity decrease required to keep a split, as a fraction
    of the root's weight. Extremely randomised trees ignore ``bins``.
    """

    trees: int = 100
    depth: int = 8
    bootstrap: bool = True
    subset_features: bool = True
    class_weight: str = "balanced"
    pruning: float = 0.0
    min_leaf_rows: int = 10
    bins: int = 32
    seed: int = 120


def fit_forests(
    matrices: Matrices, settings: Mapping[Name, ForestSettings]
) -> dict[Name, TreeModel]:
    """Fit one model per matrix using best-split search. Each pass grows all trees of all models by one level."""
    binned, bins = bin_matrices(
        matrices, settings, max(config.bins for config in settings.values())
    )
    models = fit_binned_forests(binned, bins, settings)
    return {
        name: replace(model, trees=bins[name].decode(model.trees))
        for name, model in models.items()
    }


def fit_binned_forests(
    binned: Matrices, bins: Mapping[Name, Bins], settings: Mapping[Name, ForestSettings]
) -> dict[Name, TreeModel]:
    """Like ``fit_forests``, but for pre-binned matrices. The returned models also expect bin indices."""
    forest_cls = _GiniForest if binned.classes else _RegressionForest
    forests = {
        name: forest_cls(settings[name], matrix_bins.cuts_per_feature, binned.classes)
        for name, matrix_bins in bins.items()
    }
    return {
        name: forest.model()
        for name, forest in binned.iterate(
            forests, forest_cls.measure, forest_cls.advance
        ).items()
    }


def fit_extra_trees(
    matrices: Matrices, settings: Mapping[Name, ForestSettings]
) -> dict[Name, TreeModel]:
    """Fit one model per matrix, sampling one threshold per candidate feature uniformly from its range in the node."""
    feature_counts = matrices.aggregate(
        dict.fromkeys(settings), lambda _, block: block.x.shape[1], merge=max
    )
    forests = {
        name: _ExtraTrees(settings[name], np.ones(n, int), matrices.classes)
        for name, n in feature_counts.items()
    }
    fitted = matrices.iterate(
        forests, _ExtraTrees.measure, _ExtraTrees.advance, _ExtraTrees.merge
    )
    return {name: forest.model() for name, forest in fitted.items()}


class _Forest(ABC):
    def __init__(
        self,
        settings: ForestSettings,
        cuts_per_feature: np.ndarray,
        num_stats: int,
        subset_size: int,
    ):
        self.settings = settings
        feature_ids = np.arange(len(cuts_per_feature))
        max_features = subset_size if settings.subset_features else len(feature_ids)
        self.growth = TreeGrowthState(
            settings.trees,
            num_stats,
            cuts_per_feature,
            feature_ids,
            max_features,
            settings.depth,
            [settings.seed],
        )

    @property
    def finished(self) -> bool:
        return self.growth.finished

    @abstractmethod
    def measure(self, block: Block):
        """Compute this pass's partial statistics for the block's rows in the current batch of nodes."""

    @abstractmethod
    def advance(self, stats) -> "_Forest":
        """Run the next training step using the statistics merged across all blocks."""

    @abstractmethod
    def model(self) -> TreeModel:
        """Build the model from the completed trees."""

    def _copies(self, block: Block) -> np.ndarray:
        """Return how often each row occurs in each tree's sample, with shape (trees, rows)."""
        if self.settings.bootstrap:
            return bootstrap_counts(block, self.settings.trees, self.settings.seed)
        return np.broadcast_to(block.copies, (self.settings.trees, len(block.key)))

    def _passing_counts(
        self, block: Block, labels: np.ndarray, classes: int
    ) -> np.ndarray:
        """Count the block's rows that go to the left child, including copies, with shape (classes, candidate splits)."""
        growth, candidates, sample_counts = (
            self.growth,
            self.growth.options(),
            self._copies(block),
        )
        # Each bitset word holds rows of one class, in ascending order of copy count; -1 pads a class's last word.
        sorted_rows = np.argsort(block.copies, kind="stable")
        class_rows = (sorted_rows[labels[sorted_rows] == k] for k in range(classes))
        order = np.concatenate(
            [
                np.pad(rows, (0, -len(rows) % _WORD_BITS), constant_values=-1)
                for rows in class_rows
            ]
        )
        split_masks = _pack_bitsets(growth.passed_tests(block.x.T.take(order, axis=1)))
        node_masks = np.full((len(growth.left), split_masks.shape[1]), ~np.uint64(0))
        for nodes in growth.inner_levels():
            node_masks[growth.left[nodes]] = (
                node_masks[nodes] & split_masks[growth.test[nodes]]
            )
            node_masks[growth.left[nodes] + 1] = (
                node_masks[nodes] & ~split_masks[growth.test[nodes]]
            )

        sample_counts = sample_counts.take(order, axis=1) * (order >= 0)
        word_classes = np.eye(classes, dtype=np.float32)[labels[order[::_WORD_BITS]]]
        # Decompose the sample counts into bit planes. A word is repeated for each plane in which it is non-zero.
        bit_positions = range(max(int(sample_counts.max()).bit_length(), 1))
        bit_planes = np.hstack(
            [_pack_bitsets(sample_counts & 1 << bit > 0) for bit in bit_positions]
        )
        nonzero_idx = np.flatnonzero(bit_planes.any(axis=0))
        bit, word_idx = np.divmod(nonzero_idx, split_masks.shape[1])
        batch_masks = (
            node_masks[growth.batch].take(word_idx, axis=1)
            & bit_planes.take(nonzero_idx, axis=1)[growth.tree[growth.batch]]
        )
        split_masks = split_masks.take(word_idx, axis=1)
        word_weights = np.ldexp(word_classes[word_idx], bit[:, None])
        counts = np.zeros((len(candidates.test), classes))
        for chunk in iter_chunk_slices(
            len(counts), _WORDS_PER_BATCH // max(len(word_idx), 1)
        ):
            left_masks = batch_masks.take(candidates.position[chunk], axis=0)
            left_masks &= split_masks.take(candidates.test[chunk], axis=0)
            counts[chunk] = (
                np.bitwise_count(left_masks).astype(np.float32) @ word_weights
            )
        return np.ascontiguousarray(counts.T)

    def _averaging(self, cover: np.ndarray, sums: np.ndarray) -> TreeModel:
        """Build a model that averages ``sums / cover`` over the trees."""
        growth = self.growth
        values = (
            sums
            / np.maximum(cover, 1e-300)[:, None]
            / max(np.count_nonzero(cover[: growth.trees]), 1)
        )
        gains = growth.gains_by_feature()
        gains = gains[gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        return TreeModel(growth.ensemble(cover, values), importances)


class _GiniForest(_Forest):
    """Classification forest. Gini splits need only class counts, so tasks use bitsets to count 64 rows at a time."""

    def __init__(
        self, settings: ForestSettings, cuts_per_feature: np.ndarray, classes: int
    ):
        super().__init__(
            settings, cuts_per_feature, classes, math.isqrt(len(cuts_per_feature))
        )
        self.classes = classes

    def measure(self, block: Block) -> np.ndarray:
        return self._passing_counts(block, block.label, self.classes)

    def advance(self, stats: np.ndarray) -> "_GiniForest":
        self._split(stats)
        return self

    def model(self) -> TreeModel:
        growth = self.growth
        weights = self._class_weights()
        growth.prune(
            self.settings.pruning
            * (growth.totals[: growth.trees] * weights).sum(axis=1)
        )
        weighted_counts = growth.totals * weights[growth.tree]
        return self._averaging(weighted_counts.sum(axis=1), weighted_counts)

    def _split(self, counts: np.ndarray, thresholds: np.ndarray | None = None) -> None:
        growth = self.growth
        candidates = self.growth.options()
        left, right = child_stats = growth.sides(candidates, counts)
        node_weights = self._class_weights()[growth.tree[growth.batch]].T
        weights = node_weights.take(candidates.position, axis=1)
        parent_purity = weighted_gini_purity(
            growth.totals[growth.batch].T * node_weights
        )
        gains = (
            weighted_gini_purity(left * weights)
            + weighted_gini_purity(right * weights)
            - parent_purity[candidates.position] * _ROUNDING_FACTOR
        )
        gains *= (
            np.minimum(left.sum(axis=0), right.sum(axis=0))
            >= self.settings.min_leaf_rows
        )
        growth.split(candidates, gains, child_stats, self._can_grow, thresholds)
        growth.next_batch()

    def _can_grow(self, counts: np.ndarray) -> np.ndarray:
        return (counts.sum(axis=1) >= 2 * self.settings.min_leaf_rows) & (
            np.count_nonzero(counts, axis=1) > 1
        )

    def _class_weights(self) -> np.ndarray:
        """Return the class weights, with shape (trees, classes)."""
        root_counts = self.growth.totals[: self.settings.trees]
        if self.settings.class_weight == "balanced_subsample":
            return class_weights(root_counts, "balanced")
        return np.broadcast_to(
            class_weights(root_counts.sum(axis=0), self.settings.class_weight),
            root_counts.shape,
        )


class _ExtraTrees(_GiniForest):
    """Extremely randomised trees, grown in two passes per level.

    The first pass finds the candidate features' ranges and the second counts classes at the sampled thresholds.
    ``measure`` returns a (bounds, counts) pair, and each pass populates one of the two.
    """

    thresholds: np.ndarray | None = None

    def measure(self, block: Block) -> tuple:
        growth, classes = self.growth, self.classes
        num_groups = len(growth.batch) * classes
        if self.thresholds is None:
            bounds = np.full((2, growth.tries, num_groups), -np.inf)
            for groups, starts, _, values, _ in self._members(block):
                bounds[:, :, groups] = -np.minimum.reduceat(
                    values, starts, 1
                ), np.maximum.reduceat(values, starts, 1)
            return bounds.reshape(2, growth.tries, -1, classes).max(axis=3), 0
        counts = np.zeros((1 + growth.tries, num_groups))
        for groups, starts, sizes, values, sample_counts in self._members(block):
            goes_left = values <= self.thresholds[:, groups // classes].repeat(
                sizes, axis=1
            )
            counts[0, groups] = np.add.reduceat(sample_counts, starts)
            counts[1:, groups] = np.add.reduceat(
                goes_left * sample_counts, starts, axis=1
            )
        return 0, counts.reshape(1 + growth.tries, -1, classes).T.reshape(classes, -1)

    @staticmethod
    def merge(a: tuple, b: tuple) -> tuple:
        return np.maximum(a[0], b[0]), a[1] + b[1]

    def advance(self, stats: tuple) -> "_ExtraTrees":
        bounds, counts = stats
        if self.thresholds is None:
            self.thresholds = self.growth.rng.uniform(-bounds[0], bounds[1])
        else:
            self._split(counts, np.insert(self.thresholds, 0, 0, axis=0).T.ravel())
            self.thresholds = None
        return self

    def _members(self, block: Block) -> Iterator[tuple[np.ndarray, ...]]:
        """Group the rows in the current batch of nodes by (node, class), one chunk of trees at a time.

        Yields the group ids, start offsets and sizes, then each row's candidate feature values and sample count.
        """
        growth, num_rows = self.growth, len(block.key)
        positions = growth.batch_positions(block.x)
        sample_counts = self._copies(block)
        values = block.x.ravel(order="F")
        for tree_slice in iter_chunk_slices(
            growth.trees, _VALUES_PER_BATCH // (num_rows * growth.tries)
        ):
            active_idx = np.flatnonzero(
                (positions[tree_slice] >= 0) & (sample_counts[tree_slice] > 0)
            )
            if len(active_idx):
                row_group_ids = (
                    positions[tree_slice] * self.classes + block.label
                ).take(active_idx)
                row_group_ids -= (min_group_id := row_group_ids.min())
                sizes = np.bincount(row_group_ids)
                active_idx = active_idx.take(
                    row_group_ids.astype(np.min_scalar_type(len(sizes) - 1)).argsort(
                        kind="stable"
                    )
                )
                groups = min_group_id + np.flatnonzero(sizes)
                sizes = sizes[sizes > 0]
                value_idx = (
                    growth.candidates[groups // self.classes].T * np.intp(num_rows)
                ).repeat(sizes, axis=1)
                value_idx += active_idx - active_idx // num_rows * num_rows
                active_counts = (
                    sample_counts[tree_slice]
                    .take(active_idx)
                    .astype(np.int64, copy=False)
                )
                yield groups, sizes.cumsum() - sizes, sizes, values.take(
                    value_idx
                ), active_counts


class _RegressionForest(_Forest):
    """Regression forest that minimises squared error. Node statistics are the row count and the target sum."""

    def __init__(
        self, settings: ForestSettings, cuts_per_feature: np.ndarray, classes: int
    ):
        super().__init__(
            settings, cuts_per_feature, 2, math.ceil(len(cuts_per_feature) / 3)
        )

    def measure(self, block: Block) -> np.ndarray:
        """Compute split statistics, counting low-cardinality targets (e.g. ratings) as classes, else using histograms."""
        targets, target_idx = np.unique(block.label, return_inverse=True)
        if len(targets) <= _COUNTED_TARGETS:
            return np.stack([np.ones(len(targets)), targets]) @ self._passing_counts(
                block, target_idx, len(targets)
            )
        row_stats = (
            np.stack([sample_counts, sample_counts * block.label])
            for sample_counts in self._copies(block)
        )
        return self.growth.passing_sums(block.x, row_stats)

    def advance(self, stats: np.ndarray) -> "_RegressionForest":
        growth = self.growth
        candidates = self.growth.options()
        min_leaf_rows = max(self.settings.min_leaf_rows, 1)
        (left_rows, left_sum), (right_rows, right_sum) = child_stats = growth.sides(
            candidates, stats
        )
        mean_diff = left_sum / np.maximum(left_rows, 1) - right_sum / np.maximum(
            right_rows, 1
        )
        gains = (
            np.square(mean_diff)
            * left_rows
            * right_rows
            / np.maximum(left_rows + right_rows, 1)
        )
        gains *= np.minimum(left_rows, right_rows) >= min_leaf_rows
        growth.split(
            candidates,
            gains,
            child_stats,
            lambda totals: totals[:, 0] >= 2 * min_leaf_rows,
        )
        growth.next_batch()
        return self

    def model(self) -> TreeModel:
        return self._averaging(self.growth.totals[:, 0], self.growth.totals[:, 1:])


def _pack_bitsets(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(flags), axis=1).view(np.uint64)
