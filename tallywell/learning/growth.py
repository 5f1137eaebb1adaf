"""Level-wise tree growth from statistics that Spark aggregates over all rows.

Forests and boosters differ only in which statistics they aggregate and in how they score a node.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.explain.shapley import TreeExplainer
from tallywell.learning.bins import MAX_BINS
from tallywell.learning.histograms import (
    concat_aranges,
    sums_for_own_candidates,
    sums_for_shared_candidates,
)
from tallywell.learning.moments import softmax

MAX_OPTIONS_PER_PASS = 2**20
ABSENT_CLASS_MARGIN = -1000.0


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that outputs class proportions or, if ``base_margins`` is set, margins added to them."""

    trees: TreeEnsemble
    importances: np.ndarray
    base_margins: np.ndarray | None = None

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        output = self.trees.output(x)
        if self.base_margins is None:
            return output / output.sum(axis=1, keepdims=True)
        return softmax(self.base_margins + output)

    def with_base_margins(self) -> TreeEnsemble:
        """Return the ensemble with any base margins appended as a single-leaf tree.

        Classes absent from training get a margin low enough that they are never predicted.
        """
        if self.base_margins is None:
            return self.trees
        margins = np.maximum(self.base_margins, ABSENT_CLASS_MARGIN)[None]
        zero = np.zeros(1, int)
        return TreeEnsemble.join(
            [self.trees, TreeEnsemble(*[zero] * 5, np.zeros(1), np.ones(1), margins)]
        )

    def attributions(self, x: np.ndarray) -> np.ndarray:
        return self._explainer.explain(x)

    @cached_property
    def _explainer(self) -> TreeExplainer:
        return TreeExplainer(self.trees, len(self.importances))


class SplitCandidates(NamedTuple):
    """The candidate splits evaluated in one pass, ordered by node and then by candidate feature.

    Each split has a batch ``position`` and a ``test`` (split condition) index. The first entry for each
    node is a test that all rows pass, which yields the node totals.
    """

    position: np.ndarray
    test: np.ndarray
    node_starts: np.ndarray


class TreeGrowthState:
    """State of a group of trees during training. Roots are stored first, and a right child follows its left sibling.

    A test is the split condition ``feature bin <= cut``; all rows pass test 0, which marks leaves. Each pass
    evaluates the nodes in ``batch``, each on the tests of ``tries`` features sampled from ``pool``.
    A node's ``origin`` is the index of its parent among all nodes evaluated so far.
    """

    _PER_NODE = (
        "left",
        "tree",
        "depth",
        "totals",
        "test",
        "threshold",
        "gain",
        "origin",
    )

    def __init__(
        self,
        trees: int,
        n_stats: int,
        cuts: np.ndarray,
        pool: np.ndarray,
        max_features: int,
        depth: int,
        seed: list[int],
    ):
        self.trees = trees
        self.cuts_per_feature = cuts
        self.pool = pool
        self.tries = min(max_features, len(pool))
        self.max_depth = depth
        self.rng = np.random.default_rng(seed)
        self.test_feature = np.r_[0, np.arange(len(cuts)).repeat(cuts)].astype(np.int32)
        self.test_cut = np.r_[MAX_BINS, concat_aranges(cuts)].astype(np.uint8)

        self.left = np.arange(trees)
        self.tree = np.arange(trees, dtype=np.int32)
        self.depth = np.zeros(trees, np.int8)
        self.totals = np.zeros((trees, n_stats))
        self.test = np.zeros(trees, np.int32)
        self.threshold = np.zeros(trees)
        self.gain = np.zeros(trees)
        self.origin = np.full(trees, -1)

        self.last_measured = range(0)
        self.waiting = np.arange(trees)
        self.next_batch()

    @property
    def finished(self) -> bool:
        return not len(self.batch)

    @property
    def tries_all(self) -> bool:
        """Whether all nodes have the same candidate features."""
        return self.tries == len(self.pool)

    def next_batch(self, whole_level: bool = False) -> None:
        """Dequeue as many pending nodes as fit in one pass, and sample their candidate features."""
        capacity = MAX_OPTIONS_PER_PASS // (
            1 + int(self.tries * self.cuts_per_feature.mean())
        )
        self.batch, self.waiting = np.split(
            self.waiting,
            [len(self.waiting) if whole_level else max(self.trees, capacity)],
        )
        sampled = self.rng.random(
            (len(self.batch), len(self.pool)), np.float32
        ).argpartition(self.tries - 1, axis=1)
        self.candidates = np.sort(self.pool[sampled[:, : self.tries]], axis=1).astype(
            np.int32
        )

    def options(self) -> SplitCandidates:
        test_offsets = 1 + np.cumsum(self.cuts_per_feature) - self.cuts_per_feature
        sizes = np.insert(self.cuts_per_feature[self.candidates], 0, 1, axis=1)
        candidate_offsets = np.insert(test_offsets[self.candidates], 0, 0, axis=1)
        starts = np.cumsum(sizes).reshape(sizes.shape) - sizes
        test = candidate_offsets.repeat(sizes.ravel()) + concat_aranges(sizes.ravel())
        return SplitCandidates(
            np.arange(len(sizes)).repeat(sizes.sum(axis=1)), test, starts[:, 0]
        )

    def passed_tests(self, columns: np.ndarray) -> np.ndarray:
        """Evaluate every test on bin indices of shape (features, rows), returning a (tests, rows) mask."""
        return columns.take(self.test_feature, axis=0) <= self.test_cut[:, None]

    def batch_positions(self, x: np.ndarray, skipped: Sequence[int] = ()) -> np.ndarray:
        """Return the batch position of each row's current node, with shape (trees, rows).

        The position is -1 if the node is skipped or not in the batch.
        """
        position = np.full(len(self.left), -1)
        position[self.batch] = np.arange(len(self.batch))
        position[self.batch.take(skipped)] = -1
        return self.ensemble(self.gain, self.totals).leaf_entries(x, position)

    def passing_sums(
        self,
        x: np.ndarray,
        statistics: Iterable[np.ndarray],
        skipped: Sequence[int] = (),
    ) -> np.ndarray:
        """Return the left-child sums of each candidate split, with shape (statistics, splits).

        ``statistics`` yields one (statistics, rows) array per tree. Nodes at ``skipped`` batch positions get zeros.
        """
        aggregate = (
            sums_for_shared_candidates if self.tries_all else sums_for_own_candidates
        )
        return aggregate(
            x,
            self.batch_positions(x, skipped),
            statistics,
            self.candidates,
            self.cuts_per_feature,
        )

    def sibling_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch positions of larger siblings, smaller siblings, and their parents in the previous batch.

        Siblings are compared by their last statistic. Histogram subtraction gives the larger sibling's sums as
        the parent's minus the smaller's, which is valid only if all nodes have the same candidate features.
        """
        parent_pos = self.origin[self.batch] - self.last_measured.start
        left_pos = np.flatnonzero(
            (parent_pos[1:] == parent_pos[:-1]) & (parent_pos[1:] >= 0) & self.tries_all
        )
        right_is_larger = (
            self.totals[self.batch[left_pos + 1], -1]
            > self.totals[self.batch[left_pos], -1]
        )
        return (
            left_pos + right_is_larger,
            left_pos + 1 - right_is_larger,
            parent_pos[left_pos],
        )

    def sides(
        self, splits: SplitCandidates, left_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the node totals and return the left- and right-child sums, each of shape (statistics, splits)."""
        node_totals = left_sums[:, splits.node_starts]
        self.totals[self.batch] = node_totals.T
        return left_sums, node_totals.take(splits.position, axis=1) - left_sums

    def split(
        self,
        splits: SplitCandidates,
        gains: np.ndarray,
        child_sums: tuple[np.ndarray, np.ndarray],
        can_split: Callable[[np.ndarray], np.ndarray | bool] = lambda totals: True,
        thresholds: np.ndarray | None = None,
    ) -> None:
        """Split each batch node on its highest-gain candidate, if that gain is positive.

        Children are queued if they have not reached the maximum depth and their totals satisfy ``can_split``.
        If given, ``thresholds`` overrides the cut of each candidate split.
        """
        gains = gains * (splits.test > 0)
        best_splits = np.flatnonzero(
            (gains > 0)
            & (gains == np.maximum.reduceat(gains, splits.node_starts)[splits.position])
        )
        chosen = best_splits[
            np.unique(splits.position[best_splits], return_index=True)[1]
        ]
        parents = self.batch[splits.position[chosen]]
        children = len(self.left) + np.arange(2 * len(chosen))
        self.left[parents] = children[::2]
        self.test[parents] = splits.test[chosen]
        self.threshold[parents] = (
            self.test_cut[splits.test[chosen]]
            if thresholds is None
            else thresholds[chosen]
        )
        self.gain[parents] = gains[chosen]
        self.last_measured = range(
            self.last_measured.stop, self.last_measured.stop + len(self.batch)
        )

        totals = np.stack([sums[:, chosen].T for sums in child_sums], axis=1).reshape(
            len(children), self.totals.shape[1]
        )
        depth = self.depth[parents].repeat(2) + 1
        origin = self.last_measured.start + splits.position[chosen].repeat(2)
        zeros = 0 * children
        child_fields = (
            children,
            self.tree[parents].repeat(2),
            depth,
            totals,
            zeros,
            zeros,
            zeros,
            origin,
        )
        for name, values in zip(self._PER_NODE, child_fields):
            setattr(
                self,
                name,
                np.concatenate(
                    [getattr(self, name), values.astype(getattr(self, name).dtype)]
                ),
            )
        self.waiting = np.r_[
            self.waiting, children[(depth < self.max_depth) & can_split(totals)]
        ]

    def prune(self, split_cost: np.ndarray) -> None:
        """Apply cost-complexity pruning: remove subtrees whose gain per split is at most their tree's ``split_cost``."""
        net_gain = np.zeros(len(self.left))
        for nodes in reversed(self.inner_levels()):
            left = self.left[nodes]
            net_gain[nodes] = np.maximum(
                self.gain[nodes]
                - split_cost[self.tree[nodes]]
                + net_gain[left]
                + net_gain[left + 1],
                0,
            )
        self.keep_splits(net_gain > 0)

    def keep_splits(self, keep: np.ndarray) -> None:
        """Convert nodes outside the ``keep`` mask to leaves and remove their descendants."""
        self.left[~keep] = np.flatnonzero(~keep)
        self.test[~keep] = 0
        self.gain[~keep] = 0
        is_reachable = self.depth == 0
        for nodes in self.inner_levels():
            is_reachable[self.left[nodes]] = is_reachable[self.left[nodes] + 1] = (
                is_reachable[nodes]
            )
        new_indices = np.cumsum(is_reachable) - 1
        for name in self._PER_NODE:
            setattr(self, name, getattr(self, name)[is_reachable])
        self.left = new_indices[self.left]
        self.waiting = new_indices[self.waiting[is_reachable[self.waiting]]]

    def gains_by_feature(self) -> np.ndarray:
        """Return the total split gain, with shape (trees, features)."""
        gains = np.zeros((self.trees, len(self.cuts_per_feature)))
        np.add.at(gains, (self.tree, self.test_feature[self.test]), self.gain)
        return gains

    def ensemble(self, cover: np.ndarray, value: np.ndarray) -> TreeEnsemble:
        """Build an ensemble from the current trees. Empty nodes get a tiny cover to keep cover ratios defined."""
        right = self.left + (self.test > 0)
        tests = (self.test_feature[self.test], self.threshold)
        return TreeEnsemble(
            np.arange(self.trees),
            self.left,
            right,
            right,
            *tests,
            np.maximum(cover, 1e-9),
            value
        )

    def inner_levels(self) -> list[np.ndarray]:
        return [
            np.flatnonzero((self.depth == depth) & (self.test > 0))
            for depth in range(self.depth.max())
        ]


def weighted_gini_purity(class_weights: np.ndarray) -> np.ndarray:
    """Return each node's weight times one minus its Gini impurity. Classes are on the first axis."""
    return np.einsum("k...,k...->...", class_weights, class_weights) / np.maximum(
        class_weights.sum(axis=0), 1e-300
    )
