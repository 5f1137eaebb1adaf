"""Gradient boosting on the multi-class log loss, with level-wise, leaf-wise or symmetric trees."""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.learning.boosting import Booster
from tallywell.learning.growth import TreeGrowthState, SplitCandidates, TreeModel
from tallywell.learning.matrices import Block
from tallywell.learning.moments import class_weights, log_class_priors, softmax
from tallywell.learning.resampling import subsample_counts

# Indices of the per-node statistics.
_STATISTICS = _GRADIENT, _HESSIAN, _ROWS = range(3)
_EPSILON = 1e-9


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters. Each iteration grows one tree per class.

    ``shape`` sets the growth policy: 'levelwise' splits every node with positive gain, 'leafwise' splits
    the best leaf until the tree has ``leaves`` leaves, and 'symmetric' applies the same split to all
    nodes of a level, adding noise scaled by ``split_noise`` to the gains.

    If ``second_order`` is false, splits minimise the squared error of the gradients. Leaf values are
    always Newton steps, regularised by the ``l1`` and ``l2`` penalties. ``row_share`` and ``column_share``
    are the subsampling fractions per iteration; ``subset_features`` also samples columns per split.
    """

    shape: str = "levelwise"
    iterations: int = 100
    learning_rate: float = 0.1
    depth: int = 3
    leaves: int = 8
    second_order: bool = True
    l1: float = 0.0
    l2: float = 1.0
    min_gain: float = 0.0
    pruning: float = 0.0
    min_child_weight: float = 0.0
    min_leaf_rows: int = 1
    row_share: float = 1.0
    column_share: float = 1.0
    subset_features: bool = False
    split_noise: float = 0.0
    class_weight: str = "balanced"
    bins: int = 32
    seed: int = 120

    def __post_init__(self):
        if (
            self.shape not in ("levelwise", "leafwise", "symmetric")
            or min(self.iterations, self.depth) < 1
        ):
            raise ValueError(f"Unsupported settings: {self}")


class GradientBooster(Booster):
    settings: BoostSettings

    @property
    def weights(self) -> np.ndarray:
        return class_weights(self.class_sizes, self.settings.class_weight)

    @property
    def base_margins(self) -> np.ndarray:
        return log_class_priors(self.class_sizes * self.weights)

    def new_growth(self) -> TreeGrowthState:
        settings = self.settings
        n_features = len(self.cuts_per_feature)
        seed = [settings.seed, self.iteration]
        shuffled_features = np.random.default_rng([*seed, 1]).permutation(n_features)
        feature_pool = shuffled_features[
            : math.ceil(settings.column_share * n_features)
        ]
        max_features = (
            math.isqrt(n_features) if settings.subset_features else len(feature_pool)
        )
        return TreeGrowthState(
            len(self.class_sizes),
            len(_STATISTICS),
            self.cuts_per_feature,
            feature_pool,
            max_features,
            settings.depth,
            seed,
        )

    def row_statistics(self, block: Block) -> np.ndarray:
        p = softmax(self.base_margins[:, None] + block.margins, axis=0)
        sample_counts = subsample_counts(
            block, self.settings.row_share, self.settings.seed, self.iteration
        )
        weight = self.weights[block.label] * sample_counts
        one_hot = np.arange(len(p))[:, None] == block.label
        return np.stack(
            [
                (p - one_hot) * weight,
                p * (1 - p) * weight,
                np.broadcast_to(sample_counts, p.shape),
            ],
            axis=1,
        )

    def split(self, sums: np.ndarray) -> None:
        growth, settings = self.growth, self.settings
        splits = growth.options()
        left, right = child_sums = growth.sides(splits, sums)
        gains = self._score(left) + self._score(right) - self._score(left + right)
        child_min = np.minimum(left, right)
        if settings.shape == "symmetric":
            growth.split(
                splits,
                self._shared_test(splits, gains, divides=child_min[_ROWS] > 0),
                child_sums,
            )
        else:
            gains *= gains > settings.min_gain + _EPSILON
            gains *= (child_min[_ROWS] >= settings.min_leaf_rows) & (
                child_min[_HESSIAN] >= settings.min_child_weight
            )
            growth.split(
                splits,
                gains,
                child_sums,
                lambda totals: totals[:, _ROWS] >= 2 * settings.min_leaf_rows,
            )
        if settings.shape == "leafwise":
            growth.keep_splits(_select_best_first_splits(growth, settings.leaves))
        growth.next_batch(whole_level=settings.shape == "symmetric")

    def grown_trees(self) -> TreeEnsemble:
        growth = self.growth
        n_classes = len(self.class_sizes)
        if self.settings.pruning:
            growth.prune(self.settings.pruning * growth.totals[:n_classes, _ROWS])
        gradient, hessian, row_counts = growth.totals.T
        step = -self._shrunk(gradient) / (hessian + self.settings.l2 + _EPSILON)
        # All classes are updated simultaneously, so scale down each Newton step (Friedman, 2001).
        step *= self.settings.learning_rate * (n_classes - 1) / n_classes
        return growth.ensemble(
            row_counts, step[:, None] * np.eye(n_classes)[growth.tree]
        )

    def model(self, trees: TreeEnsemble) -> TreeModel:
        return TreeModel(trees, self.importances, self.base_margins)

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - gradient.clip(-self.settings.l1, self.settings.l1)

    def _score(self, sums: np.ndarray) -> np.ndarray:
        curvature = sums[_HESSIAN if self.settings.second_order else _ROWS]
        return np.square(self._shrunk(sums[_GRADIENT])) / (
            np.maximum(curvature, 0) + self.settings.l2 + _EPSILON
        )

    def _shared_test(
        self, splits: SplitCandidates, gains: np.ndarray, divides: np.ndarray
    ) -> np.ndarray:
        """Mask the gains so that every node selects the split condition with the best total gain for the level."""
        level_gains = np.bincount(splits.test, gains)
        level_gains += self.settings.split_noise * self.growth.rng.standard_normal(
            len(level_gains)
        )
        best_test = np.where(
            np.bincount(splits.test, divides) > 0, level_gains, -np.inf
        ).argmax()
        return np.maximum(gains, _EPSILON) * (splits.test == best_test)


def _select_best_first_splits(growth: TreeGrowthState, max_leaves: int) -> np.ndarray:
    """Return a mask of the known splits that best-first growth selects with at most ``max_leaves`` per tree.

    Splits found later can displace selected splits but never restore discarded ones. Pruning after each
    level therefore gives exactly the best-first tree, in one pass per level instead of one per leaf.
    """
    keep_mask = np.zeros(len(growth.left), bool)
    for root in range(growth.trees):
        frontier = [(-growth.gain[root], root)]
        while len(frontier) < max_leaves and frontier[0][0] < 0:
            _, node = heapq.heappop(frontier)
            keep_mask[node] = True
            for child in (growth.left[node], growth.left[node] + 1):
                heapq.heappush(frontier, (-growth.gain[child], child))
    return keep_mask
