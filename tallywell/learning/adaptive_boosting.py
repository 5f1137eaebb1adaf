"""AdaBoost SAMME.R (Zhu, Zou, Rosset and Hastie): decision stumps combined by their leaf log probabilities."""

from dataclasses import dataclass, replace

import numpy as np

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.learning.boosting import Booster
from tallywell.learning.growth import TreeGrowthState, TreeModel, weighted_gini_purity
from tallywell.learning.matrices import Block
from tallywell.learning.moments import log_class_priors

# Minimum gain required to split, as a fraction of the total weight.
_MIN_GAIN = 1e-7


@dataclass(frozen=True)
class AdaBoostSettings:
    iterations: int = 100
    learning_rate: float = 0.5
    bins: int = 32
    seed: int = 120


class AdaptiveBooster(Booster):
    """SAMME.R booster whose node statistics are the per-class sums of sample weights.

    Margins are the sum of the stumps' centred log probabilities. A row's weight is derived from its true-class margin.
    """

    settings: AdaBoostSettings

    def new_growth(self) -> TreeGrowthState:
        feature_ids = np.arange(len(self.cuts_per_feature))
        return TreeGrowthState(
            1,
            len(self.class_sizes),
            self.cuts_per_feature,
            feature_ids,
            len(feature_ids),
            1,
            [self.settings.seed],
        )

    def row_statistics(self, block: Block) -> np.ndarray:
        row_idx = np.arange(len(block.key))
        weights = np.zeros(block.margins.shape)
        weights[block.label, row_idx] = np.exp(
            -self.settings.learning_rate * block.margins[block.label, row_idx]
        )
        return weights[None] * block.copies

    def split(self, sums: np.ndarray) -> None:
        candidates = self.growth.options()
        total_weight = sums[:, 0].sum() or 1
        left, right = child_stats = np.maximum(
            self.growth.sides(candidates, sums / total_weight), 0
        )
        self.growth.split(
            candidates,
            weighted_gini_purity(left)
            + weighted_gini_purity(right)
            - weighted_gini_purity(left + right)
            - _MIN_GAIN,
            child_stats,
        )
        self.growth.next_batch()

    def grown_trees(self) -> TreeEnsemble:
        is_present = self.class_sizes > 0
        # Floor at half the average row weight so that a class missing from a leaf keeps a finite log probability.
        log_weights = np.log(
            np.maximum(self.growth.totals, 0.5 / self.class_sizes.sum())
        )
        centred_log_probs = (
            log_weights - log_weights[:, is_present].mean(axis=1, keepdims=True)
        ) * is_present
        return self.growth.ensemble(self.growth.totals.sum(axis=1), centred_log_probs)

    def model(self, trees: TreeEnsemble) -> TreeModel:
        scaled_trees = replace(trees, value=trees.value * self.settings.learning_rate)
        return TreeModel(
            scaled_trees, self.importances, log_class_priors(self.class_sizes > 0)
        )
