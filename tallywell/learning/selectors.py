"""Feature selection for many training matrices at once."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from tallywell.learning.forests import ForestSettings, fit_extra_trees
from tallywell.learning.gradient_boosting import BoostSettings, GradientBooster
from tallywell.learning.linear import LinearSettings, fit_linear
from tallywell.learning.matrices import Block, Matrices, Name
from tallywell.learning.moments import ClassMoments, compute_class_moments
from tallywell.learning.shadow_trials import ShadowSettings, run_shadow_trials
from tallywell.operators.feature_scores import INFORMATION_BINS

# Rankers score every feature and let the caller choose how many to keep; the other selectors return a subset.
RANKERS = ("lasso", "extra_trees", "mutual_information", "anova")
SELECTORS = ("shadow", *RANKERS, "recursive_boosted")

CORRELATION_LIMIT = 0.7
SUBSETS = 5
MIN_RELATIVE_GAIN = 0.15


@dataclass(frozen=True)
class SelectorSettings:
    """Hyperparameters for the selectors' models, used both inside and outside a model search.

    Split gain on noise is approximately chi-squared distributed, so the booster's minimum gain prevents
    features from being selected from a subset of pure noise.
    """

    lasso: LinearSettings = LinearSettings(penalty="l1", class_weight="none")
    extra_trees: ForestSettings = ForestSettings(
        bootstrap=False, class_weight="none", depth=5
    )
    shadow: ShadowSettings = ShadowSettings()
    booster: BoostSettings = BoostSettings(
        iterations=20, depth=3, learning_rate=0.3, min_gain=16, class_weight="none"
    )


def select_features(
    matrices: Matrices,
    names: Collection[Name],
    selector: str,
    settings: SelectorSettings = SelectorSettings(),
) -> dict[Name, np.ndarray]:
    """Return the selected feature indices for each matrix, after dropping constant features.

    ``RANKERS`` return all non-constant features, best first. An empty selection falls back to all
    non-constant features, or to every feature if all are constant.
    """
    selector_fn: Callable = {
        "shadow": partial(shadow_choice, settings=settings.shadow),
        "lasso": partial(lasso_scores, settings=settings.lasso),
        "extra_trees": partial(extra_trees_scores, settings=settings.extra_trees),
        "mutual_information": information_scores,
        "anova": anova_scores,
        "recursive_boosted": partial(
            recursive_boosted_choice, settings=settings.booster
        ),
    }[selector]

    def select_in_lane(
        lane: Matrices, names: Collection[Name]
    ) -> dict[Name, np.ndarray]:
        moments = compute_class_moments(lane, names)
        non_constant = {
            name: np.flatnonzero(stats.span > 0)
            for name, stats in moments.items()
            if stats.span.any()
        }
        filtered_moments = {
            name: moments[name].of_features(indices)
            for name, indices in non_constant.items()
        }
        selected = (
            selector_fn(lane.select(non_constant), filtered_moments)
            if non_constant
            else {}
        )
        if selector in RANKERS:
            selected = {
                name: np.argsort(-scores, kind="stable")
                for name, scores in selected.items()
            }
        all_features = {
            name: np.arange(len(stats.span)) for name, stats in moments.items()
        }
        return (
            all_features
            | non_constant
            | {
                name: non_constant[name][indices]
                for name, indices in selected.items()
                if len(indices)
            }
        )

    return matrices.in_lanes(dict.fromkeys(names), select_in_lane)


def anova_scores(
    matrices: Matrices, moments: Mapping[Name, ClassMoments]
) -> dict[Name, np.ndarray]:
    """Score features by the ratio of between-class to total variance, which ranks them like the F-statistic."""
    return {
        name: stats.between_scatter / (stats.variance * stats.counts.sum())
        for name, stats in moments.items()
    }


def information_scores(
    matrices: Matrices, moments: Mapping[Name, ClassMoments]
) -> dict[Name, np.ndarray]:
    """Compute each feature's mutual information with the label, using equal-width bins."""

    def compute_joint_counts(stats: ClassMoments, block: Block) -> np.ndarray:
        class_offsets = block.label.astype(np.intp) * INFORMATION_BINS
        num_cells = len(stats.counts) * INFORMATION_BINS
        scaled = (
            INFORMATION_BINS * (x - low) / (span or 1)
            for x, low, span in zip(block.x.T, stats.low, stats.span)
        )
        bins = (np.minimum(x, INFORMATION_BINS - 1).astype(np.intp) for x in scaled)
        return np.array(
            [
                np.bincount(class_offsets + bin_indices, block.copies, num_cells)
                for bin_indices in bins
            ]
        )

    def compute_mutual_info(stats: ClassMoments, counts: np.ndarray) -> np.ndarray:
        joint = counts.reshape(len(counts), -1, INFORMATION_BINS) / stats.counts.sum()
        marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
            axis=2, keepdims=True
        )
        ratio = np.divide(
            joint, marginal_product, out=np.ones(joint.shape), where=joint > 0
        )
        return (joint * np.log(ratio)).sum(axis=(1, 2)).round(12)

    return matrices.aggregate(moments, compute_joint_counts, compute_mutual_info)


def lasso_scores(
    matrices: Matrices, moments: Mapping[Name, ClassMoments], settings: LinearSettings
) -> dict[Name, np.ndarray]:
    """Score features by their largest absolute coefficient across classes in an L1-penalised logistic model."""
    models = fit_linear(matrices, dict.fromkeys(moments, settings))
    return {name: np.abs(model.weights).max(axis=1) for name, model in models.items()}


def extra_trees_scores(
    matrices: Matrices, moments: Mapping[Name, ClassMoments], settings: ForestSettings
) -> dict[Name, np.ndarray]:
    """Score features by their normalised Gini importance in extremely randomised trees."""
    models = fit_extra_trees(matrices, dict.fromkeys(moments, settings))
    return {name: model.importances for name, model in models.items()}


def correlations(
    matrices: Matrices, moments: Mapping[Name, ClassMoments]
) -> dict[Name, np.ndarray]:
    """Compute the Pearson correlation of every feature pair. Entries for constant features are NaN."""

    def compute_cross_products(stats: ClassMoments, block: Block) -> np.ndarray:
        centred = (block.x - stats.mean) * np.sqrt(block.copies)[:, None]
        return centred.T @ centred

    def normalise(stats: ClassMoments, products: np.ndarray) -> np.ndarray:
        norms = np.where(stats.span > 0, np.sqrt(products.diagonal()), np.nan)
        return (products / norms / norms[:, None]).clip(-1, 1)

    return matrices.aggregate(moments, compute_cross_products, normalise)


class SelectionStep(NamedTuple):
    """Correlation filter result for one feature. ``closest`` is the most correlated previously selected feature."""

    feature: int
    selected: bool
    closest: int | None


def select_uncorrelated(
    mutual_info: np.ndarray,
    correlation: np.ndarray,
    threshold: float = CORRELATION_LIMIT,
) -> list[SelectionStep]:
    """Greedily select non-constant features in descending order of mutual information.

    A feature is rejected if its absolute correlation with any selected feature exceeds ``threshold``.
    """
    steps, selected = [], []
    for feature in np.argsort(-mutual_info, kind="stable").tolist():
        if np.isnan(correlation[feature, feature]):
            continue
        abs_correlations = np.abs(correlation[feature, selected])
        most_correlated = (
            selected[abs_correlations.round(9).argmax()] if selected else None
        )
        steps.append(
            SelectionStep(
                feature, bool((abs_correlations <= threshold).all()), most_correlated
            )
        )
        if steps[-1].selected:
            selected.append(feature)
    return steps


def compute_subset_gains(
    matrices: Matrices, moments: Mapping[Name, ClassMoments], settings: BoostSettings
) -> dict[Name, np.ndarray]:
    """Compute each feature's boosting gain relative to the highest gain in each feature subset.

    Each result has shape (subsets, features), with NaN for features outside a subset. The first subset
    contains all uncorrelated features. Each subsequent subset drops the most informative remaining ones,
    so that features masked by stronger predictors can still be detected.
    """
    mutual_info = information_scores(matrices, moments)
    correlation = correlations(matrices, moments)
    subsets = {}
    for name in moments:
        candidates = [
            step.feature
            for step in select_uncorrelated(mutual_info[name], correlation[name])
            if step.selected
        ]
        subsets |= {
            (name, subset_idx): candidates[subset_idx * len(candidates) // SUBSETS :]
            for subset_idx in range(SUBSETS)
            if candidates
        }
    gains = {
        name: np.full((SUBSETS, len(stats.span)), np.nan)
        for name, stats in moments.items()
    }
    if subsets:
        transforms = {
            key: (key[0], partial(Block.columns, chosen=indices))
            for key, indices in subsets.items()
        }
        models = GradientBooster.fit(
            matrices.derive(transforms), dict.fromkeys(subsets, settings)
        )
        for (name, subset_idx), model in models.items():
            gains[name][subset_idx, subsets[name, subset_idx]] = model.importances / (
                model.importances.max() or 1
            )
    return gains


def recursive_boosted_choice(
    matrices: Matrices, moments: Mapping[Name, ClassMoments], settings: BoostSettings
) -> dict[Name, np.ndarray]:
    """Select the features that reach ``MIN_RELATIVE_GAIN`` in any subset from ``compute_subset_gains``."""
    gains = compute_subset_gains(matrices, moments, settings)
    return {
        name: np.flatnonzero((relative_gains >= MIN_RELATIVE_GAIN).any(axis=0))
        for name, relative_gains in gains.items()
    }


def shadow_choice(
    matrices: Matrices, moments: Mapping[Name, ClassMoments], settings: ShadowSettings
) -> dict[Name, np.ndarray]:
    """Select the features accepted by the shadow feature trials."""
    selections = run_shadow_trials(matrices, moments, settings)
    return {
        name: np.flatnonzero(selection.tally.accepted)
        for name, selection in selections.items()
    }
