"""Feature selection on the complete labelled rows. Each selector writes all rows with only the selected features.

Keyword arguments override a selector's model settings; see ``tallywell.learning.selectors``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import combinations, compress
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.sql import extend, quote
from tallywell.learning import mllib, selectors
from tallywell.learning.forests import ForestSettings
from tallywell.learning.matrices import Matrices
from tallywell.learning.moments import compute_class_moments
from tallywell.learning.shadow_trials import ShadowSettings, run_shadow_trials
from tallywell.operators.cleaning import drop_unselected_columns
from tallywell.operators.encoders import MinMaxScaler
from tallywell.operators.feature_scores import (
    anova_f,
    correlations,
    mutual_information,
    places,
)
from tallywell.operators.partitioning import spread
from tallywell.operators.shadows import with_shadows
from tallywell.queries.tables import complete_rows, read_feature_table, training_rows
from tallywell.questionnaire import CLASSES, SEED
from tallywell.session import run_concurrently
from tallywell.sources.inputs import create_local_frame
from tallywell.sources.outputs import Workspace

NUM_SELECTED_FEATURES = 10
DEFAULT_SETTINGS = selectors.SelectorSettings()
IMPORTANCE_FOREST = ForestSettings(class_weight="none", depth=6)
# Intercept reported for a class with no rows; low enough to make its probability effectively zero.
ABSENT_CLASS_INTERCEPT = -100.0

_HISTORY_SCHEMA = "selection_id bigint, trial_no int, feature string, importance double, shadow_importance double"
_SHADOW_SCHEMA = (
    "feature string, trials int, hits int, importances array<double>, shadow_bars array<double>, "
    "decision string, final_decision string, selected boolean"
)


def anova_selection(
    spark: SparkSession, sf_dir: str, keep: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Rank features by their ANOVA F statistic against the label."""
    train_df, features = training_rows(spark, sf_dir)
    scores = anova_f(train_df, features, "label")
    return _rank_and_select_features(
        spark,
        sf_dir,
        "f_score",
        scores,
        places(scores),
        [score is not None for score in scores],
        keep,
    )


def mutual_information_selection(
    spark: SparkSession, sf_dir: str, keep: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Rank features by their mutual information with the label."""
    train_df, features = training_rows(spark, sf_dir)
    scores = mutual_information(train_df, features, "label")
    is_scored = [score is not None for score in scores]
    return _rank_and_select_features(
        spark,
        sf_dir,
        "mutual_information",
        scores,
        places(scores, decimals=12),
        is_scored,
        keep,
    )


def extra_trees_selection(
    spark: SparkSession, sf_dir: str, keep: int = NUM_SELECTED_FEATURES, **settings: Any
) -> DataFrame:
    """Rank features by normalised Gini importance in extremely randomised trees."""
    matrices, features = _build_training_matrix(spark, sf_dir)
    importances = np.zeros(len(features))
    is_non_constant = np.zeros(len(features), bool)
    with matrices.cached() as cached_matrices:
        if moments := compute_class_moments(cached_matrices, [0]):
            importances = selectors.extra_trees_scores(
                cached_matrices,
                moments,
                replace(DEFAULT_SETTINGS.extra_trees, **settings),
            )[0]
            is_non_constant = moments[0].span > 0
    ranks = places(np.where(is_non_constant, importances, -1))
    return _rank_and_select_features(
        spark, sf_dir, "importance", importances, ranks, is_non_constant, keep
    )


def forest_impurity_importance(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Rank features by normalised Gini importance in an MLlib random forest and report their z-scores."""
    train_df, features = training_rows(spark, sf_dir)
    sorted_df = spread(train_df, "row_id").sortWithinPartitions("row_id")
    forest = mllib.fit_forest(
        sorted_df, features, len(CLASSES), replace(IMPORTANCE_FOREST, **settings)
    )
    importances = (
        forest.featureImportances.toArray() if forest else np.zeros(len(features))
    )
    z_scores = (importances - importances.mean()) / (importances.std() or 1)
    report_rows = zip(features, importances, z_scores, places(importances))
    return create_local_frame(
        spark,
        report_rows,
        "feature string, importance double, z_score double, place int",
    )


def lasso_selection(
    spark: SparkSession, sf_dir: str, keep: int = NUM_SELECTED_FEATURES, **settings: Any
) -> DataFrame:
    """Return L1 logistic regression weights on min-max scaled features, ranked by magnitude for the first class."""
    train_df, features = training_rows(spark, sf_dir)
    weights = np.zeros((len(features) + 1, len(CLASSES)))
    is_non_constant = np.zeros(len(features), bool)
    if model := mllib.fit_logistic(
        train_df, features, len(CLASSES), replace(DEFAULT_SETTINGS.lasso, **settings)
    ):
        ranges = MinMaxScaler.fit(train_df, features).ranges
        min_values, max_values = np.array([ranges[name] for name in features]).T
        adjusted_intercepts = (
            model.intercepts + (min_values - model.mean) / model.span @ model.weights
        )
        weights = np.vstack(
            [
                model.weights,
                np.where(model.is_present, adjusted_intercepts, ABSENT_CLASS_INTERCEPT),
            ]
        )
        is_non_constant = max_values > min_values
    importances = np.abs(weights[:-1, 0])
    ranks = places(np.where(is_non_constant, importances, -1))
    ranked_df = _rank_and_select_features(
        spark, sf_dir, "importance", importances, ranks, is_non_constant, keep
    )
    schema = "feature string, " + ", ".join(
        f"w_{k} double" for k in range(len(CLASSES))
    )
    weights_df = create_local_frame(
        spark, zip([*features, "intercept"], *weights.T), schema
    )
    return weights_df.join(ranked_df, "feature", "left").fillna({"selected": False})


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature pair; null if either feature is constant."""
    train_df, features = training_rows(spark, sf_dir)
    return _build_correlation_table(spark, features, correlations(train_df, features))


def uncorrelated_selection(
    spark: SparkSession, sf_dir: str, threshold: float = selectors.CORRELATION_LIMIT
) -> DataFrame:
    """Among highly correlated features, keep the one with the highest mutual information with the label.

    Also writes all pairwise correlations.
    """
    rows, features = training_rows(spark, sf_dir)
    jobs = [
        partial(correlations, rows, features),
        partial(mutual_information, rows, features, "label"),
    ]
    corr_matrix, mi_scores = run_concurrently(spark, jobs)
    decisions = selectors.select_uncorrelated(
        -np.array(places(mi_scores, decimals=12)), corr_matrix, threshold
    )
    workspace = _write_selected(
        spark,
        sf_dir,
        [features[decision.feature] for decision in decisions if decision.selected],
    )
    workspace.table("correlations").replace(
        _build_correlation_table(spark, features, corr_matrix)
    )
    rows = [
        (
            features[idx],
            selected,
            *(
                (None, None)
                if closest_idx is None
                else (features[closest_idx], corr_matrix[idx, closest_idx])
            ),
        )
        for idx, selected, closest_idx in decisions
    ]
    return create_local_frame(
        spark,
        rows,
        "feature string, selected boolean, closest_feature string, correlation double",
    )


def recursive_boosted_selection(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Select uncorrelated features with high relative gain in boosted trees on any of five shrinking subsets.

    Returns one row per uncorrelated feature: the number of ``subsets`` containing it, how often it met the gain
    threshold (``times_top``), its largest gain relative to a subset's best (``best_relative_gain``), and
    whether it is ``selected``.
    """
    matrices, features = _build_training_matrix(spark, sf_dir, fits=selectors.SUBSETS)
    with matrices.cached() as cached_matrices:
        gains_by_matrix = selectors.compute_subset_gains(
            cached_matrices,
            compute_class_moments(cached_matrices, [0]),
            replace(DEFAULT_SETTINGS.booster, **settings),
        )
    gains = gains_by_matrix.get(0, np.empty((0, len(features))))
    subset_counts = (~np.isnan(gains)).sum(axis=0)
    high_gain_counts = (gains >= selectors.MIN_RELATIVE_GAIN).sum(axis=0)
    _write_selected(spark, sf_dir, list(compress(features, high_gain_counts)))
    report_rows = compress(
        zip(
            features,
            subset_counts,
            high_gain_counts,
            np.nanmax(gains, axis=0, initial=0),
            high_gain_counts > 0,
        ),
        subset_counts,
    )
    return create_local_frame(
        spark,
        report_rows,
        "feature string, subsets int, times_top int, best_relative_gain double, selected boolean",
    )


def shadow_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete labelled rows with a shadow (independently permuted) copy of every feature."""
    return with_shadows(*training_rows(spark, sf_dir), "row_id", SEED)


def shadow_selection(spark: SparkSession, sf_dir: str, **settings: Any) -> DataFrame:
    """Test which non-constant features consistently outperform shadow features and write per-trial importances."""
    report_df = select_by_shadows(
        spark,
        sf_dir,
        "label",
        replace(DEFAULT_SETTINGS.shadow, **settings),
        tentative="drop",
    )
    return report_df.select("feature", "trials", "hits", "decision")


def impurity_shadow_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``shadow_selection`` with impurity-based importance, which is cheaper than Shapley values."""
    return shadow_selection(spark, sf_dir, importance="impurity")


def regression_shadow_selection(
    spark: SparkSession,
    sf_dir: str,
    target: str = "life_scale",
    tentative: str = "settle",
    **settings: Any,
) -> DataFrame:
    """Select the features relevant to a numeric target; see ``select_by_shadows`` and ``ShadowSettings``."""
    return select_by_shadows(
        spark, sf_dir, target, replace(DEFAULT_SETTINGS.shadow, **settings), tentative
    )


def select_by_shadows(
    spark: SparkSession,
    sf_dir: str,
    target: str,
    settings: ShadowSettings,
    tentative: str = "settle",
) -> DataFrame:
    """Run Boruta-style shadow trials against the class ``label``, or a numeric feature on all complete rows.

    Returns one row per non-constant feature other than the target: its standardised ``importances`` and the shadow
    thresholds (``shadow_bars``) per trial, the statistical tests' ``decision``, and the ``final_decision`` after
    applying the ``tentative`` policy ('settle', 'keep' or 'drop').
    """
    df, features = (training_rows if target == "label" else complete_rows)(
        spark, sf_dir
    )
    candidate_features = MinMaxScaler.fit(
        df, [name for name in features if name != target]
    ).varying()
    report_rows, history_rows = [], []
    if candidate_features:
        labelled_df = extend(df, {"label": quote(target)})
        num_classes = len(CLASSES) if target == "label" else 0
        with Matrices.from_frame(
            labelled_df, candidate_features, "row_id", num_classes
        ).cached() as cached_matrices:
            result = run_shadow_trials(cached_matrices, [0], settings)[0]
        trial_stats = result.tally
        final_decisions = result.final_decisions(tentative)
        shadow_thresholds = [
            result.bars[:num_trials] for num_trials in trial_stats.trials
        ]
        outcomes = zip(
            result.scores,
            shadow_thresholds,
            trial_stats.decisions(),
            final_decisions,
            final_decisions == "Accepted",
        )
        report_rows = [
            (*feature_stats, *outcome)
            for *feature_stats, outcome in zip(
                candidate_features, trial_stats.trials, trial_stats.hits, outcomes
            )
        ]
        history_rows = [
            (0, trial_no, candidate_features[idx], *scores)
            for trial_no, idx, *scores in result.history
        ]
    selected_features = [name for name, *_, is_selected in report_rows if is_selected]
    workspace = _write_selected(
        spark, sf_dir, selected_features and [*selected_features, target]
    )
    workspace.table("importance_history").replace(
        create_local_frame(spark, history_rows, _HISTORY_SCHEMA)
    )
    return create_local_frame(spark, report_rows, _SHADOW_SCHEMA)


def _build_training_matrix(
    spark: SparkSession, sf_dir: str, fits: int = 1
) -> tuple[Matrices, list[str]]:
    train_df, features = training_rows(spark, sf_dir)
    return (
        Matrices.from_frame(train_df, features, "row_id", len(CLASSES), fits),
        features,
    )


def _build_correlation_table(
    spark: SparkSession, features: Sequence[str], corr_matrix: np.ndarray
) -> DataFrame:
    pairs = [
        (
            features[i],
            features[j],
            None if np.isnan(corr_matrix[i, j]) else corr_matrix[i, j],
        )
        for i, j in combinations(range(len(features)), 2)
    ]
    return create_local_frame(
        spark, pairs, "feature_a string, feature_b string, correlation double"
    )


def _rank_and_select_features(
    spark: SparkSession,
    sf_dir: str,
    score_column: str,
    scores: Sequence,
    ranks: Sequence[int],
    is_eligible: Sequence,
    keep: int,
) -> DataFrame:
    """Select and write the eligible features ranked in the top ``keep``, and return a report on all features."""
    features = read_feature_table(spark, sf_dir)[1]
    is_selected = [
        bool(eligible) and rank <= keep for rank, eligible in zip(ranks, is_eligible)
    ]
    _write_selected(spark, sf_dir, list(compress(features, is_selected)))
    return create_local_frame(
        spark,
        zip(features, scores, ranks, is_selected),
        f"feature string, {score_column} double, place int, selected boolean",
    )


def _write_selected(
    spark: SparkSession, sf_dir: str, selected_features: Sequence[str]
) -> Workspace:
    workspace = Workspace.fresh(spark, "selection")
    workspace.table("selected_features").replace(
        drop_unselected_columns(*read_feature_table(spark, sf_dir), selected_features)
    )
    return workspace
