"""Reports on the logs of past runs: predictions, hyperparameter searches and shadow feature selection."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.sql import finite_or_null, project
from tallywell.operators import evaluation, shadows, trial_logs
from tallywell.operators.partitioning import checkpoint_frame
from tallywell.questionnaire import CLASSES
from tallywell.sources.inputs import read_input
from tallywell.sources.outputs import Workspace

MODEL_KEY = ("run_id", "model")
SETTING_PREFIX = "params_"


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full 4x4 confusion matrix for each evaluated model."""
    counts = evaluation.confusion_counts(
        read_input(spark, sf_dir, "fold_predictions"), MODEL_KEY, CLASSES
    )
    return evaluation.confusion_matrix(counts, MODEL_KEY, CLASSES)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1, plus accuracy and averages, for each evaluated model."""
    counts = evaluation.confusion_counts(
        read_input(spark, sf_dir, "fold_predictions"), MODEL_KEY, CLASSES
    )
    return evaluation.class_report(counts, MODEL_KEY)


def fold_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute balanced accuracy, macro precision, recall and F1, and Matthews correlation per model and fold."""
    group_keys = [*MODEL_KEY, "fold"]
    counts = evaluation.confusion_counts(
        read_input(spark, sf_dir, "fold_predictions"), group_keys, CLASSES
    )
    return evaluation.selection_metrics(counts, group_keys)


def compare_models(
    spark: SparkSession, sf_dir: str, results: Workspace | None = None
) -> DataFrame:
    """Summarise model metrics across folds, flag each run's best models and append new runs to ``results``."""
    summaries = evaluation.summarise_folds(fold_metrics(spark, sf_dir), MODEL_KEY)
    comparison = checkpoint_frame(
        evaluation.mark_best(summaries, within=["run_id"], candidate="model")
    )
    (results or Workspace.fresh(spark, "comparison")).table(
        "overall_results"
    ).append_new(comparison, ["run_id"])
    return comparison


def precision_recall_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all points on each model's per-class and micro-averaged precision-recall curves."""
    return evaluation.precision_recall_curves(
        read_input(spark, sf_dir, "fold_predictions"), MODEL_KEY, CLASSES
    )


def average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's average precision, per class and micro-averaged."""
    return evaluation.average_precision(
        read_input(spark, sf_dir, "fold_predictions"), MODEL_KEY, CLASSES
    )


def optimisation_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running best objective after each logged trial and flag each study's best trial."""
    return trial_logs.best_so_far(
        _deduplicate_trials(read_input(spark, sf_dir, "search_trials"), [])
    )


def parameter_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of objective variance explained by each hyperparameter in each logged study."""
    trials = read_input(spark, sf_dir, "search_trials")
    param_columns = {
        name.removeprefix(SETTING_PREFIX): name
        for name in trials.columns
        if name.startswith(SETTING_PREFIX)
    }
    return trial_logs.setting_importance(
        _deduplicate_trials(trials, list(param_columns.values())), param_columns
    )


def shadow_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the logged shadow trials to mark each feature as accepted, rejected or tentative."""
    return shadows.replay_decisions(read_input(spark, sf_dir, "importance_history"))


def shadow_importance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardised importances of features and shadow baselines per selection run and write them as CSV."""
    report = checkpoint_frame(
        shadows.importance_report(read_input(spark, sf_dir, "importance_history"))
    )
    Workspace.fresh(spark, "shadow-report").csv("importance_report").replace(report)
    return report


def _deduplicate_trials(trials: DataFrame, settings: list[str]) -> DataFrame:
    """Deduplicate trials, setting the objective to null unless the trial completed with a finite value."""
    objective_expr = (
        f"if(trial_state = 'COMPLETE', {finite_or_null('objective')}, NULL)"
    )
    return project(
        trials, ["study_id", "trial_no", *settings], {"objective": objective_expr}
    ).distinct()
