"""Queries that train, validate and tune each classifier family on the numeric feature matrix.

Keyword arguments override a family's default hyperparameters; see ``tallywell.learning.families``.
"""

from dataclasses import replace
from typing import Any

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.answers import argmax
from tallywell.functions.sql import all_finite, array_of, extend, project
from tallywell.learning import mllib, validation
from tallywell.learning.families import FAMILIES, fit_classifier, predict
from tallywell.learning.tuning import TRIALS, search_settings
from tallywell.operators.neighbours import (
    Minkowski,
    nearest_neighbours,
    neighbour_votes,
)
from tallywell.operators.partitioning import spread
from tallywell.queries.tables import (
    HAS_LABEL,
    LACKS_LABEL,
    complete_rows,
    read_feature_table,
    read_holdout_split,
    training_rows,
)
from tallywell.questionnaire import CLASSES, SCALE_COLUMNS, SEED
from tallywell.sources.outputs import Workspace


def logistic_classifier(spark: SparkSession, sf_dir: str, **settings: Any) -> DataFrame:
    """Fit and apply MLlib's regularised multinomial logistic regression."""
    return _predict_with_holdout(spark, sf_dir, "logistic", settings)


def linear_svm_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply one-vs-rest squared-hinge SVMs, using normalised logistic margins as probabilities."""
    return _predict_with_holdout(spark, sf_dir, "linear_svm", settings)


def decision_tree_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply a decision tree with Gini impurity and cost-complexity pruning."""
    return _predict_with_holdout(spark, sf_dir, "decision_tree", settings)


def random_forest_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply MLlib's random forest with bootstrap sampling."""
    df, features = read_holdout_split(spark, sf_dir)
    train_df = spread(df.filter("split = 'train'"), "row_id").sortWithinPartitions(
        "row_id"
    )
    model = mllib.fit_forest(
        train_df,
        features,
        len(CLASSES),
        replace(FAMILIES["random_forest"].defaults, **settings),
    )
    if model:
        path = (Workspace.fresh(spark, "random_forest") / "model").path
        model.save(path)
        model = RandomForestClassificationModel.load(path)
    return predict(df, features, "row_id", len(CLASSES), model, ["label", "split"])


def extra_trees_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply an extra-trees ensemble, which uses random split thresholds."""
    return _predict_with_holdout(spark, sf_dir, "extra_trees", settings)


def adaptive_boosting_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply AdaBoost on decision stumps with real-valued class probabilities."""
    return _predict_with_holdout(spark, sf_dir, "adaptive_boosting", settings)


def gradient_boosting_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply stochastic gradient boosting with feature subsampling at each split."""
    return _predict_with_holdout(spark, sf_dir, "gradient_boosting", settings)


def regularised_boosting_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply second-order boosting with level-wise trees and regularised leaf weights."""
    return _predict_with_holdout(spark, sf_dir, "regularised_boosting", settings)


def leafwise_boosting_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply boosting with leaf-wise (best-first) tree growth."""
    return _predict_with_holdout(spark, sf_dir, "leafwise_boosting", settings)


def symmetric_boosting_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit and apply boosting with symmetric (oblivious) trees, which use one split per level."""
    return _predict_with_holdout(spark, sf_dir, "symmetric_boosting", settings)


def naive_bayes_classifier(
    spark: SparkSession, sf_dir: str, **settings: Any
) -> DataFrame:
    """Fit Gaussian naive Bayes on all labelled complete rows and apply it to every complete row."""
    df, features = complete_rows(spark, sf_dir)
    return _train_save_predict(
        df.filter(HAS_LABEL), df, features, "naive_bayes", settings, ["label"]
    )


def nearest_neighbour_classifier(
    spark: SparkSession, sf_dir: str, num_neighbours: int = 5, power: int = 2
) -> DataFrame:
    """Return uniform and distance-weighted votes for each unlabelled row, using exact k-NN on the scale columns."""
    df = read_feature_table(spark, sf_dir)[0].filter(all_finite(SCALE_COLUMNS))
    points_df = project(
        df, ["label"], {"group": "0", "id": "row_id", "vector": array_of(SCALE_COLUMNS)}
    )
    neighbours_df = nearest_neighbours(
        points_df.filter(HAS_LABEL),
        points_df.filter(LACKS_LABEL),
        num_neighbours,
        Minkowski(power),
    )
    uniform_columns, weighted_columns = (
        [f"{prefix}_{k}" for k in range(len(CLASSES))] for prefix in ("p", "weighted")
    )
    return neighbour_votes(neighbours_df, len(CLASSES)).selectExpr(
        "id AS row_id",
        "neighbour_ids",
        f"{argmax(uniform_columns)} AS prediction",
        *uniform_columns,
        *weighted_columns,
    )


def cross_validated_scores(
    spark: SparkSession, sf_dir: str, family: str = "naive_bayes"
) -> DataFrame:
    """Compute five metrics on the training and validation sets of three stratified folds."""
    return validation.cross_validate(
        *training_rows(spark, sf_dir), "row_id", len(CLASSES), family
    )


def learning_curve(
    spark: SparkSession, sf_dir: str, family: str = "naive_bayes"
) -> DataFrame:
    """Compute training and validation macro F1 for ten increasing training set sizes."""
    return validation.learning_curve(
        *training_rows(spark, sf_dir), "row_id", len(CLASSES), family, SEED
    )


def hyperparameter_search(
    spark: SparkSession, sf_dir: str, trials: int = TRIALS
) -> DataFrame:
    """Tune logistic regression's penalty, regularisation strength and class weights, and return the trials."""
    trial_log = Workspace.fresh(spark, "settings-search").table("trials")
    trials_df = search_settings(
        *training_rows(spark, sf_dir),
        "row_id",
        len(CLASSES),
        "logistic",
        trials,
        SEED,
        trial_log,
    )
    settings = (
        "from_json(model_params, 'c double, penalty string, class_weight string')"
    )
    return extend(trials_df, {"settings": settings}).select(
        "trial_no", "settings.*", "fold_f1", "objective", "is_best"
    )


def _predict_with_holdout(
    spark: SparkSession, sf_dir: str, family: str, settings: dict[str, Any]
) -> DataFrame:
    """Train on a stratified 70% of the labelled rows, then score the 'train', 'test' and unlabelled 'new' splits."""
    df, features = read_holdout_split(spark, sf_dir)
    return _train_save_predict(
        df.filter("split = 'train'"), df, features, family, settings, ["label", "split"]
    )


def _train_save_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: list[str],
    family: str,
    settings: dict[str, Any],
    passthrough_columns: list[str],
) -> DataFrame:
    model_store = Workspace.fresh(scoring_df.sparkSession, family).state("model")
    model_store.save(
        {
            "features": features,
            "model": fit_classifier(
                train_df, features, "row_id", len(CLASSES), family, **settings
            ),
        }
    )
    return predict(
        scoring_df,
        features,
        "row_id",
        len(CLASSES),
        model_store.load()["model"],
        passthrough_columns,
    )
