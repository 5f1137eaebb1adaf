"""Predictions and explanations from the saved models for every row of the feature table."""

from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tallywell.explain import trained, trees
from tallywell.explain.ensemble import TreeEnsemble
from tallywell.explain.linear import LinearTerms
from tallywell.explain.node_tables import load_ensemble, mllib_node_table
from tallywell.explain.shapley import TreeExplainer
from tallywell.functions.answers import argmax, ordinal_decode, softplus
from tallywell.functions.sql import extend, project
from tallywell.learning.families import TREE_FAMILIES, fit_classifier
from tallywell.operators.partitioning import spread
from tallywell.operators.splits import with_class_weights
from tallywell.queries.tables import (
    HAS_LABEL,
    read_feature_table,
    read_holdout_split,
    training_rows,
)
from tallywell.questionnaire import CLASSES, PROBABILITY_COLUMNS, SEED
from tallywell.sources.inputs import read_input, create_local_frame
from tallywell.sources.outputs import MissingInputError, Workspace

EARLY_TREE_COUNT = 10
# Binary target of the saved booster.
BINARY_LABEL_EXPR = f"if({HAS_LABEL}, int(label > 0), NULL)"


def forest_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved forest's predicted class and class probabilities."""
    probability_columns = PROBABILITY_COLUMNS
    scored_df = trees.predict_tree_outputs(
        *read_feature_table(spark, sf_dir),
        _load_forest(spark, sf_dir),
        probability_columns,
        ["row_id"],
    )
    predicted_label_expr = argmax(
        [f"rint({column} * 1e12)" for column in probability_columns]
    )
    return scored_df.selectExpr(
        "row_id",
        f"{ordinal_decode(predicted_label_expr, CLASSES)} AS predicted",
        *probability_columns,
    )


def boosted_margins_and_losses(
    spark: SparkSession, sf_dir: str, early_trees: int = EARLY_TREE_COUNT
) -> DataFrame:
    """Return the saved booster's margins (all trees and first trees), probability and losses for "not normal"."""
    nodes_df = _read_tree_nodes(spark, sf_dir, "boosted")
    full_ensemble = load_ensemble(nodes_df)
    early_ensemble = load_ensemble(nodes_df, tree_limit=early_trees)
    combined_ensemble = replace(
        full_ensemble, value=np.hstack([full_ensemble.value, early_ensemble.value])
    )
    margins_df = trees.predict_tree_outputs(
        *read_feature_table(spark, sf_dir),
        combined_ensemble,
        ["margin", "early_margin"],
        ["row_id", "label"],
    )
    scored_df = extend(
        margins_df, {"probability": "1 / (1 + exp(-margin))", "y": BINARY_LABEL_EXPR}
    )
    loss_exprs = {
        "log_loss": softplus("((1 - 2 * y) * margin)"),
        "squared_loss": "pow(y - probability, 2)",
    }
    return project(
        scored_df, ["row_id", "margin", "early_margin", "probability"], loss_exprs
    )


def linear_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's contribution to the saved linear model's margins."""
    model = LinearTerms.from_table(read_input(spark, sf_dir, "linear_terms"))
    return model.attributions(read_feature_table(spark, sf_dir)[0], "row_id").drop(
        "feature_value"
    )


def tree_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact path-dependent Shapley values for the saved forest and write each class's expected value."""
    forest = _load_forest(spark, sf_dir)
    expected_values_df = create_local_frame(
        spark,
        zip(CLASSES, forest.expected_output),
        "wellbeing_class string, expected_value double",
    )
    Workspace.fresh(spark, "attributions").table("expected_values").replace(
        expected_values_df
    )
    return trees.compute_shapley_values(
        *_read_repartitioned_features(spark, sf_dir), forest, "row_id"
    )


def interventional_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact Shapley values for the saved booster's margin, using the exemplar rows as background data."""
    booster = load_ensemble(_read_tree_nodes(spark, sf_dir, "boosted"))
    background_df = read_input(spark, sf_dir, "exemplar_rows")
    return trees.compute_shapley_values(
        *_read_repartitioned_features(spark, sf_dir), booster, "row_id", background_df
    )


def loss_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute the saved booster's probability and log loss to each feature and write both expected values."""
    booster = load_ensemble(_read_tree_nodes(spark, sf_dir, "boosted"))
    df, features = _read_repartitioned_features(spark, sf_dir)
    df = extend(df, {"y": BINARY_LABEL_EXPR})
    background_df = read_input(spark, sf_dir, "exemplar_rows")
    attributions_df, expected_values_df = trees.loss_attributions(
        df, features, booster, "row_id", "y", background_df
    )
    Workspace.fresh(spark, "loss-attributions").table("expected_values").replace(
        expected_values_df
    )
    return attributions_df


def explain_trained_trees(
    spark: SparkSession,
    sf_dir: str,
    family: str = "regularised_boosting",
    **settings: Any,
) -> DataFrame:
    """Train a tree classifier on the 'train' split, export it as a node table and explain every complete row."""
    if family not in TREE_FAMILIES:
        raise ValueError(
            f"'{family}' is no tree family; choose from {', '.join(TREE_FAMILIES)}."
        )
    df, features = read_holdout_split(spark, sf_dir)
    model = fit_classifier(
        df.filter("split = 'train'"),
        features,
        "row_id",
        len(CLASSES),
        family,
        **settings,
    )
    if model is None:
        raise MissingInputError("There are no labelled rows to train on.")
    workspace = Workspace.fresh(spark, "trained-trees")
    return trained.explain_trees(
        spread(df, "row_id"),
        features,
        ["row_id", "label", "split"],
        model,
        CLASSES,
        workspace,
    )


def path_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature contributions from the splits along each row's decision paths in the saved forest."""
    return trees.compute_path_attributions(
        *_read_repartitioned_features(spark, sf_dir),
        _load_forest(spark, sf_dir),
        "row_id",
    )


def feature_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved booster's mean and mean absolute Shapley interaction value for each feature pair."""
    booster = load_ensemble(_read_tree_nodes(spark, sf_dir, "boosted"))
    return trees.compute_mean_interactions(
        *_read_repartitioned_features(spark, sf_dir), booster
    ).drop("output")


def forest_class_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved forest's mean and mean absolute Shapley interaction values for each class probability."""
    interactions_df = trees.compute_mean_interactions(
        *_read_repartitioned_features(spark, sf_dir), _load_forest(spark, sf_dir)
    )
    return interactions_df.selectExpr(
        f"{ordinal_decode('output', CLASSES)} AS wellbeing_class", "* EXCEPT (output)"
    )


def strongest_interactions(
    spark: SparkSession, sf_dir: str, top_n: int = 3
) -> DataFrame:
    """Return each row's ``top_n`` feature pairs by interaction strength in the saved booster's margin."""
    booster = load_ensemble(_read_tree_nodes(spark, sf_dir, "boosted"))
    return trees.get_top_interactions(
        *_read_repartitioned_features(spark, sf_dir), booster, "row_id", top_n
    )


def class_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value in the saved forest, per class and overall."""
    df, features = _read_repartitioned_features(spark, sf_dir)
    explainer = TreeExplainer(_load_forest(spark, sf_dir), len(features))
    return trees.mean_absolute_attributions(df, features, explainer.explain, CLASSES)


def mllib_forest_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value in a class-balanced MLlib forest fit on complete labelled rows.

    The forest is written as a node table, the format that all queries on saved ensembles accept.
    """
    train_df, features = training_rows(spark, sf_dir)
    train_df = spread(train_df, "row_id")
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        with_class_weights(train_df, "label")
    )
    model = RandomForestClassifier(
        numTrees=100, weightCol="balanced_weight", seed=SEED
    ).fit(assembled_df)
    nodes_df = (
        Workspace.fresh(spark, "mllib-forest")
        .table("tree_nodes")
        .replace(mllib_node_table(spark, model))
    )
    explainer = TreeExplainer(
        load_ensemble(nodes_df, average_class_shares=True), len(features)
    )
    return trees.mean_absolute_attributions(
        train_df, features, explainer.explain, CLASSES
    )


def recount_node_covers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the saved forest's per-node cover (row count) and class probabilities, and write unreached leaves."""
    nodes_df = _read_tree_nodes(spark, sf_dir, "forest")
    workspace = Workspace.fresh(spark, "covers")
    covers_df = workspace.table("covers").replace(
        trees.recompute_covers(
            *read_feature_table(spark, sf_dir), nodes_df, _load_forest(spark, sf_dir)
        )
    )
    unreached_leaves_df = nodes_df.filter("left_child < 0").join(
        covers_df.filter("new_cover = 0"), ["tree_no", "node_no"], "left_semi"
    )
    workspace.table("unreached_leaves").replace(unreached_leaves_df)
    return covers_df


def _read_tree_nodes(spark: SparkSession, sf_dir: str, model_name: str) -> DataFrame:
    return read_input(spark, sf_dir, "tree_nodes").filter(f"model = '{model_name}'")


def _load_forest(spark: SparkSession, sf_dir: str) -> TreeEnsemble:
    return load_ensemble(
        _read_tree_nodes(spark, sf_dir, "forest"), average_class_shares=True
    )


def _read_repartitioned_features(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, list[str]]:
    df, features = read_feature_table(spark, sf_dir)
    return spread(df, "row_id"), features
