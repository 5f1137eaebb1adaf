"""Compute and write per-row attributions and per-class feature importance for trained models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, row_number

from tallywell.explain.linear import LinearTerms
from tallywell.explain.node_tables import ensemble_node_table, load_ensemble
from tallywell.explain.shapley import TreeExplainer
from tallywell.explain.trees import TOP_FEATURES, check_additivity
from tallywell.functions.sql import aggregate, array_literal, to_ddl, literal, project
from tallywell.learning.growth import TreeModel
from tallywell.operators.vectors import as_list_array, map_features
from tallywell.sources.outputs import Workspace

ATTRIBUTIONS = "attributions"
FEATURE_IMPORTANCE = "feature_importance"
TREE_NODES = "tree_nodes"
# Trained trees and their attributions are both in double precision, so they must agree closely.
ADDITIVITY_TOLERANCE = 1e-5
# In a long-format table (one row per key and feature), every Parquet page contains all features. Dictionary encoding
# and min/max statistics are then costly per value for no gain: Zstandard compresses the repeats just as well, and
# the statistics could never prune a page.
_LONG_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def explain_linear(
    df: DataFrame,
    key_col: str,
    model: LinearTerms,
    classes: Sequence[str],
    workspace: Workspace,
    feature_names: Sequence[str],
    materialize: bool = False,
) -> DataFrame:
    """Return one row per key and ``feature``, with its ``feature_value`` and contribution ``phi_k`` to each class margin.

    Set ``materialize`` to store expensive features as one array per key. Spark explodes a materialised array in a
    tight loop, which is cheaper than unpivoting many columns or reading the written table back.
    """
    vectors_df = model.vectors(df, key_col, materialize)
    means, options = model.means(vectors_df), _LONG_TABLE_OPTIONS | {
        f"parquet.column.statistics.enabled#{key_col}": "true"
    }
    attributions_df = model.vector_attributions(
        vectors_df, key_col, feature_names, means
    )
    written_df = workspace.table(ATTRIBUTIONS).replace(attributions_df, options)
    importance_df = model.mean_absolute_attributions(vectors_df, feature_names, means)
    workspace.table(FEATURE_IMPORTANCE).replace(
        get_top_features(importance_df, classes)
    )
    return attributions_df if materialize else written_df


def explain_trees(
    df: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str],
    model: TreeModel,
    classes: Sequence[str],
    workspace: Workspace,
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Export the model as a node table, then explain every row using the reloaded ensemble.

    Returns the passthrough columns and, per class, the probability ``p_k``, the ``expected`` output and an array
    ``phi_k`` of exact Shapley values. Outputs are margins for a booster and class proportions for a forest. The
    job fails unless every row's values add up to the output of the original trained model.
    """
    trained = model.with_base_margins()
    reloaded = load_ensemble(
        workspace.table(TREE_NODES).replace(
            ensemble_node_table(workspace.spark, trained)
        )
    )
    explainer = TreeExplainer(reloaded, len(features))
    expected = reloaded.expected_output
    probability_cols, phi_cols = (
        [f"{prefix}_{k}" for k in range(len(classes))] for prefix in ("p", "phi")
    )

    def explain_batch(x: np.ndarray) -> list:
        phi = explainer.explain(x)
        check_additivity(
            expected + phi.sum(axis=1), trained.output(x), ADDITIVITY_TOLERANCE
        )
        return [
            *model.probabilities(x).T,
            *(as_list_array(phi[:, :, k]) for k in range(len(classes))),
        ]

    schema = to_ddl(
        dict.fromkeys(probability_cols, "double")
        | dict.fromkeys(phi_cols, "array<double>")
    )
    array_exprs = {
        "expected": array_literal(expected.tolist(), "double"),
        **dict(zip(phi_cols, phi_cols)),
    }
    explained_df = project(
        map_features(df, features, explain_batch, schema, passthrough_cols),
        [*passthrough_cols, *probability_cols],
        array_exprs,
    )
    attributions_df = workspace.table(ATTRIBUTIONS).replace(explained_df)
    named_df = project(
        attributions_df,
        phi_cols,
        {"feature": array_literal(feature_names or features, "string")},
    )
    exploded_df = named_df.select(inline(arrays_zip("feature", *phi_cols)))
    workspace.table(FEATURE_IMPORTANCE).replace(get_top_features(exploded_df, classes))
    return attributions_df


def get_top_features(attributions_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the top features per class by mean absolute attribution, given ``feature`` and ``phi_k`` columns."""
    means_df = aggregate(
        attributions_df,
        ["feature"],
        {f"mean_{k}": f"avg(abs(phi_{k}))" for k in range(len(classes))},
    )
    stack_args = ", ".join(
        f"{literal(name)}, feature, mean_{k}" for k, name in enumerate(classes)
    )
    per_class_df = means_df.selectExpr(
        f"stack({len(classes)}, {stack_args}) AS (wellbeing_class, feature, importance)"
    )
    window = Window.partitionBy("wellbeing_class").orderBy(
        F.round("importance", 12).desc(), "feature"
    )
    return per_class_df.withColumn("place", row_number().over(window)).filter(
        f"place <= {TOP_FEATURES}"
    )
