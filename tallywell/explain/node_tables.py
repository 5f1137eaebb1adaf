"""Tree ensembles stored as tables with one row per node.

The columns are ``tree_no``, ``node_no``, ``left_child``, ``right_child``, ``default_child`` and
``feature_no`` (the last four are -1 at leaves), ``threshold``, ``cover``, ``tree_weight`` and ``leaf_value``.
"""

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.util import JavaMLWritable
from pyspark.sql import DataFrame, SparkSession

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.functions.sql import array_literal
from tallywell.operators.partitioning import collect_at_most
from tallywell.session import new_run_folder
from tallywell.sources.inputs import create_local_frame
from tallywell.sources.outputs import MissingInputError

MAX_NODES = 2_000_000
NODE_SCHEMA = (
    "tree_no int, node_no int, left_child int, right_child int, default_child int, feature_no int, "
    "threshold double, cover double, tree_weight double, leaf_value array<double>"
)


def load_ensemble(
    nodes_df: DataFrame,
    average_class_shares: bool = False,
    tree_limit: int | None = None,
) -> TreeEnsemble:
    """Load an ensemble from a node table. If ``tree_limit`` is set, only trees numbered below it contribute.

    The output is the weighted sum of the leaf values, as in boosting. With ``average_class_shares``, the
    leaves hold class counts and the output is the weighted mean of the class proportions, as in a random forest.
    Nodes are ordered by tree number, then node number.
    """
    rows = sorted(
        collect_at_most(nodes_df, MAX_NODES, "tree nodes"),
        key=lambda row: (row.tree_no, row.node_no),
    )
    if not rows:
        raise MissingInputError("There is no saved ensemble: the node table is empty.")
    table = dict(zip(nodes_df.columns, zip(*rows)))
    index_by_key = {
        key: i for i, key in enumerate(zip(table["tree_no"], table["node_no"]))
    }
    children = (
        np.array(
            [
                index_by_key.get(key, i)
                for i, key in enumerate(zip(table["tree_no"], table[child_col]))
            ]
        )
        for child_col in ("left_child", "right_child", "default_child")
    )
    roots = np.flatnonzero(np.array(table["node_no"]) == 0)
    num_outputs = max(map(len, table["leaf_value"]))
    value = np.array([leaf or [0.0] * num_outputs for leaf in table["leaf_value"]])
    weight = np.array(table["tree_weight"]) * (
        tree_limit is None or np.array(table["tree_no"]) < tree_limit
    )
    if average_class_shares:
        totals = value.sum(axis=1, keepdims=True)
        value = value / np.where(totals == 0, 1, totals)
        weight = weight / weight[roots].sum()
    feature = np.maximum(table["feature_no"], 0)
    return TreeEnsemble(
        roots,
        *children,
        feature,
        np.array(table["threshold"]),
        np.array(table["cover"]),
        value * weight[:, None],
    )


def ensemble_node_table(spark: SparkSession, trees: TreeEnsemble) -> DataFrame:
    """Build a node table (the inverse of ``load_ensemble``) with tree weights of 1 and breadth-first node numbers."""
    rows = []
    for tree_no, root in enumerate(trees.roots.tolist()):
        nodes = [root]
        for node_no, node in enumerate(nodes):
            if trees.is_leaf[node]:
                split = (-1, -1, -1, -1, 0.0)
                value = trees.value[node].tolist()
            else:
                left = len(nodes)
                default = len(nodes) + int(trees.default[node] == trees.right[node])
                split = (
                    left,
                    left + 1,
                    default,
                    trees.feature[node],
                    trees.threshold[node],
                )
                value = []
                nodes += [trees.left[node], trees.right[node]]
            rows.append((tree_no, node_no, *split, trees.cover[node], 1.0, value))
    return create_local_frame(spark, rows, NODE_SCHEMA)


def mllib_node_table(spark: SparkSession, model: JavaMLWritable) -> DataFrame:
    """Convert a fitted MLlib decision tree, random forest or boosted ensemble with numeric splits to a node table."""
    model_dir = new_run_folder(spark, "mllib-trees")
    model.write().save(model_dir)
    model_df = spark.read.parquet(f"{model_dir}/data")
    nodes_df = model_df.selectExpr(
        *(
            ("treeID", "nodeData.*")
            if "treeID" in model_df.columns
            else ("0 AS treeID", "*")
        )
    )
    if not nodes_df.filter("split.numCategories >= 0").isEmpty():
        raise ValueError(
            "Trees with categorical splits can't be converted to a node table."
        )
    has_class_counts = isinstance(
        model, DecisionTreeClassificationModel | RandomForestClassificationModel
    )
    return nodes_df.selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "leftChild AS left_child",
        "rightChild AS right_child",
        "rightChild AS default_child",
        "split.featureIndex AS feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        (
            "reduce(impurityStats, 0D, (total, n) -> total + n)"
            if has_class_counts
            else "impurityStats[0]"
        )
        + " AS cover",
        f"{array_literal(getattr(model, 'treeWeights', [1.0]), 'double')}[treeID] AS tree_weight",
        f"if(leftChild < 0, {'impurityStats' if has_class_counts else 'array(prediction)'}, array()) AS leaf_value",
    )
