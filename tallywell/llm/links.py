"""Compute link counts and connected components for near duplicates without materializing all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, xxhash64

from tallywell.operators.partitioning import checkpoint_frame

FOREST_SCHEMA = "node bigint, root bigint, links bigint"
EDGES_PER_TASK = 1_000_000


def build_link_forest(
    nodes: np.ndarray, copy_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Aggregate the links between ``nodes[src]`` and ``nodes[dst]`` into one row per linked node.

    ``root`` is the representative of the node's connected component, and ``links`` is its number of
    neighbours, weighted by their ``copy_counts``.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copy_counts[dst])
    np.add.at(link_counts, dst, copy_counts[src])
    roots = nodes[_label_components(src, dst, len(nodes))]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def summarize_links(members: DataFrame, forests: DataFrame) -> DataFrame:
    """Replace the ``node`` and ``copies`` columns of ``members`` with ``n_links`` and ``component_id``.

    A node represents ``copies`` mutually linked rows and is identified by their minimum id.
    ``forests`` holds the output of :func:`build_link_forest`, with every link counted exactly once.
    """
    forests = checkpoint_frame(forests)
    components = connected_components(forests.selectExpr("node AS a", "root AS b"))
    node_stats = (
        forests.select("node", "links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )
    # Checkpoint the aggregate, or Spark can't apply skew join optimization to large groups of duplicates.
    return members.join(checkpoint_frame(node_stats), "node", "left").select(
        *(name for name in members.columns if name not in ("node", "copies")),
        expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
        coalesce("component", "node").alias("component_id"),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with the minimum node of its ``component``, ignoring self-loops.

    Uses randomised contraction: each node is mapped to the member of its neighbourhood with the lowest hash,
    which shrinks any graph by a constant factor per round. Once at most ``edges_per_task`` edges remain, one
    task labels them. High-degree nodes only pass through partial aggregates and joins that Spark can split on skew.
    """
    edges = checkpoint_frame(edges.filter("a <> b"))
    mappings = []
    while edges.count() > edges_per_task:
        adjacency = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        neighbours = adjacency.selectExpr(
            "node", "explode(array(node, other)) AS other"
        )
        representative = min_by("other", xxhash64("other", lit(len(mappings))))
        mapping = checkpoint_frame(
            neighbours.groupBy("node").agg(representative.alias("target"))
        )
        for side in "ab":
            edges = (
                edges.join(mapping.toDF(side, "target"), side)
                .drop(side)
                .withColumnRenamed("target", side)
            )
        edges = checkpoint_frame(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        mappings.append(mapping)

    labels = edges.repartition(1).mapInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    if not mappings:
        return labels
    # Node ids are reused across rounds, so each label includes the round in which its component became one node.
    labels = labels.select(
        "node", struct(lit(len(mappings)).alias("round"), "component").alias("label")
    )
    for round_index, mapping in reversed(list(enumerate(mappings))):
        default_label = struct(
            lit(round_index).alias("round"), col("target").alias("component")
        )
        joined = mapping.join(labels.toDF("target", "label"), "target", "left")
        labels = checkpoint_frame(
            joined.select("node", coalesce("label", default_label).alias("label"))
        )
    component_ids = checkpoint_frame(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "label").drop("label")


def _compute_local_components(batches):
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, (src, dst) = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {"node": nodes, "component": nodes[_label_components(src, dst, len(nodes))]}
        )


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
