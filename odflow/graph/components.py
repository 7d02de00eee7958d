"""Weakly and strongly connected components of many graphs at once, using only joins."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.graph.contraction import connected_groups
from odflow.graph.edges import distinct_nodes, reversed_edges
from odflow.graph.propagation import relax_until_converged
from odflow.operators.skew import join_summary
from odflow.workspace import checkpoint, step_tables, run_with_static_plans

# Rounds of trimming nodes with zero in-degree or out-degree before each search for cycles.
TRIM_ROUNDS = 3


def connected_components(
    edges: DataFrame, keys: Sequence[str], *, strong: bool
) -> DataFrame:
    """Return the `component` and its size `n_nodes` for each `node` of each graph (`keys`).

    A component is labelled by its smallest node. With `strong`, two nodes share a component if each
    is reachable from the other; otherwise, edge direction is ignored.
    """
    label_components = _label_strong_components if strong else connected_groups
    edges = edges.select(*keys, "source", "target").distinct()
    groups = run_with_static_plans(edges, lambda df: label_components(df, keys))
    components = groups.groupBy(*keys, "group").agg(
        F.min("node").alias("component"), F.count("*").alias("n_nodes")
    )
    return join_summary(groups, components, *keys, "group").drop("group")


def _label_strong_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label strongly connected components by forward and backward label propagation.

    Each node is labelled with its minimum ancestor and descendant under a random ordering. If both
    are the same node, it belongs to that node's component. Nodes whose labels differ cannot share
    a component, so the edges between them are dropped before the next iteration.
    """
    nodes = distinct_nodes(edges, keys)
    resolved = [nodes.withColumn("group", F.col("node")).limit(0)]
    with step_tables(edges.sparkSession) as store:
        for iteration in itertools.count():
            for _ in range(TRIM_ROUNDS):
                edges = store(_trim_edges(edges, keys))
            if edges.isEmpty():
                break
            labels = store(_propagate_min_labels(edges, keys, iteration))
            is_resolved = F.col("ahead") == F.col("behind")
            resolved.append(labels.filter(is_resolved).select(*keys, "node", "ahead"))
            edges = _filter_same_label_edges(edges, labels.filter(~is_resolved), keys)
        grouped = nodes.join(reduce(DataFrame.union, resolved), [*keys, "node"], "left")
        return checkpoint(grouped.withColumn("group", F.coalesce("group", "node")))


def _trim_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the edges whose source has an incoming edge and whose target has an outgoing edge."""
    transposed = reversed_edges(edges)
    for endpoint in ("source", "target"):
        edges = edges.join(
            transposed.select(*keys, endpoint).distinct(),
            [*keys, endpoint],
            "left_semi",
        )
    return edges


def _propagate_min_labels(
    edges: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Find each node's lowest-hash ancestor (`behind`) and descendant (`ahead`) in one loop."""
    links = edges.withColumn("along", F.lit(True))
    links = links.unionByName(reversed_edges(edges).withColumn("along", F.lit(False)))
    directed_keys = [*keys, "along"]
    label = F.struct(F.xxhash64("node", F.lit(seed)), "node")

    def propagate(labels: DataFrame) -> DataFrame:
        messages = links.join(
            labels.withColumnRenamed("node", "source"), [*directed_keys, "source"]
        )
        return messages.withColumnRenamed("target", "node")

    initial_labels = distinct_nodes(links, directed_keys).withColumn("label", label)
    converged = relax_until_converged(
        initial_labels, [*directed_keys, "node"], "label", propagate
    )
    return converged.groupBy(*keys, "node").agg(
        F.min(F.when(F.col("along"), F.col("label.node"))).alias("behind"),
        F.min(F.when(~F.col("along"), F.col("label.node"))).alias("ahead"),
    )


def _filter_same_label_edges(
    edges: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the edges whose endpoints have the same labels."""
    sources, targets = (
        labels.withColumnRenamed("node", endpoint) for endpoint in ("source", "target")
    )
    labelled = edges.join(sources, [*keys, "source"])
    matched = labelled.join(targets, [*keys, "target", "ahead", "behind"], "left_semi")
    return matched.select(*keys, "source", "target")
