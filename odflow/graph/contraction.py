"""Connected components by iterative graph contraction, using only joins and aggregations.

Each iteration labels every node with the minimum of itself and its neighbours, then relabels the
edges to match. A new random ordering per iteration removes a constant fraction of the nodes for any
topology, so even a long path takes a logarithmic number of iterations on a shrinking graph.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.graph.edges import symmetrise_edges
from odflow.workspace import checkpoint, step_tables


def connected_groups(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the connected component (`group`) of each `node` in `edges`, per graph (`keys`).

    Each group is labelled by one of its nodes, chosen deterministically.
    """
    with step_tables(edges.sparkSession) as store:
        edges = store(edges.select(*keys, "source", "target"))
        mappings = []
        for iteration in itertools.count():
            mappings.append(store(_label_by_min_neighbour(edges, keys, iteration)))
            edges = store(contract(edges, mappings[-1], keys))
            if edges.isEmpty():
                break
        groups = mappings.pop()
        for mapping in reversed(mappings):
            groups = remap_groups(mapping, groups, keys)
        return checkpoint(groups)


def _label_by_min_neighbour(
    edges: DataFrame, keys: Sequence[str], iteration: int
) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        # Start with natural order: a star centred on its smallest node collapses in one iteration.
        priority = F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("node"))

    min_neighbour = F.min(F.least(sort_key("source"), sort_key("target")))
    nodes = symmetrise_edges(edges).groupBy(*keys, F.col("source").alias("node"))
    return nodes.agg(min_neighbour["node"].alias("group"))


def contract(edges: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Contract each group into one node, dropping self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        lookup = groups.select(
            *keys,
            F.col("node").alias(endpoint),
            F.col("group").alias(f"{endpoint}_group"),
        )
        edges = edges.join(lookup, [*keys, endpoint])
    cut_edges = edges.filter("source_group != target_group")
    renamed = cut_edges.select(*keys, "source_group", "target_group").toDF(
        *keys, "source", "target"
    )
    return renamed.distinct()


def remap_groups(
    groups: DataFrame, merged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Map each node's group to its new group in `merged`, leaving unmatched groups unchanged."""
    mapping = merged.select(*keys, "node", "group").toDF(*keys, "group", "merged")
    joined = groups.join(mapping, [*keys, "group"], "left")
    return joined.select(*keys, "node", F.coalesce("merged", "group").alias("group"))
