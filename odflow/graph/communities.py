"""Community detection by modularity, based on the Louvain method (Blondel et al., 2008).

Two phases alternate: individual zones move to the neighbouring community with the best modularity
gain, then whole communities do. Each phase partitions the nodes into blocks by municipality, and
each task moves its own nodes while treating the others' communities as fixed. Moves in different
blocks can conflict, so a phase is accepted only if it increases modularity.
"""

from __future__ import annotations

import itertools
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.draws import uniform_draw
from odflow.functions.keys import municipality_of
from odflow.graph.edges import BLOCK_EDGES, symmetrise_edges
from odflow.graph.local_moves import move_nodes
from odflow.workspace import checkpoint, step_tables

# Smaller blocks do not justify the overhead of a separate task.
MIN_BLOCK_LINKS = 2000
# Partitioning affects the result, so the block count depends on the graph, never on cluster size.
MIN_BLOCKS = 8


def mobility_communities(
    moves: DataFrame, min_gain: float = 0.005, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each zone's `strength` and `community`, labelled by the community's smallest key.

    Iteration stops when two consecutive phases change modularity by less than `min_gain` in total.
    Nodes only join a neighbour's community, so disconnected zones never share one.
    """
    with step_tables(moves.sparkSession) as store:
        edges = symmetrise_edges(moves.select("source", "target")).withColumn(
            "weight", F.lit(1)
        )
        zone_graph = community_graph = store(_build_graph(edges))
        labels = _init_singleton_communities(zone_graph)
        n_links, volume, modularity = _compute_graph_stats(zone_graph)
        n_community_links, deltas, move_fraction = n_links, [math.inf], 1.0
        for phase in itertools.count() if n_links else ():
            params = {
                "volume": volume,
                "moving": move_fraction,
                "seed": phase,
                "limit": block_edges,
            }
            if phase % 2 == 0:
                candidate_labels = _run_local_moves(
                    zone_graph, labels, n_links, **params
                )
            else:
                merged = _run_local_moves(
                    community_graph,
                    _init_singleton_communities(community_graph),
                    n_community_links,
                    **params,
                )
                candidate_labels = _remap_labels(labels, merged)
            candidate_labels = store(candidate_labels)
            contracted = store(_contract(zone_graph, candidate_labels))
            n_contracted_links, _, candidate_modularity = _compute_graph_stats(
                contracted
            )
            deltas.append(abs(candidate_modularity - modularity))
            if candidate_modularity > modularity:
                labels, modularity = candidate_labels, candidate_modularity
                community_graph, n_community_links = contracted, n_contracted_links
            elif candidate_modularity < modularity:
                move_fraction /= 2
            if sum(deltas[-2:]) < min_gain:
                break
        community_id = (
            F.min("node").over(Window.partitionBy("community")).alias("community")
        )
        return checkpoint(
            labels.select(F.col("node").alias("cvegeo"), "strength", community_id)
        )


def _build_graph(edges: DataFrame) -> DataFrame:
    """Sum the weights per edge and add a self-loop per node that stores its `strength`."""
    source, weight = F.col("source"), F.col("weight")
    link = F.struct("target", weight, F.lit(0).alias("strength"))
    self_loop = F.struct(
        source.alias("target"), F.lit(0).alias("weight"), weight.alias("strength")
    )
    return (
        edges.select(source, F.inline(F.array(link, self_loop)))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"), F.sum("strength").alias("strength"))
    )


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    nodes = graph.where("source = target").select("source", "strength", "target")
    return nodes.toDF("node", "strength", "community")


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community into a single node."""
    for endpoint in ("source", "target"):
        graph = graph.join(
            labels.select(F.col("node").alias(endpoint), "community"), endpoint
        )
        graph = graph.drop(endpoint).withColumnRenamed("community", endpoint)
    return _build_graph(graph)


def _compute_graph_stats(graph: DataFrame) -> tuple[int, int, float]:
    """Return the link count, total weight and modularity, treating each node as a community."""
    internal = "sum(if(source = target, weight, 0)) / sum(weight)"
    expected = "sum(pow(strength, 2)) / pow(sum(weight), 2)"
    return graph.selectExpr(
        "count(*)", "sum(weight)", f"round({internal} - {expected}, 12)"
    ).first()


def _remap_labels(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel each zone with the community that its current one was merged into."""
    mapping = merged.select("node", "community").toDF("community", "merged")
    joined = labels.join(mapping, "community")
    return joined.select("node", "strength", F.col("merged").alias("community"))


def _run_local_moves(
    graph: DataFrame,
    labels: DataFrame,
    n_links: int,
    *,
    volume: int,
    moving: float,
    seed: int,
    limit: int,
) -> DataFrame:
    """Run local moves on a random fraction (`moving`) of the nodes and return the new labels."""
    block_size = min(limit, max(MIN_BLOCK_LINKS, math.ceil(n_links / MIN_BLOCKS)))
    n_buckets = math.ceil(n_links / block_size)

    def optimise_block(block: pd.DataFrame) -> pd.DataFrame:
        return move_nodes(block, volume)

    size = F.sum("strength").over(Window.partitionBy("community")).alias("size")
    links = (
        graph.join(
            labels.select(F.col("node").alias("target"), "community", size), "target"
        )
        .join(_partition_into_blocks(graph, n_buckets, block_size, seed), "source")
        .withColumn("moves", uniform_draw(F.lit(seed), F.col("source")) < moving)
    )
    # Use several partitions per block so that few tasks receive more than one block.
    blocks = links.repartition(4 * n_buckets, "lane", "piece").groupBy("lane", "piece")
    return blocks.applyInPandas(
        optimise_block, "node string, strength bigint, community string"
    )


def _partition_into_blocks(
    graph: DataFrame, n_buckets: int, block_size: int, seed: int
) -> DataFrame:
    """Hash nodes into buckets by municipality, then split into blocks of about `block_size` links."""
    key_hash = F.xxhash64(F.lit(seed), municipality_of("source"))
    bucket = F.pmod(key_hash, F.lit(n_buckets))
    offset = F.sum("count").over(
        Window.partitionBy(bucket).orderBy(key_hash, "source")
    ) - F.col("count")
    block_index = F.floor(offset / block_size)
    degrees = graph.groupBy("source").count()
    return degrees.select("source", bucket.alias("lane"), block_index.alias("piece"))
