"""All-pairs fastest paths and betweenness centrality for municipalities.

All origins are searched at once using iterative joins. Each iteration extends only the paths that
improved in the previous one, so no single task holds the edge list or an origin's search state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.graph.edges import distinct_nodes, reversed_edges
from odflow.graph.propagation import relax_until_converged
from odflow.operators.quantiles import exact_percentiles
from odflow.operators.skew import spread
from odflow.operators.transitions import gap
from odflow.workspace import checkpoint


def median_links(moves: DataFrame) -> DataFrame:
    """Return one row per edge, weighted by the lower median of its moves' gaps in `seconds`."""
    return exact_percentiles(moves, ["source", "target"], gap(), {"seconds": 50}).drop(
        "n"
    )


def fastest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `seconds` from each source to each reachable target.

    Ties are broken by the fewest `hops`. Edge weights (`seconds`) must be positive integers.
    """
    edges = checkpoint(spread(edges, "target"))
    paths = _all_pairs_shortest_paths(edges, distinct_nodes(edges)).filter(
        "origin != node"
    )
    return paths.toDF("source", "target", "seconds", "hops")


def betweenness(edges: DataFrame) -> DataFrame:
    """Compute each `node`'s betweenness centrality, splitting credit among tied fastest paths."""
    edges = checkpoint(spread(edges, "target"))
    nodes = checkpoint(distinct_nodes(edges))
    dependencies = _compute_dependencies(edges, nodes).union(
        nodes.withColumn("passing", F.lit(0.0))
    )
    return dependencies.groupBy("node").agg(F.sum("passing").alias("betweenness"))


def _all_pairs_shortest_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return origin, node, seconds and hops of every fastest path, including zero-length paths."""
    # Encode (seconds, hops) as a single cost: min over a struct would require a sort.
    scale = nodes.count()
    new_cost = F.col("cost") + F.col("seconds") * scale + 1

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        joined = frontier.join(edges, F.col("node") == F.col("source"))
        return joined.select(
            "origin", F.col("target").alias("node"), new_cost.alias("cost")
        )

    initial = nodes.selectExpr("node as origin", "node", "0L as cost")
    return relax_until_converged(
        initial, ["origin", "node"], "cost", expand_frontier
    ).selectExpr(
        "origin", "node", f"cost div {scale} as seconds", f"int(cost % {scale}) as hops"
    )


def _compute_dependencies(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the Brandes dependency (`passing`) of each origin on each `node`."""
    times = _all_pairs_shortest_paths(edges, nodes).drop("hops")
    shortest_path_dag = checkpoint(
        edges.join(times.toDF("origin", "source", "to_source"), "source")
        .join(times.toDF("origin", "target", "to_target"), ["origin", "target"])
        .filter("to_source + seconds = to_target")
        .select("origin", "source", "target")
    )
    origins = nodes.select(
        F.col("node").alias("origin"), "node", F.lit(1.0).alias("amount")
    )
    path_counts = checkpoint(_sum_over_paths(origins, shortest_path_dag))
    inverse_counts = path_counts.withColumn("amount", 1 / F.col("amount"))
    downstream = _sum_over_paths(inverse_counts, reversed_edges(shortest_path_dag))
    joined = path_counts.join(
        downstream.withColumnRenamed("amount", "onward"), ["origin", "node"]
    )
    return joined.select("node", (F.col("amount") * F.col("onward")).alias("passing"))


def _sum_over_paths(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each `amount` along all paths of its origin's DAG; sum what each node receives."""
    received = amounts.limit(0)
    while not amounts.isEmpty():
        amounts = checkpoint(
            edges.join(
                amounts.withColumnRenamed("node", "source"), ["origin", "source"]
            )
            .groupBy("origin", F.col("target").alias("node"))
            .agg(F.sum("amount").alias("amount"))
        )
        received = received.union(amounts)
    return received.groupBy("origin", "node").agg(F.sum("amount").alias("amount"))
