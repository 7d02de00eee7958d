"""Structural metrics of each day's network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.workspace import checkpoint


def daily_network_structure(moves: DataFrame) -> DataFrame:
    """Compute zone, edge, reciprocal edge and triangle counts and transitivity per move date."""
    is_forward = F.col("source") < F.col("target")
    endpoints = F.least("source", "target").alias("a"), F.greatest(
        "source", "target"
    ).alias("b")
    is_mutual = F.some(is_forward) & F.some(~is_forward)
    edges = checkpoint(moves.groupBy("date", *endpoints).agg(is_mutual.alias("mutual")))
    degrees = checkpoint(
        edges.withColumn("zone", F.explode(F.array("a", "b")))
        .groupBy("date", "zone")
        .agg(F.count("*").alias("degree"), F.count_if("mutual").alias("n_mutual"))
    )
    degree = F.col("degree")
    daily_counts = degrees.groupBy("date").agg(
        F.count("*").alias("n_zones"),
        F.shiftright(F.sum(degree + F.col("n_mutual")), 1).alias("n_edges"),
        F.sum("n_mutual").alias("n_reciprocal"),
        F.sum(degree * (degree - 1) / 2).alias("n_wedges"),
    )
    return (
        daily_counts.join(
            _count_triangles(edges, degrees.drop("n_mutual")), "date", "left"
        )
        .fillna(0, "n_triangles")
        .withColumn("transitivity", F.try_divide(3 * F.col("n_triangles"), "n_wedges"))
        .drop("n_wedges")
    )


def _count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count triangles per date by intersecting the adjacency lists of each edge's endpoints.

    Edges are oriented from lower to higher degree, so each triangle is counted once and no
    adjacency list is longer than sqrt(2 * edges), even for a hub.
    """
    for endpoint in "ab":
        edges = edges.join(
            degrees.toDF("date", endpoint, f"degree_{endpoint}"), ["date", endpoint]
        )
    a_is_lower = F.col("degree_a") <= F.col("degree_b")
    oriented_edges = edges.select(
        "date",
        F.when(a_is_lower, F.col("a")).otherwise(F.col("b")).alias("zone"),
        F.when(a_is_lower, F.col("b")).otherwise(F.col("a")).alias("higher"),
    )
    adjacency = oriented_edges.groupBy("date", "zone").agg(
        F.collect_list("higher").alias("above")
    )
    return (
        adjacency.select(
            "date", F.col("above").alias("beside"), F.explode("above").alias("zone")
        )
        .filter(F.size("beside") > 1)
        .join(adjacency, ["date", "zone"])
        .groupBy("date")
        .agg(F.sum(F.size(F.array_intersect("beside", "above"))).alias("n_triangles"))
    )
