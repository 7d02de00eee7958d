"""Functional regions by dominant flows (Nystuen and Dacey, 1961)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.graph.edges import symmetrise_edges
from odflow.operators.transitions import count_transitions
from odflow.workspace import checkpoint


def dominant_flow_regions(moves: DataFrame) -> DataFrame:
    """Return each zone's strength, `parent`, regional `centre` and `depth` below that centre.

    A zone's partner is the neighbour it exchanges the most moves with. Ties are broken by higher
    strength, then by smaller key. The partner becomes the parent only if its strength is strictly
    higher, so the parent relation forms a forest whose roots are the centres.
    """
    partner_strength = F.sum("n_moves").over(Window.partitionBy("target"))
    partner_sort_key = F.struct(
        -F.col("n_moves"), -F.col("strength"), "target", "strength"
    )
    parent = F.when(
        F.col("partner.strength") > F.col("strength"), F.col("partner.target")
    )
    zones = checkpoint(
        count_transitions(symmetrise_edges(moves.select("source", "target")))
        .withColumn("strength", partner_strength)
        .groupBy(F.col("source").alias("cvegeo"))
        .agg(
            F.sum("n_moves").alias("strength"), F.min(partner_sort_key).alias("partner")
        )
        .select(
            "cvegeo",
            "strength",
            parent.alias("parent"),
            F.coalesce(parent, "cvegeo").alias("centre"),
            parent.isNotNull().cast("int").alias("depth"),
            parent.isNull().alias("arrived"),
        )
    )
    # Pointer jumping: each iteration follows the ancestor's pointer, doubling the distance covered.
    while not zones.filter("not arrived").isEmpty():
        ancestors = zones.select("cvegeo", "centre", "depth", "arrived")
        zones = checkpoint(
            zones.drop("arrived")
            .join(ancestors.toDF("centre", "further", "steps", "arrived"), "centre")
            .withColumns(
                {"centre": F.col("further"), "depth": F.col("depth") + F.col("steps")}
            )
            .select(zones.columns)
        )
    return zones.drop("arrived")
