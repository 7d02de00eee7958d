"""Network backbone extraction with the disparity filter (Serrano, Boguñá and Vespignani, 2009)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extract_backbone(edges: DataFrame, significance: float = 0.2) -> DataFrame:
    """Return the `edges` (source, target, n_moves) that are significant at either endpoint.

    `p_value` is the probability of an edge getting at least its share of an endpoint's moves if
    they were split at random among that endpoint's edges. Unlike a global weight threshold, this
    keeps the main edges of small zones. Each window partition has at most one row per zone.
    """

    def p_value_at(endpoint: str) -> Column:
        window = Window.partitionBy(endpoint)
        share = F.col("n_moves") / F.sum("n_moves").over(window)
        return F.pow(1 - share, F.count("*").over(window) - 1)

    scored_edges = edges.withColumn(
        "p_value", F.least(p_value_at("source"), p_value_at("target"))
    )
    return scored_edges.filter(F.col("p_value") < significance)
