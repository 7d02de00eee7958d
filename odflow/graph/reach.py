"""Daily temporal reachability along time-respecting paths.

The moves are checkpointed once. Each iteration joins them with only the zones whose arrival time
just improved, so the state has one row per day and zone regardless of the number of moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.graph.propagation import relax_until_converged
from odflow.workspace import checkpoint

_REACH_KEYS = ["date", "cvegeo", "origin"]


def temporal_reach(moves: DataFrame) -> DataFrame:
    """Return the earliest `arrival_time` in each zone from the day's busiest source (`origin`).

    A path may combine moves of different devices, but cannot leave a zone before arriving there.
    """
    moves = checkpoint(
        moves.select("date", "source", "target", "utc_timestamp", "target_time")
    )
    busiest = F.min(F.struct(-F.col("count"), "source"))["source"]
    source_stats = moves.groupBy("date", "source").agg(
        F.count("*").alias("count"), F.min("utc_timestamp").alias("first_time")
    )
    origins = source_stats.groupBy("date").agg(
        busiest.alias("cvegeo"),
        busiest.alias("origin"),
        F.min("first_time").alias("arrival_time"),
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        outgoing = moves.join(
            frontier.withColumnRenamed("cvegeo", "source"), ["date", "source"]
        )
        valid = outgoing.filter("utc_timestamp >= arrival_time")
        return valid.selectExpr(
            "date", "target as cvegeo", "origin", "target_time as arrival_time"
        )

    return relax_until_converged(
        origins, _REACH_KEYS, "arrival_time", expand_frontier
    ).filter("cvegeo != origin")
