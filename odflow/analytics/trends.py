"""Daily trends, anomalies and similarity metrics for mobility networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.arrays import lower_median, zero_filled
from odflow.functions.clock import is_weekend
from odflow.functions.keys import state_of
from odflow.functions.weights import per_million_weight
from odflow.operators.gram import column_products
from odflow.operators.tally import Tally, attach_device_total, daily_devices
from odflow.operators.transitions import (
    DWELL_SECONDS,
    count_transitions,
    municipal_moves,
)
from odflow.workspace import checkpoint


def typical_day_network(counts: Tally) -> DataFrame:
    """Compute each edge's mean weight by time band, separately for weekdays and weekends.

    The mean covers all days with active devices, so a day without the edge counts as zero.
    """
    daily_totals = (
        counts.totals()
        .withColumn("day_type", F.when(is_weekend(), "weekend").otherwise("weekday"))
        .withColumn("n_days", F.count("*").over(Window.partitionBy("day_type")))
    )
    weight = per_million_weight(F.col("n_moves"), F.col("total_caid"))
    return (
        attach_device_total(counts.counts(), daily_totals)
        .groupBy("day_type", "band_no", "source", "target")
        .agg(
            F.count("*").alias("n_dates"),
            (F.sum(weight) / F.max("n_days")).alias("mean_w"),
        )
    )


def mobility_change_index(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Index each state's municipal moves per device to the same weekday of the first week (base 100)."""
    keys = ["date", "cve_ent"]
    device_counts = daily_devices(pings.dropna(subset=["caid", "cve_ent"]), keys)
    move_counts = (
        municipal_moves(pings, dwell)
        .groupBy("date", state_of("source").try_cast("int").alias("cve_ent"))
        .agg(F.count("*").alias("n_moves"))
    )
    rate = F.col("n_moves") / F.col("n_devices")
    in_first_week = F.datediff("date", "first_date") < 7
    state_weekday_window = Window.partitionBy("cve_ent", F.weekday("date"))
    baseline = F.max(F.when(in_first_week, rate)).over(state_weekday_window)
    index = 100 * F.try_divide(rate, baseline)
    return (
        device_counts.withColumnRenamed("total_caid", "n_devices")
        .join(move_counts, keys, "left")
        .fillna(0, "n_moves")
        .withColumn("first_date", pings.agg(F.min("date")).scalar())
        .select(*keys, "n_devices", "n_moves", index.alias("mobility_index"))
    )


def flow_anomalies(counts: Tally, threshold: int = 3) -> DataFrame:
    """Find days when an edge's move count is at least `threshold` MADs from its median.

    `usual` is the median over days with active devices. `spread` is the median absolute deviation
    (MAD), floored at 1 for the comparison. Unlike mean and variance, both are robust to outliers.
    """
    daily_count = F.struct("date", "n_moves")
    series = (
        counts.counts()
        .groupBy("source", "target")
        .agg(F.collect_list(daily_count).alias("days"))
    )
    active_dates = F.col("active")
    active_day_counts = F.filter(
        "days", lambda day: F.array_contains(active_dates, day["date"])
    )
    deviations = F.transform("days.n_moves", lambda n: F.abs(n - F.col("usual")))
    deviation = F.abs(F.col("n_moves") - F.col("usual"))
    return (
        series.withColumn(
            "active", counts.totals().agg(F.collect_list("date")).scalar()
        )
        .filter(F.size(active_dates) > 0)
        .withColumn(
            "days", zero_filled(active_day_counts, active_dates, "date", "n_moves")
        )
        .withColumn("usual", lower_median(F.col("days.n_moves")))
        .withColumn("spread", lower_median(deviations))
        .select("source", "target", "usual", "spread", F.inline("days"))
        .filter(deviation >= threshold * F.greatest("spread", F.lit(1)))
        .select("date", "source", "target", "n_moves", "usual", "spread")
    )


def day_similarity(moves: DataFrame) -> DataFrame:
    """Compute the cosine similarity of moves per edge and the shared edge count for each pair of days."""
    edges = count_transitions(moves, ["date"])
    dot_products = checkpoint(
        column_products(edges, ["source", "target"], "date", F.col("n_moves"))
    )
    norms = dot_products.filter(F.col("a") == F.col("b")).select(
        "a", F.sqrt("dot").alias("length_a")
    )
    # Generate all date pairs, since days with no shared edges have no row in `dot_products`.
    day_norm = F.struct(F.col("a").alias("b"), F.col("length_a").alias("length_b"))
    later_days = F.filter("calendar", lambda day: day["b"] > F.col("a"))
    cosine = F.col("dot") / (F.col("length_a") * F.col("length_b"))
    return (
        norms.withColumn("calendar", norms.agg(F.collect_list(day_norm)).scalar())
        .select("a", "length_a", F.inline(later_days))
        .join(dot_products, ["a", "b"], "left")
        .fillna(0)
        .select("a", "b", "shared", cosine)
        .toDF("date_a", "date_b", "shared_edges", "cosine")
    )
