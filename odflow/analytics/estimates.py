"""Approximate aggregations using small, mergeable sketches that avoid shuffling device ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.draws import uniform_draw
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.operators.gram import column_products
from odflow.operators.pings import (
    drop_anonymous,
    located_device_tracks,
    decode_zone_ids,
)
from odflow.operators.transitions import count_transitions, gap
from odflow.workspace import checkpoint

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
REGISTER_BITS = 14
# The relative rank error of a gap quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def rolling_devices(pings: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices per municipality over the trailing `days` calendar days."""
    daily_sketches_df = (
        located_device_tracks(pings)
        .groupBy("date", F.col("zone").alias("municipality"))
        .agg(F.hll_sketch_agg(F.xxhash64("caid"), REGISTER_BITS).alias("sketch"))
    )
    return (
        decode_zone_ids(daily_sketches_df, ["municipality"])
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("date", F.col("age")).alias("date"), "municipality")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_devices"),
            (F.min("age") == 0).alias("seen_that_day"),
        )
        .filter("seen_that_day")
        .drop("seen_that_day")
    )


def gap_quantiles(pings: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of the time between a device's consecutive pings."""
    # Deduplicating limits the window to one row per second, even for the busiest device.
    timestamps_df = (
        with_device(drop_anonymous(pings))
        .select(*DEVICE_FINGERPRINT_COLUMNS, "date", "utc_timestamp")
        .distinct()
    )
    trajectory_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS, "date").orderBy(
        "utc_timestamp"
    )
    gaps_df = timestamps_df.withColumn(
        "target_time", F.lead("utc_timestamp").over(trajectory_window)
    )
    gaps_df = gaps_df.dropna(subset="target_time")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        gap(), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return gaps_df.groupBy("date").agg(
        F.count("*").alias("n_gaps"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def heavy_corridors(moves: DataFrame, inverse_min_share: int = 500) -> DataFrame:
    """Return the edges that account for at least 1 / `inverse_min_share` of all moves.

    At municipality level, per-edge counts are already a small, mergeable summary, so
    `approx_moves` is exact.
    """
    edges_df = count_transitions(moves)
    heavy_hitters_df = edges_df.filter(
        F.col("n_moves") * inverse_min_share >= edges_df.agg(F.sum("n_moves")).scalar()
    )
    return heavy_hitters_df.withColumnRenamed("n_moves", "approx_moves")


def visitor_overlap(
    pings: DataFrame, min_jaccard: float = 0.125, k: int = 4096
) -> DataFrame:
    """Find municipality pairs whose visitor sets have an estimated Jaccard index >= `min_jaccard`.

    Each device id is hashed to a uniform value, and each municipality retains the visitors below
    its sampling rate, chosen to retain about `k` of them (a theta sketch). The intersection of two
    sketches samples the common visitors at the lower of the two rates. The result is exact for
    municipalities with up to about `k` visitors.
    """
    visits_df = located_device_tracks(pings).select(
        "zone", uniform_draw(F.col("caid")).alias("draw")
    )
    sampling_rate = F.least(F.lit(1.0), k / F.approx_count_distinct("draw")).alias(
        "rate"
    )
    # Both broadcast tables have one row per five-character municipality key.
    rates_df = F.broadcast(visits_df.groupBy("zone").agg(sampling_rate))
    sketches_df = checkpoint(
        visits_df.join(rates_df, "zone").filter("draw < rate").distinct()
    )
    sizes_df = sketches_df.groupBy("zone", "rate").agg(
        (F.count("*") / F.col("rate")).alias("size")
    )
    pairs_df = column_products(sketches_df, ["draw"], "zone", F.lit(1), diagonal=False)
    for side in "ab":
        pairs_df = pairs_df.join(
            F.broadcast(sizes_df.toDF(side, f"rate_{side}", f"size_{side}")), side
        )
    intersection_size = F.least(
        F.col("shared") / F.least("rate_a", "rate_b"), "size_a", "size_b"
    )
    jaccard = intersection_size / (
        F.col("size_a") + F.col("size_b") - intersection_size
    )
    overlaps_df = pairs_df.select("a", "b", jaccard).toDF(
        "mun_a", "mun_b", "approx_overlap"
    )
    return decode_zone_ids(
        overlaps_df.filter(F.col("approx_overlap") >= min_jaccard), ["mun_a", "mun_b"]
    )
