"""Intermediate records and aggregate metrics for validating networks and tuning their settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import MORNING_PEAK, ClockRange, second_of_day
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    has_device,
    with_device,
)
from odflow.operators.endpoints import endpoint_flows, pack_time_zone_key
from odflow.operators.pings import (
    SLICE_KEYS,
    assign_band,
    drop_unlocated,
    municipal_tracks,
    decode_zone_ids,
    with_band,
    zone_tracks,
)
from odflow.operators.skew import broadcast_if_small, measure_skew
from odflow.operators.transitions import (
    DWELL_SECONDS,
    band_by_departure,
    changes_zone,
    count_transitions,
    with_dwell_time,
    gap,
    is_last_ping,
    municipal_moves,
    pair_with_next_ping,
)
from odflow.plans.networks import municipal_tally, zone_tally
from odflow.sources.zone_list import get_distinct_zones

DWELL_THRESHOLDS = (0, 60, 300, 600, 1800, 3600)


def device_transitions(pings: DataFrame) -> DataFrame:
    """Return all census zone changes with their dwell time and band, filtering on neither."""
    zone_changes = pair_with_next_ping(
        zone_tracks(pings), keep=changes_zone(), load=measure_skew(pings)
    )
    columns = ["date", "caid", "source", "target", "utc_timestamp", "target_time"]
    return with_band(with_dwell_time(zone_changes.select(columns)))


def daily_device_totals(
    pings: DataFrame, zone_list: DataFrame, window: ClockRange = MORNING_PEAK
) -> DataFrame:
    """Count distinct devices per date: overall, in listed zones, and in those during `window`.

    Network weights are normalized by these totals, so they can convert weights back to counts.
    """
    zones = broadcast_if_small(
        get_distinct_zones(zone_list).withColumn("listed", F.lit(True))
    )
    device_flags = (
        pings.join(zones, "cvegeo", "left")
        .groupBy("date", "caid")
        .agg(
            F.max("listed").alias("listed"),
            F.max(F.col("listed") & window.contains(second_of_day())).alias(
                "in_window"
            ),
        )
    )
    return device_flags.groupBy("date").agg(
        F.count("caid").alias("all_devices"),
        F.count(F.when(F.col("listed"), F.col("caid"))).alias("listed_devices"),
        F.count(F.when(F.col("in_window"), F.col("caid"))).alias("window_devices"),
    )


def network_summary(
    pings: DataFrame, zone_list: DataFrame, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Count devices per day, and moves and edges per band, for the municipal and zone networks."""
    municipal_summary, zone_summary = (
        counts.band_summary().select(F.lit(name).alias("network"), "*")
        for name, counts in (
            ("municipal", municipal_tally(pings, dwell)),
            ("zone", zone_tally(pings, zone_list, dwell)),
        )
    )
    return municipal_summary.unionByName(zone_summary)


def municipal_presence(pings: DataFrame) -> DataFrame:
    """Count all devices and pass-through devices per date, band and municipality.

    A device passes through a municipality if neither its first nor last ping in the band is there.
    """
    tracks = with_device(assign_band(municipal_tracks(drop_unlocated(pings))))
    # Each window partition has one row per municipality, regardless of the device's ping count.
    device_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS, *SLICE_KEYS)
    first, last = F.col("first"), F.col("last")
    is_pass_through = (first > F.min(first).over(device_window)) & (
        last < F.max(last).over(device_window)
    )
    presence = (
        tracks.groupBy(
            *DEVICE_FINGERPRINT_COLUMNS,
            *SLICE_KEYS,
            F.col("zone").alias("municipality"),
        )
        .agg(
            F.min(pack_time_zone_key()).alias("first"),
            F.max(pack_time_zone_key()).alias("last"),
        )
        .withColumn("passing", is_pass_through)
        .groupBy(*SLICE_KEYS, "municipality")
        .agg(
            F.count_if(has_device()).alias("n_devices"),
            F.count_if(has_device() & F.col("passing")).alias("n_passing"),
        )
    )
    return decode_zone_ids(presence, ["municipality"])


def transition_funnel(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Count pings per date by outcome: the start of a municipal move, or an exclusion reason."""
    outcome = (
        F.when(is_last_ping(), "last_ping")
        .when(changes_zone().isNull(), "unlocated")
        .when(gap() <= dwell, "short_gap")
        .when(F.col("band_no").isNull(), "no_band")
        .otherwise("move")
    )
    # Most pings are followed by one in the same municipality. Filter those out early and derive
    # their count by subtracting the other outcomes from the daily total.
    candidates = pair_with_next_ping(
        municipal_tracks(pings), keep=F.coalesce(changes_zone(), F.lit(True))
    )
    outcome_counts = (
        with_band(candidates).groupBy("date", outcome.alias("outcome")).count()
    )
    totals = pings.groupBy("date").agg(
        F.lit("same_place").alias("outcome"), F.count("*")
    )
    is_same_place = F.col("outcome") == "same_place"
    n_other = F.sum(F.when(~is_same_place, F.col("count"))).over(
        Window.partitionBy("date")
    )
    n_pings = F.col("count") - F.when(is_same_place, n_other).otherwise(0)
    funnel = outcome_counts.union(totals).select(
        "date", "outcome", n_pings.alias("n_pings")
    )
    return funnel.filter(F.col("n_pings") > 0)


def dwell_threshold_sweep(
    pings: DataFrame, thresholds: Sequence[int] = DWELL_THRESHOLDS
) -> DataFrame:
    """Count municipal moves, edges and moving devices per date at each dwell threshold."""
    thresholds = sorted(set(thresholds))
    moves = municipal_moves(pings, thresholds[0]).withColumn("gap", gap())
    date = F.col("date")
    edge_cols = [F.col("source"), F.col("target")]
    device_cols = [F.col(name) for name in DEVICE_FINGERPRINT_COLUMNS]
    threshold_counts = (
        F.struct(
            F.lit(dwell).alias("dwell"), F.count_if(F.col("gap") > dwell).alias("n")
        )
        for dwell in thresholds
    )
    is_edge = F.col("source").isNotNull()
    has_moves = F.col("n") > 0
    metrics = (
        moves.groupingSets(
            [[date, *edge_cols], [date, *device_cols]], date, *edge_cols, *device_cols
        )
        .agg(F.array(*threshold_counts).alias("above"))
        .select("date", "source", "device", F.inline("above"))
        .groupBy("date", "dwell")
        .agg(
            F.sum(F.when(is_edge, F.col("n"))).alias("n_moves"),
            F.count_if(is_edge & has_moves).alias("n_edges"),
            F.count_if(has_device() & has_moves).alias("n_movers"),
        )
    )
    grid = (
        pings.select("date")
        .distinct()
        .withColumn("dwell", F.explode(F.lit(thresholds)))
    )
    return grid.join(metrics, ["date", "dwell"], "left").fillna(0)


def od_method_comparison(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Full outer join ping-to-ping move counts with first-to-last-ping device counts by edge."""
    move_counts = count_transitions(
        band_by_departure(municipal_moves(pings, dwell)), SLICE_KEYS
    )
    device_counts = endpoint_flows(pings).filter(changes_zone())
    return move_counts.join(
        device_counts, [*SLICE_KEYS, "source", "target"], "full"
    ).fillna(0)
