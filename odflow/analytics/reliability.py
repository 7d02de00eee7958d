"""Reliability of the municipal network: sampling error, late-arriving pings and shared ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.analytics.devices import device_activity_screen
from odflow.functions.clock import calendar_date
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    has_device,
    row_fingerprint,
)
from odflow.functions.weights import per_million_weight
from odflow.operators.pings import SLICE_KEYS, drop_anonymous, municipal_tracks
from odflow.operators.skew import broadcast_if_small
from odflow.operators.tally import attach_device_total, daily_devices
from odflow.operators.transitions import (
    DWELL_SECONDS,
    band_by_departure,
    count_transitions,
    moves_and_last_pings,
    municipal_moves,
)
from odflow.plans.networks import municipal_tally, tally_by_band
from odflow.sources.archive import days_of
from odflow.workspace import checkpoint


def edge_weight_errors(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Compute the `standard_error` of the weight `w` for each edge of the municipal network.

    The sampling unit is the device, not the move, and `w` is a mean per device. Its standard error
    is sqrt(sum(n^2) - sum(n)^2 / N) / N, where n is the move count of each of the day's N devices,
    including those with no moves.

    Pings without a device id are not treated as a sampled device. Their moves add a constant to `w`
    but are excluded from the standard error and `n_movers`. `top_share` is the share of the edge's
    moves from its most active trajectory, which may be the anonymous one.
    """
    moves = band_by_departure(municipal_moves(pings, dwell))
    n_moves = F.col("n_moves")
    n_devices = F.col("total_caid")
    sampled_moves = F.when(has_device(), n_moves).otherwise(0).cast("double")
    sum_sq_deviations = F.greatest(
        F.col("squares") - F.col("sampled") ** 2 / n_devices, F.lit(0.0)
    )
    edges = (
        count_transitions(moves, [*SLICE_KEYS, *DEVICE_FINGERPRINT_COLUMNS])
        .groupBy(*SLICE_KEYS, "source", "target")
        .agg(
            F.sum(n_moves).alias("n_moves"),
            F.sum(sampled_moves).alias("sampled"),
            F.sum(sampled_moves * sampled_moves).alias("squares"),
            F.count("device").alias("n_movers"),
            (F.max(n_moves) / F.sum(n_moves)).alias("top_share"),
        )
    )
    return attach_device_total(edges, daily_devices(pings)).select(
        *SLICE_KEYS,
        "source",
        "target",
        per_million_weight(n_moves, n_devices).alias("w"),
        per_million_weight(F.sqrt(sum_sq_deviations), n_devices).alias(
            "standard_error"
        ),
        "n_movers",
        "top_share",
    )


def arrival_delays(pings: DataFrame, late_pings: DataFrame) -> DataFrame:
    """Count pings by UTC `clock_date` and `delay_days`, with the cumulative share arrived.

    Use this to decide how long to wait before publishing a day. The arrival date is the partition
    date for stored pings and the delivery date for `late_pings`. A device clock that runs ahead
    produces a negative delay.

    Resent and corrected pings are deduplicated, keeping the earliest arrival. The deduplication key
    is the device id and timestamp, or the timestamp and area codes when the device id is null.
    """
    fallback_key = F.when(
        F.col("caid").isNull(), F.struct("cve_ent", "cve_mun", "cvegeo")
    )
    late_arrivals = late_pings.withColumn(
        "date", calendar_date(F.unix_seconds("delivered_at"))
    )
    all_pings = pings.unionByName(late_arrivals, allowMissingColumns=True).withColumn(
        "place", fallback_key
    )
    fingerprint = row_fingerprint(all_pings.select("caid", "place").schema)
    first_arrivals = all_pings.groupBy("utc_timestamp", *fingerprint).agg(
        F.min("date").alias("date")
    )
    window = Window.partitionBy("clock_date")
    cumulative_share = F.sum("n_pings").over(window.orderBy("delay_days")) / F.sum(
        "n_pings"
    ).over(window)
    return (
        first_arrivals.withColumn("clock_date", calendar_date(F.col("utc_timestamp")))
        .groupBy("clock_date", F.datediff("date", "clock_date").alias("delay_days"))
        .agg(F.count("*").alias("n_pings"))
        .withColumn("share_arrived", cumulative_share)
    )


def late_ping_impact(
    pings: DataFrame, late_pings: DataFrame, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Measure how adding `late_pings` would change each affected day's municipal network.

    Reports device and move counts before and after, and the number of edges added, removed or
    changed. Use this to decide whether a day is worth republishing before rewriting any data.
    """
    group_keys = ["date", "revised"]
    stored_tracks = municipal_tracks(
        pings.filter(F.col("date").isin(days_of(late_pings)))
    )
    tracks = stored_tracks.withColumn(
        "revised", F.explode(F.lit([False, True]))
    ).unionByName(municipal_tracks(late_pings).withColumn("revised", F.lit(True)))

    def sum_before_and_after(count_col: str, prefix: str) -> list[Column]:
        conditions = {"before": ~F.col("revised"), "after": F.col("revised")}
        return [
            F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(
                f"{prefix}_{suffix}"
            )
            for suffix, condition in conditions.items()
        ]

    cells = (
        tally_by_band(moves_and_last_pings(tracks, group_keys, dwell), group_keys)
        .rows.groupBy(*SLICE_KEYS, "source", "target")
        .agg(
            *sum_before_and_after("total_caid", "devices"),
            *sum_before_and_after("n_moves", "moves"),
        )
    )
    total_cols = ("devices_before", "devices_after", "moves_before", "moves_after")
    before = F.col("moves_before")
    after = F.col("moves_after")
    return cells.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in total_cols),
        F.count_if((before == 0) & (after > 0)).alias("n_added"),
        F.count_if((before > 0) & (after == 0)).alias("n_removed"),
        F.count_if((F.least(before, after) > 0) & (before != after)).alias("n_changed"),
    )


def screened_municipal_network(
    pings: DataFrame, outlier_factor: int = 20, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Build the municipal network, excluding null and suspect device ids.

    Pings with a null id, or an id flagged by `device_activity_screen`, come from many physical
    devices. Treating them as a single trajectory would produce spurious moves.
    """
    suspect_ids = checkpoint(
        device_activity_screen(pings, outlier_factor).filter("suspect").select("caid")
    )
    valid_pings = drop_anonymous(pings).join(
        broadcast_if_small(suspect_ids), "caid", "left_anti"
    )
    return municipal_tally(valid_pings, dwell).network()
