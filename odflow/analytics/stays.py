"""Derive stays, trips, routes and hourly occupancy from device trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import HOUR, calendar_date, ceil_time
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    with_device,
    without_caid,
)
from odflow.operators.endpoints import unpack_zone_id, pack_time_zone_key
from odflow.operators.pings import (
    drop_anonymous,
    located_device_tracks,
    decode_zone_ids,
    zone_tracks,
)
from odflow.operators.skew import DeviceSkew, measure_skew
from odflow.operators.trajectories import zone_runs
from odflow.operators.transitions import DWELL_SECONDS, changes_zone, consecutive_visits

# A device's location is treated as unknown when the gap between pings exceeds this limit.
MAX_GAP_SECONDS = 12 * HOUR


def stay_episodes(
    pings: DataFrame,
    dwell_threshold: int = DWELL_SECONDS,
    max_gap: int = MAX_GAP_SECONDS,
    skew: DeviceSkew | None = None,
) -> DataFrame:
    """Sessionize each device's consecutive pings in one census zone into stays, which may span midnight."""
    tracks = zone_tracks(drop_anonymous(pings))
    stays = zone_runs(tracks, max_gap, dwell_threshold, skew or measure_skew(pings))
    return stays.select(
        "caid", "start_time", "end_time", F.col("zone").alias("cvegeo"), "n_times"
    )


def stay_to_stay_trips(
    pings: DataFrame,
    dwell_threshold: int = DWELL_SECONDS,
    max_gap: int = MAX_GAP_SECONDS,
    skew: DeviceSkew | None = None,
) -> DataFrame:
    """Aggregate trips between consecutive stays by UTC departure date, ignoring transit zones."""
    tracks = without_caid(zone_tracks(drop_anonymous(pings)))
    stays = zone_runs(tracks, max_gap, dwell_threshold, skew or measure_skew(pings))
    # Stays have a minimum duration and never overlap, which bounds partition size even for hot keys.
    device_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS).orderBy(
        "start_time", "end_time", "source"
    )
    next_stay_columns = {"arrival": F.lead("start_time"), "target": F.lead("source")}
    trip_seconds = F.col("arrival") - F.col("end_time")
    return (
        stays.withColumnRenamed("zone", "source")
        .withColumns(
            {
                name: value.over(device_window)
                for name, value in next_stay_columns.items()
            }
        )
        .filter(changes_zone() & (trip_seconds <= max_gap))
        .groupBy(calendar_date(F.col("end_time")).alias("date"), "source", "target")
        .agg(F.count("*").alias("n_trips"), F.avg(trip_seconds).alias("mean_seconds"))
    )


def frequent_routes(
    pings: DataFrame, min_devices: int = 2, skew: DeviceSkew | None = None
) -> DataFrame:
    """Find same-day sequences of three municipalities followed by at least `min_devices` devices."""
    return (
        consecutive_visits(located_device_tracks(pings), skew or measure_skew(pings))
        .dropna(subset="target")
        .groupBy("source", "via", "target")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_distinct(*DEVICE_FINGERPRINT_COLUMNS).alias("n_devices"),
        )
        .filter(F.col("n_devices") >= min_devices)
    )


def hourly_occupancy(pings: DataFrame, ttl_hours: int = 4) -> DataFrame:
    """Count devices per municipality on each hour, using their latest ping under `ttl_hours` old."""
    # Only a device's latest ping per hour is needed, which bounds the window partition size below.
    latest_pings = (
        with_device(located_device_tracks(pings))
        .groupBy(
            *DEVICE_FINGERPRINT_COLUMNS,
            ceil_time(F.col("utc_timestamp"), HOUR).alias("known_from"),
        )
        .agg(unpack_zone_id(F.max(pack_time_zone_key())).alias("municipality"))
    )
    superseded_at = F.lead("known_from").over(
        Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS).orderBy("known_from")
    )
    expires_at = F.col("known_from") + ttl_hours * HOUR
    occupancy = (
        latest_pings.withColumn(
            "known_until", F.least(superseded_at, expires_at) - HOUR
        )
        .withColumn(
            "hour_time", F.explode(F.sequence("known_from", "known_until", F.lit(HOUR)))
        )
        .groupBy("hour_time", "municipality")
        .agg(F.count("*").alias("n_devices"))
    )
    return decode_zone_ids(occupancy, ["municipality"])
