"""Network variants that group pings by study area, overlapping time window or local date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import DAY, HOUR, calendar_date, midnight, second_of_day
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS
from odflow.operators.endpoints import count_endpoint_flows, hashed_device_endpoints
from odflow.operators.pings import municipal_tracks, tag_areas
from odflow.operators.tally import Tally, tally
from odflow.operators.transitions import (
    DWELL_SECONDS,
    is_last_ping,
    is_move,
    listed_moves_and_last_pings,
)
from odflow.plans.networks import municipal_tally, tally_by_band

LOCAL_TIME_ZONE = "America/Mexico_City"


def study_area_networks(
    pings: DataFrame, zone_list: DataFrame, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Build a banded zone network per study area, using that area's zones and device total."""
    group_keys = ["area", "date"]
    transitions = listed_moves_and_last_pings(
        tag_areas(pings, zone_list), zone_list, group_keys, dwell
    )
    return tally_by_band(transitions, group_keys).network()


def local_day_network(
    pings: DataFrame, tz: str = LOCAL_TIME_ZONE, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Build the municipal network with dates and bands in `tz`, ignoring partition dates."""
    localized_pings = pings.withColumn(
        "date", calendar_date(F.col("utc_timestamp"), tz)
    )
    return municipal_tally(localized_pings, dwell, tz=tz).network()


def count_window_moves(
    transitions: DataFrame, group_keys: Sequence[str], dwell: int | Column
) -> Tally:
    """Count moves and devices from transitions already joined to windows by departure time.

    The input must have a `window_end` column. A window covers a contiguous part of a trajectory,
    so its transitions are the full-day transitions that both depart and arrive within it, and a
    device's last ping in it is the one with no next ping inside the window. The pings therefore
    only need to be sorted once for any number of overlapping windows.
    """
    is_last_in_window = is_last_ping() | (F.col("target_time") > F.col("window_end"))
    return tally(transitions, group_keys, is_move(dwell), is_last_in_window)


def sliding_window_networks(
    pings: DataFrame, zone_list: DataFrame, hours: int = 4, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Build listed-zone networks for windows of `hours` that start on the hour and end by 23:00."""
    last_hour = 23
    if not 1 <= hours <= last_hour:
        raise ValueError(f"a window lasts from 1 to {last_hour} hours")
    second = second_of_day()
    pings_in_range = pings.filter(second.between(0, last_hour * HOUR))
    start_hours = F.sequence(
        F.greatest(F.ceil(second / HOUR) - hours, F.lit(0)).cast("int"),
        F.least(F.floor(second / HOUR), F.lit(last_hour - hours)).cast("int"),
    )
    windowed_transitions = (
        listed_moves_and_last_pings(pings_in_range, zone_list, dwell=dwell, every=HOUR)
        .withColumn("start_hour", F.explode(start_hours))
        .withColumn("window_end", midnight() + (F.col("start_hour") + hours) * HOUR)
    )
    return count_window_moves(
        windowed_transitions, ["date", "start_hour"], dwell
    ).network()


def overnight_moves(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Count devices that moved between their last ping of one day and first ping of the next.

    Daily networks exclude these moves. Pings timestamped outside their partition date are ignored.
    """
    tracks = municipal_tracks(pings).filter(second_of_day().between(0, DAY - 1))
    device_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS).orderBy("date")
    moves = (
        hashed_device_endpoints(tracks, ["date"])
        .withColumn(
            "next", F.lead(F.struct("date", "first_time", "source")).over(device_window)
        )
        .filter(F.col("next.date") == F.date_add("date", 1))
        .select("date", "last_time", "target", "next.first_time", "next.source")
        .toDF("date", "utc_timestamp", "source", "target_time", "target")
        .filter(is_move(dwell))
    )
    return count_endpoint_flows(moves, ["date"]).withColumnRenamed("peso", "n_devices")
