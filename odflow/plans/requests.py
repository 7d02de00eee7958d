"""Batch validation and processing of queued custom-window requests.

A request has a request_id, run_date (`yyyy-mm-dd`), time_window (`hh:mm-hh:mm`, UTC), study area,
dwell threshold and a suffix that tags its output file. All fields arrive unvalidated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.clock import HOUR, MINUTE, midnight
from odflow.functions.naming import WINDOW_FILES, output_name
from odflow.operators.pings import drop_anonymous, tag_areas, zone_tracks
from odflow.operators.skew import broadcast_if_small, measure_skew
from odflow.operators.tally import Tally, daily_devices
from odflow.operators.transitions import is_last_before, is_move, pair_with_next_ping
from odflow.plans.variants import count_window_moves
from odflow.sources.zone_list import get_area_zones
from odflow.workspace import checkpoint

# Requests are deduplicated on these columns so that each distinct network is computed once.
WINDOW = ("area", "date", "window_start", "window_end")
NETWORK_KEYS = (*WINDOW, "dwell")

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):([0-5][0-9])"
_TIME_WINDOW_PATTERN = rf"^{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def parse_requests(requests: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Add date, window_start, window_end and `problem` (the first validation error, or null)."""

    def parse_window_bound(hour_group: int) -> Column:
        hours, minutes = (
            F.regexp_extract("time_window", _TIME_WINDOW_PATTERN, index).try_cast("int")
            for index in (hour_group, hour_group + 1)
        )
        return midnight() + hours * HOUR + minutes * MINUTE

    zone_counts = (
        get_area_zones(zone_list).groupBy("area").agg(F.count("*").alias("n_zones"))
    )
    start = F.col("window_start")
    end = F.col("window_end")
    validation_error = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(start.isNull() | (start > end), "bad_window")
        .when(F.col("dwell").isNull(), "bad_dwell")
        .when(F.col("n_zones").isNull(), "no_zones")
    )
    return checkpoint(
        requests.join(zone_counts, "area", "left")
        .withColumn(
            "date", F.regexp_extract("run_date", _DATE_PATTERN, 0).try_cast("date")
        )
        .withColumns(
            {"window_start": parse_window_bound(1), "window_end": parse_window_bound(3)}
        )
        .withColumn("problem", validation_error)
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the parsed requests that passed validation."""
    return parsed.filter(F.col("problem").isNull())


def _filter_requested_pings(
    pings: DataFrame, requests: DataFrame
) -> tuple[DataFrame, int]:
    """Return the pings for the requested dates, and the number of requests.

    The dates are collected into a literal filter to enable partition pruning.
    """
    dates, n_requests = requests.agg(F.collect_set("date"), F.count("*")).first()
    return pings.filter(F.col("date").isin(dates)), n_requests


def _join_request_windows(
    df: DataFrame, windows: DataFrame, n_windows: int
) -> DataFrame:
    """Join rows to `windows` on area and date, keeping those with a timestamp in the window."""
    joined = df.join(broadcast_if_small(windows, n_windows), ["area", "date"])
    return joined.filter(
        F.col("utc_timestamp").between(F.col("window_start"), F.col("window_end"))
    )


def window_devices(
    pings: DataFrame, zone_list: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Count devices (`total_caid`) per distinct valid request window, omitting empty windows."""
    valid = valid_requests(parsed)
    pings, n_valid = _filter_requested_pings(drop_anonymous(pings), valid)
    windows = valid.select(*WINDOW).distinct()
    return daily_devices(
        _join_request_windows(tag_areas(pings, zone_list), windows, n_valid), WINDOW
    )


def count_request_moves(
    pings: DataFrame, zone_list: DataFrame, parsed: DataFrame
) -> Tally:
    """Count moves and devices per distinct valid request, sorting pings once per area and date."""
    valid = valid_requests(parsed)
    pings, n_valid = _filter_requested_pings(pings, valid)
    bounding_windows = valid.groupBy("area", "date").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.min("dwell").alias("least_dwell"),
    )
    keys = ["area", "date", "least_dwell"]
    tracks = zone_tracks(
        _join_request_windows(tag_areas(pings, zone_list), bounding_windows, n_valid),
        keys,
    )
    predicate = is_move(F.col("least_dwell")) | is_last_before(MINUTE)
    transitions = pair_with_next_ping(tracks, keys, predicate, measure_skew(pings))
    matched = _join_request_windows(
        transitions, valid.select(*NETWORK_KEYS).distinct(), n_valid
    )
    return count_window_moves(matched, NETWORK_KEYS, F.col("dwell"))


def build_request_networks(parsed: DataFrame, counts: Tally) -> DataFrame:
    """Return the weighted edges (request_id, source, target, w) of each request that has moves."""
    edges = counts.network().join(valid_requests(parsed), list(NETWORK_KEYS))
    return edges.select("request_id", "source", "target", "w")


def get_request_status(parsed: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each request's status, device total and, if the status is `ok`, output file name."""
    device_totals = totals.select(*WINDOW, "total_caid").distinct()
    device_status = F.when(F.col("total_caid") > 0, "ok").otherwise("no_devices")
    status = F.coalesce("problem", device_status)
    file_name = output_name(
        WINDOW_FILES, F.col("date"), F.col("time_window"), F.col("suffix")
    )
    return parsed.join(device_totals, list(WINDOW), "left").select(
        "request_id",
        status.alias("status"),
        F.when(F.col("problem").isNull(), F.coalesce("total_caid", F.lit(0))).alias(
            "total_caid"
        ),
        F.when(status == "ok", file_name).alias("file_name"),
    )


def check_requests(
    requests: DataFrame, zone_list: DataFrame, pings: DataFrame
) -> DataFrame:
    """Validate each request and return its status without building any networks."""
    parsed = parse_requests(requests, zone_list)
    return get_request_status(parsed, window_devices(pings, zone_list, parsed))
