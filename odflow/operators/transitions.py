"""Derive transitions and moves from pings.

A *transition* is two consecutive pings of a device on one day: it leaves `source` at
`utc_timestamp` and reaches `target` at `target_time`. It is a *move* if both zones are non-null,
they differ, and the gap is longer than the dwell threshold. Timestamp ties are broken by zone,
nulls last, so results do not depend on input row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import BANDS, UTC, Bands, ceil_time
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    with_device,
    without_caid,
)
from odflow.operators.endpoints import MAX_ENCODED_ZONES, trajectory_endpoints
from odflow.operators.pings import (
    assign_band,
    filter_zones,
    municipal_tracks,
    decode_zone_ids,
    zone_ranges,
    zone_tracks,
)
from odflow.operators.skew import DeviceSkew, broadcast_if_small, measure_skew
from odflow.operators.trajectories import with_next
from odflow.sources.zone_list import index_zones

DWELL_SECONDS = 300


def gap() -> Column:
    """Return the number of seconds between the two pings of a transition."""
    return F.col("target_time") - F.col("utc_timestamp")


def changes_zone() -> Column:
    """Return a predicate for transitions between two different, non-null zones."""
    return F.col("source") != F.col("target")


def is_move(dwell: int | Column = DWELL_SECONDS) -> Column:
    """Return a predicate for zone changes that take strictly longer than `dwell` seconds."""
    return changes_zone() & (gap() > dwell)


def is_last_ping() -> Column:
    """Return a predicate for the transition that represents a trajectory's last ping."""
    return F.col("target_time").isNull()


def is_last_before(interval: int) -> Column:
    """Return a predicate for a trajectory's last ping up to any multiple of `interval` seconds."""
    return is_last_ping() | (
        ceil_time(F.col("utc_timestamp"), interval) < F.col("target_time")
    )


def pair_with_next_ping(
    tracks: DataFrame,
    keys: Sequence[str] = ("date",),
    keep: Column | None = None,
    load: DeviceSkew | None = None,
) -> DataFrame:
    """Build one transition per ping. A trajectory's last ping has a null target and target time.

    Pass a filter as `keep` rather than applying it afterwards to shuffle fewer heavy-device rows.
    """
    lead_names = {"utc_timestamp": "target_time", "source": "target"}
    pings = tracks.withColumnRenamed("zone", "source")
    return decode_zone_ids(
        with_next(pings, keys, lead_names, load or measure_skew(tracks), keep)
    )


def time_bucket_endpoints(
    tracks: DataFrame, keys: Sequence[str], dwell: int
) -> DataFrame:
    """Return each device's first and last ping per time bucket (the `stretch` column).

    Pings in one bucket are at most `dwell` seconds apart, so only its endpoints can be part of a
    move. At the default threshold that leaves at most one row per device per five minutes, even for
    an id shared by a third of all pings, and most of the aggregation happens map-side.
    """
    if dwell < 0:
        raise ValueError(
            "pings can only be reduced to stretches for a dwell of 0 or more"
        )
    timestamp = F.col("utc_timestamp")
    bucket = ceil_time(timestamp, dwell) if dwell else timestamp
    bucketed = with_device(tracks).withColumn("stretch", bucket)
    return trajectory_endpoints(
        bucketed, [*DEVICE_FINGERPRINT_COLUMNS, *keys, "stretch"]
    )


def link_time_buckets(
    endpoints: DataFrame,
    keys: Sequence[str],
    dwell: int,
    last_ping_condition: Column | None = None,
) -> DataFrame:
    """Return the moves between consecutive `time_bucket_endpoints` and each trajectory's last ping.

    `last_ping_condition` overrides which transitions are kept besides moves. Zones are not decoded.
    """
    window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS, *keys).orderBy(
        "first_time"
    )
    lead_cols = [F.lead(name).over(window) for name in ("first_time", "source")]
    transitions = endpoints.select(
        *keys, *DEVICE_FINGERPRINT_COLUMNS, "last_time", "target", *lead_cols
    ).toDF(
        *keys,
        *DEVICE_FINGERPRINT_COLUMNS,
        "utc_timestamp",
        "source",
        "target_time",
        "target",
    )
    last_ping_condition = (
        is_last_ping() if last_ping_condition is None else last_ping_condition
    )
    return transitions.filter(is_move(dwell) | last_ping_condition)


def _last_ping_condition(every: int | None) -> Column:
    return is_last_before(every) if every else is_last_ping()


def _transitions_by_time_bucket(
    tracks: DataFrame, keys: Sequence[str], dwell: int, every: int | None
) -> DataFrame:
    bucket_seconds = math.gcd(dwell, every) if dwell and every else dwell
    return link_time_buckets(
        time_bucket_endpoints(tracks, keys, bucket_seconds),
        keys,
        dwell,
        _last_ping_condition(every),
    )


def moves_and_last_pings(
    tracks: DataFrame,
    keys: Sequence[str] = ("date",),
    dwell: int = DWELL_SECONDS,
    every: int | None = None,
) -> DataFrame:
    """Return the transitions needed to build a network: moves and each trajectory's last ping.

    If `every` is set, the last ping up to each multiple of `every` seconds is kept as well.
    Tracks are pre-aggregated with `time_bucket_endpoints`, so the plan is independent of device
    skew and the pings are scanned once. Only a negative `dwell` requires a window over all pings.
    Devices are identified by their fingerprint only.
    """
    if dwell < 0:
        keep = is_move(dwell) | _last_ping_condition(every)
        return pair_with_next_ping(
            without_caid(tracks), keys, keep, measure_skew(tracks)
        )
    return decode_zone_ids(_transitions_by_time_bucket(tracks, keys, dwell, every))


def listed_moves_and_last_pings(
    pings: DataFrame,
    zone_list: DataFrame,
    keys: Sequence[str] = ("date",),
    dwell: int = DWELL_SECONDS,
    every: int | None = None,
) -> DataFrame:
    """Compute `moves_and_last_pings` between census zones, using only the pings in `zone_list`.

    The filtering join also encodes each zone key as its index in the list. Time buckets can then
    use hash aggregation, whereas string keys need a sort on both sides of the shuffle. A list that
    is too long to encode falls back to string keys, with the same result.
    """
    in_range, n_entries = zone_ranges(zone_list)
    if dwell < 0 or n_entries > MAX_ENCODED_ZONES:
        tracks = zone_tracks(filter_zones(pings, zone_list), keys)
        return moves_and_last_pings(tracks, keys, dwell, every)
    zones = broadcast_if_small(index_zones(zone_list), n_entries)
    tracks = pings.filter(in_range).select(*keys, "caid", "utc_timestamp", "cvegeo")
    transitions = _transitions_by_time_bucket(
        tracks.join(zones, "cvegeo"), keys, dwell, every
    )
    for zone_col in ("source", "target"):
        joined = transitions.join(zones.toDF(zone_col, "key"), zone_col, "left")
        transitions = joined.withColumn(zone_col, F.col("key")).drop("key")
    return transitions


def with_dwell_time(transitions: DataFrame) -> DataFrame:
    """Add `dwell_time`. It is the gap between two pings, not the time spent in a zone."""
    return transitions.withColumn("dwell_time", gap())


def filter_moves(transitions: DataFrame) -> DataFrame:
    """Drop last pings, same-zone transitions and transitions with a null source or target."""
    return transitions.filter(changes_zone())


def filter_dwell(transitions: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Keep the transitions whose gap is strictly longer than `dwell` seconds."""
    return transitions.filter(gap() > dwell)


def band_by_departure(
    transitions: DataFrame, bands: Bands = BANDS, tz: str = UTC
) -> DataFrame:
    """Assign each transition to the band of its departure time, regardless of arrival time."""
    return assign_band(transitions, bands, tz)


def count_transitions(moves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count `n_moves` per `keys`, source and target. One device can contribute several moves."""
    return moves.groupBy(*keys, "source", "target").agg(F.count("*").alias("n_moves"))


def municipal_moves(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Return all moves between municipalities."""
    return moves_and_last_pings(municipal_tracks(pings), dwell=dwell).filter(
        ~is_last_ping()
    )


def zone_moves(pings: DataFrame, dwell: int = DWELL_SECONDS) -> DataFrame:
    """Return all moves between census zones."""
    return moves_and_last_pings(zone_tracks(pings), dwell=dwell).filter(~is_last_ping())


def consecutive_visits(tracks: DataFrame, load: DeviceSkew) -> DataFrame:
    """Return triples of consecutive visits (`source`, `via`, `target`) per device and day.

    A visit is a run of pings in one zone, of any duration. `target` is null on a day's last leg.
    """
    legs = pair_with_next_ping(without_caid(tracks), keep=changes_zone(), load=load)
    lead_names = {
        "utc_timestamp": "next_time",
        "source": "next_source",
        "via": "target",
    }
    # Legs are already unique, so skip burst deduplication.
    load = DeviceSkew(load.heavy)
    visits = with_next(
        legs.withColumnRenamed("target", "via"), ["date"], lead_names, load
    )
    return visits.select(*DEVICE_FINGERPRINT_COLUMNS, "source", "via", "target")
