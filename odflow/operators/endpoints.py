"""Find the zone and time of each device's first and last ping in a period.

Pings are ordered by time, then zone. Endpoints are found by aggregation instead of ranking, so a
high-volume device is reduced to one row per period and input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.operators.pings import (
    SLICE_KEYS,
    assign_band,
    drop_anonymous,
    is_integral,
    located_device_tracks,
    decode_zone_ids,
)

# A packed key has 17 bits for the municipality id and 45 for the time (epoch +/- a million years).
_ZONE_ID_RANGE = 2**17
_TIME_RANGE = 2**45
_UNLOCATED_ZONE_ID = _ZONE_ID_RANGE - 1
# Maximum number of zero-based zone ids that can be packed in place of municipality ids.
MAX_ENCODED_ZONES = _UNLOCATED_ZONE_ID

AggregateFn = Callable[[Column | str], Column]


def pack_time_zone_key(
    time_col: str = "utc_timestamp", zone_col: str = "zone"
) -> Column:
    """Pack a timestamp and municipality id into a long that sorts by time, then zone (nulls last).

    Spark uses hash aggregation for the minimum of a number, but sorts all rows for the minimum of
    a struct. A timestamp over a million years from the epoch does not fit and fails the job.
    """
    seconds = F.col(time_col).cast("long")
    zone_id = F.coalesce(zone_col, F.lit(_UNLOCATED_ZONE_ID))
    range_error = F.raise_error(
        F.format_string("the time %s is not in epoch seconds", time_col)
    )
    in_range = seconds.between(-_TIME_RANGE, _TIME_RANGE)
    return F.when(~in_range, range_error).otherwise(seconds * _ZONE_ID_RANGE + zone_id)


def unpack_zone_id(packed_key: Column) -> Column:
    """Extract the municipality id from a key built by `pack_time_zone_key`."""
    return F.nullif(
        F.pmod(packed_key, F.lit(_ZONE_ID_RANGE)).cast("int"), F.lit(_UNLOCATED_ZONE_ID)
    )


def _endpoint_aggregates(
    agg_fn: AggregateFn, df: DataFrame, time_col: str, zone_col: str
) -> tuple[Column, Column]:
    """Build aggregates for the time and zone of the first (`F.min`) or last (`F.max`) row."""
    if is_integral(df, time_col) and is_integral(df, zone_col):
        return agg_fn(time_col).alias(time_col), unpack_zone_id(
            agg_fn(pack_time_zone_key(time_col, zone_col))
        ).alias(zone_col)
    ping = agg_fn(F.struct(time_col, F.col(zone_col).isNull(), zone_col))
    return ping[time_col].alias(time_col), ping[zone_col].alias(zone_col)


def trajectory_endpoints(tracks: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return source (first zone), target (last zone), first_time, last_time and n_pings per `keys`."""
    zone, time = F.col("zone"), F.col("utc_timestamp")
    ping_endpoints = {
        "source": zone,
        "target": zone,
        "first_time": time,
        "last_time": time,
    }
    return merge_endpoints(
        tracks.withColumns({**ping_endpoints, "n_pings": F.lit(1)}), keys
    )


def merge_endpoints(endpoints: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge partial `trajectory_endpoints` results into the endpoints of the full trajectory."""
    first_time, source = _endpoint_aggregates(F.min, endpoints, "first_time", "source")
    last_time, target = _endpoint_aggregates(F.max, endpoints, "last_time", "target")
    n_pings = F.sum("n_pings").alias("n_pings")
    return endpoints.groupBy(*keys).agg(source, target, first_time, last_time, n_pings)


def _select_endpoint_ping(banded: DataFrame, agg_fn: AggregateFn) -> DataFrame:
    pings = banded.groupBy(*SLICE_KEYS, "caid").agg(
        *_endpoint_aggregates(agg_fn, banded, "utc_timestamp", "zone")
    )
    return decode_zone_ids(pings, ["zone"])


def first_ping(banded: DataFrame) -> DataFrame:
    """Return the earliest ping per device and slice. Pings without an id count as one device."""
    return _select_endpoint_ping(banded, F.min)


def last_ping(banded: DataFrame) -> DataFrame:
    """Return the latest ping per device and slice. Pings without an id count as one device."""
    return _select_endpoint_ping(banded, F.max)


def device_endpoints(tracks: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Return the `trajectory_endpoints` of identified devices, grouped by `keys` and `caid`."""
    return decode_zone_ids(
        trajectory_endpoints(drop_anonymous(tracks), [*keys, "caid"])
    )


def hashed_device_endpoints(
    tracks: DataFrame, keys: Sequence[str] = SLICE_KEYS
) -> DataFrame:
    """Return endpoints per device fingerprint and `keys`, without decoding zone ids.

    This is cheaper than `device_endpoints` when the result does not need device ids.
    """
    return trajectory_endpoints(
        with_device(drop_anonymous(tracks)), [*DEVICE_FINGERPRINT_COLUMNS, *keys]
    )


def count_endpoint_flows(
    endpoints: DataFrame, keys: Sequence[str] = SLICE_KEYS
) -> DataFrame:
    """Count devices (`peso`) per `keys`, source and target."""
    return decode_zone_ids(
        endpoints.groupBy(*keys, "source", "target").agg(F.count("*").alias("peso"))
    )


def endpoint_flows(pings: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Count devices by first and last municipality per date and standard band, summed by `keys`."""
    return count_endpoint_flows(
        hashed_device_endpoints(assign_band(located_device_tracks(pings))), keys
    )
