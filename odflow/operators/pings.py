"""Projections and filters of pings.

Most operators work on *tracks*: pings projected to date, caid, utc_timestamp and `zone`, where the
zone is either a census zone key or a numeric municipality id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from odflow.functions.clock import (
    BANDS,
    UTC,
    Bands,
    ClockRange,
    band_labels,
    band_number,
    second_of_day,
    time_zone,
)
from odflow.functions.keys import (
    STATE_DIGITS,
    is_located,
    municipality_number,
    padded_key,
)
from odflow.operators.skew import broadcast_if_small
from odflow.sources.zone_list import get_area_zones, drop_empty_zone_keys

SLICE_KEYS = ("date", "band_no")


def project_pings(
    pings: DataFrame, zone: Column, keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Project pings to the track schema."""
    return pings.select(*keys, "caid", "utc_timestamp", zone.alias("zone"))


def drop_unlocated(pings: DataFrame) -> DataFrame:
    """Drop the pings that lack a state or a municipality code."""
    return pings.filter(is_located())


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Drop rows with a null device id, which would otherwise be grouped into one trajectory."""
    return df.filter(F.col("caid").isNotNull())


def municipal_tracks(pings: DataFrame) -> DataFrame:
    """Build municipality tracks. Unlocated pings get a null zone, so no move spans them."""
    return project_pings(pings, municipality_number())


def located_device_tracks(pings: DataFrame) -> DataFrame:
    """Build municipality tracks from the pings that have both a device id and a municipality."""
    return municipal_tracks(drop_anonymous(drop_unlocated(pings)))


def zone_tracks(pings: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Build census zone tracks. Null-zone pings are dropped, making their neighbours adjacent."""
    return project_pings(
        pings.filter(F.col("cvegeo").isNotNull()), F.col("cvegeo"), keys
    )


def is_integral(df: DataFrame, column: str) -> bool:
    """Return whether `column` has an integral data type."""
    return isinstance(df.schema[column].dataType, IntegralType)


def decode_zone_ids(
    df: DataFrame, columns: Sequence[str] = ("source", "target")
) -> DataFrame:
    """Convert numeric municipality ids in `columns` to padded keys. String keys are unchanged."""
    integral_cols = [name for name in columns if is_integral(df, name)]
    return df.withColumns({name: padded_key(F.col(name)) for name in integral_cols})


def zone_ranges(zone_list: DataFrame) -> tuple[Column, int]:
    """Return a range predicate covering every listed `cvegeo`, and the non-empty entry count.

    The predicate uses each state's min and max listed key as literal bounds, so Parquet can skip
    the row groups of other regions.
    """
    zones = drop_empty_zone_keys(zone_list)
    key = F.col("cvegeo")
    # Malformed keys fall into one extra group, so there are at most 101 ranges.
    by_state = zones.groupBy(F.regexp_extract(key, f"^[0-9]{{{STATE_DIGITS}}}", 0))
    ranges = sorted(by_state.agg(F.min(key), F.max(key), F.count("*")).collect())
    in_range = reduce(
        or_, (key.between(low, high) for _, low, high, _ in ranges), F.lit(False)
    )
    return in_range, sum(n_entries for *_, n_entries in ranges)


def filter_zones(pings: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Keep the pings whose `cvegeo` is in the list, pushing `zone_ranges` down to the scan."""
    in_range, n_entries = zone_ranges(zone_list)
    zone_keys = broadcast_if_small(
        drop_empty_zone_keys(zone_list).select("cvegeo"), n_entries
    )
    return pings.filter(in_range).join(zone_keys, "cvegeo", "left_semi")


def tag_areas(pings: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Return one row per ping and study `area` that lists the ping's zone."""
    return pings.join(broadcast_if_small(get_area_zones(zone_list)), "cvegeo")


def filter_time_window(
    pings: DataFrame, window: ClockRange, tz: str = UTC, days: Sequence[dt.date] = ()
) -> DataFrame:
    """Keep the pings inside `window` on their partition date.

    Passing the `days` that `pings` covers adds literal bounds, so Parquet can skip row groups.
    """
    if days:

        def to_epoch_seconds(day: dt.date, second: int) -> list[int]:
            midnight = dt.datetime.combine(day, dt.time(), time_zone(tz))
            local_time = midnight + dt.timedelta(seconds=second)
            # A local time has two possible UTC offsets during a daylight saving transition.
            return [int(local_time.replace(fold=fold).timestamp()) for fold in (0, 1)]

        earliest = min(to_epoch_seconds(min(days), window.first_second))
        latest = max(to_epoch_seconds(max(days), window.last_second))
        pings = pings.filter(F.col("utc_timestamp").between(earliest, latest))
    return pings.filter(window.contains(second_of_day(tz)))


def with_band(df: DataFrame, bands: Bands = BANDS, tz: str = UTC) -> DataFrame:
    """Add `band_no`, the time band of `utc_timestamp` on the row's date; null if none matches."""
    # A temporary column computes the second of day once instead of once per band boundary.
    with_second = df.withColumn("_second", second_of_day(tz))
    return with_second.withColumn("band_no", band_number(F.col("_second"), bands)).drop(
        "_second"
    )


def in_some_band(df: DataFrame, bands: Bands = BANDS, tz: str = UTC) -> Column:
    """Return a predicate for rows in any band, as one range check if the bands leave no gaps."""
    first = min(b.first_second for b in bands)
    last = max(b.last_second for b in bands)
    is_contiguous = (
        sum(b.last_second - b.first_second + 1 for b in bands) == last - first + 1
    )
    if is_contiguous and is_integral(df, "utc_timestamp"):
        return second_of_day(tz).between(first, last)
    return band_number(second_of_day(tz), bands).isNotNull()


def assign_band(df: DataFrame, bands: Bands = BANDS, tz: str = UTC) -> DataFrame:
    """Add `band_no` and drop the rows that fall outside all bands."""
    return with_band(df.filter(in_some_band(df, bands, tz)), bands, tz)


def label_bands(df: DataFrame, bands: Bands = BANDS) -> DataFrame:
    """Replace `band_no` with a `band` label column."""
    label = F.element_at(band_labels(bands), F.col("band_no")).alias("band")
    return df.select(
        [label if column == "band_no" else column for column in df.columns]
    )


def date_spine(df: DataFrame) -> DataFrame:
    """Generate every `date` from the min to the max in `df`, with year/month/day partitions."""
    date_range = df.agg(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    parts = F.split(F.col("date").cast("string"), "-")
    return date_range.select(F.explode("dates").alias("date")).withColumns(
        {"year": parts[0], "month": parts[1], "day": parts[2]}
    )
