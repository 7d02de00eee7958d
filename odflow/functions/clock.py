"""Time bands, time-of-day windows and date arithmetic.

Times are epoch seconds throughout. Local times use an explicit time zone, UTC by default, so no
result depends on the session or system time zone.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
MINUTE = 60
HOUR = 3600
DAY = 86400

# 0001-01-03 and 9999-12-30: the range of times that have a valid date in every time zone.
MIN_EPOCH_SECONDS = -62_135_424_000
MAX_EPOCH_SECONDS = 253_402_128_000

_CLOCK_TIME_PATTERN = re.compile(r"([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?")


def _parse_clock_time(clock_time: str) -> int:
    match = _CLOCK_TIME_PATTERN.fullmatch(clock_time)
    if not match:
        raise ValueError(f"{clock_time!r} is not a time of day as hh:mm or hh:mm:ss")
    hours, minutes, seconds = map(int, match.groups("0"))
    return hours * HOUR + minutes * MINUTE + seconds


@dataclass(frozen=True)
class ClockRange:
    """A labelled range of wall-clock time within one day. Both bounds are inclusive."""

    label: str
    start: str
    end: str

    def __post_init__(self) -> None:
        if self.first_second > self.last_second:
            raise ValueError(f"{self.start}-{self.end} ends before it starts")

    @property
    def first_second(self) -> int:
        """The start, in seconds since 00:00:00."""
        return _parse_clock_time(self.start)

    @property
    def last_second(self) -> int:
        """The end, in seconds since 00:00:00."""
        return _parse_clock_time(self.end)

    def contains(self, second: Column) -> Column:
        """Return whether a second of the day falls within the range."""
        return second.between(self.first_second, self.last_second)


Bands = Sequence[ClockRange]

# The six time bands of a day, labelled as in network file names.
BANDS: Bands = (
    ClockRange("Madrugada", "00:00:01", "06:00:00"),
    ClockRange("Mañana", "06:00:01", "10:00:00"),
    ClockRange("MedioDia", "10:00:01", "14:00:00"),
    ClockRange("Tarde", "14:00:01", "17:00:00"),
    ClockRange("Noche", "17:00:01", "21:00:00"),
    ClockRange("MediaNoche", "21:00:01", "23:59:59"),
)
# Matrix files use the same bands with lowercase labels.
MATRIX_BANDS: Bands = tuple(replace(band, label=band.label.lower()) for band in BANDS)


def parse_window(text: str) -> ClockRange:
    """Parse `hh:mm-hh:mm`. A window may have zero length but cannot wrap around midnight."""
    start, separator, end = text.partition("-")
    if not separator:
        raise ValueError(f"{text!r} is not a window as hh:mm-hh:mm")
    return ClockRange(text, start, end)


MORNING_PEAK = parse_window("06:00-10:00")


def time_zone(name: str) -> ZoneInfo:
    """The zone with an IANA name such as `America/Mexico_City`; any other name is an error."""
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError:
        raise ValueError(f"{name!r} is not a known time zone") from None


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def floor_time(time: Column, step: int) -> Column:
    """Round `time` down to a multiple of `step` seconds."""
    return time - F.pmod(time, F.lit(step))


def ceil_time(time: Column, step: int) -> Column:
    """Round `time` up to a multiple of `step` seconds."""
    return time + F.pmod(-time, F.lit(step))


def midnight(date: Column | str = "date") -> Column:
    """Return the epoch seconds of 00:00:00 UTC on `date`."""
    return F.unix_date(date).cast("long") * DAY


def _wall_clock_seconds(time: Column, tz: str) -> Column:
    """Convert `time` to local time in `tz`, as seconds since 1970-01-01 00:00:00."""
    if tz == UTC:
        return time
    # Out-of-range times use the UTC offset of the nearest supported time.
    clamped = F.least(
        F.greatest(time, F.lit(MIN_EPOCH_SECONDS)), F.lit(MAX_EPOCH_SECONDS)
    )
    local = F.unix_seconds(
        F.from_utc_timestamp(epoch_to_timestamp(clamped), time_zone(tz).key)
    )
    return local + (time - clamped)


def calendar_date(time: Column, tz: str = UTC) -> Column:
    """Return the date of `time` in `tz`. A time outside the years 1 to 9999 fails the job."""
    date = F.date_from_unix_date(
        F.floor(_wall_clock_seconds(time, tz) / DAY).cast("int")
    )
    error = F.raise_error(F.format_string("the time %s has no calendar date", time))
    return F.when(~time.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), error).otherwise(
        date
    )


def second_of_day(
    tz: str = UTC, time_col: str = "utc_timestamp", date_col: str = "date"
) -> Column:
    """Return wall-clock seconds since 00:00:00 on `date_col`; outside 0-86399 for other days."""
    return _wall_clock_seconds(F.col(time_col), tz) - midnight(date_col)


def band_number(second: Column, bands: Bands = BANDS) -> Column:
    """Return the 1-based index of the band containing a second of the day, or null if none does."""
    ordered = sorted(bands, key=lambda band: band.first_second)
    if not bands or any(
        a.last_second >= b.first_second for a, b in zip(ordered, ordered[1:])
    ):
        raise ValueError("give at least one band, and no two that overlap")
    band_no = F.when(bands[0].contains(second), 1)
    for index, band in enumerate(bands[1:], start=2):
        band_no = band_no.when(band.contains(second), index)
    return band_no


def band_labels(bands: Bands = BANDS) -> Column:
    """Return the labels of `bands` as an array, in band order."""
    return F.lit([band.label for band in bands])


def explode_bands(bands: Bands = BANDS) -> Column:
    """Explode each row into one row per band, numbered from 1 in `band_no`."""
    return F.explode(F.sequence(F.lit(1), F.lit(len(bands)))).alias("band_no")


def band_bounds(date: Column, band: ClockRange, tz: str = UTC) -> tuple[Column, Column]:
    """Return the inclusive start and end of `band` on `date` in `tz`, as epoch seconds."""

    def to_epoch_seconds(second: int) -> Column:
        return F.unix_seconds(
            F.to_utc_timestamp(epoch_to_timestamp(midnight(date) + second), tz)
        )

    return to_epoch_seconds(band.first_second), to_epoch_seconds(band.last_second)


def week_start(date: Column | str = "date") -> Column:
    """Return the Monday on or before `date`."""
    return F.date_sub(date, F.weekday(date))


def is_weekend(date: Column | str = "date") -> Column:
    """Return whether `date` is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def date_range(start: dt.date | str, end: dt.date | str | None = None) -> list[dt.date]:
    """Return every date from `start` to `end` inclusive. `end` defaults to `start`."""
    first, last = (dt.date.fromisoformat(str(day)) for day in (start, end or start))
    if first > last:
        raise ValueError(f"the range {first} to {last} ends before it starts")
    return [
        first + dt.timedelta(days=offset) for offset in range((last - first).days + 1)
    ]
