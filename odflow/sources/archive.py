"""Read a ping archive: Parquet files partitioned as `year=YYYY/month=MM/day=DD`.

Scans use explicit partition paths, so a run lists and opens only the days it needs, regardless of
the size of the archive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from odflow.filesystem import Folder
from odflow.functions.clock import date_range
from odflow.sources.tables import partition_date, with_date

DAY_FOLDER = "year=%Y/month=%m/day=%d"

# Override the session config: skipping a file would make a partial day look complete.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


class MissingColumnsError(ValueError):
    """Raised when a day partition is missing columns that a job requires."""


def format_day_folder(day: dt.date) -> str:
    """Return the partition path for `day`, relative to the archive root."""
    return day.strftime(DAY_FOLDER)


def list_stored_days(spark: SparkSession, root: str) -> list[dt.date]:
    """List the dates that have a zero-padded partition folder in the archive."""
    folders = Folder(spark, root).glob("year=[0-9]???/month=[01][0-9]/day=[0-3][0-9]")
    return [dt.datetime.strptime(name, DAY_FOLDER).date() for name in folders]


def filter_available_days(
    spark: SparkSession, root: str, days: Iterable[dt.date]
) -> list[dt.date]:
    """Return the subset of `days` that have data files in the archive."""
    archive = Folder(spark, root)
    return [
        day for day in sorted(set(days)) if archive.holds_data(format_day_folder(day))
    ]


def days_of(pings: DataFrame) -> list[dt.date]:
    """Return the distinct partition dates in `pings`, sorted."""
    return sorted(row[0] for row in pings.select(partition_date()).distinct().collect())


def scan_days(
    spark: SparkSession,
    root: str,
    days: Sequence[dt.date],
    *,
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read the pings for `days` and add their partition `date`. All days must be available."""
    reader = spark.read.options(
        basePath=root, mergeSchema=merge_schema, **_STRICT_READ_OPTIONS
    )
    if schema:
        reader = reader.schema(schema)
    return with_date(
        reader.parquet(*(f"{root}/{format_day_folder(day)}" for day in days))
    )


def require_columns(
    spark: SparkSession, root: str, days: Iterable[dt.date], columns: Sequence[str]
) -> None:
    """Raise `MissingColumnsError` if the schema of any of `days` is missing any of `columns`.

    Each day is checked separately because a multi-day read would fill missing columns with nulls.
    """
    for day in days:
        if missing := sorted(set(columns) - set(scan_days(spark, root, [day]).columns)):
            raise MissingColumnsError(
                f"the pings of {day} lack the columns {', '.join(missing)}"
            )


def scan_date_range(
    spark: SparkSession,
    root: str,
    start: dt.date | str,
    end: dt.date | str | None = None,
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """Read the pings for an inclusive date range.

    Raises `FileNotFoundError` if any day has no files or, with `skip_missing`, if none has any.
    """
    requested_days = date_range(start, end)
    available_days = filter_available_days(spark, root, requested_days)
    if not available_days or (
        len(available_days) < len(requested_days) and not skip_missing
    ):
        missing = ", ".join(
            str(day) for day in requested_days if day not in available_days
        )
        raise FileNotFoundError(f"{root} has no pings for {missing}")
    return scan_days(spark, root, available_days)


def scan_day(spark: SparkSession, root: str, day: dt.date | str) -> DataFrame:
    """Read the pings for a single day."""
    return scan_date_range(spark, root, day)
