"""Jobs that publish the standard networks for selected days from a ping archive to CSV files.

Each job reads only the requested day partitions, processes them in one query plan, overwrites those
days' files and returns a report per requested day.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.arrays import array_sum
from odflow.functions.clock import BANDS, MATRIX_BANDS, UTC, Bands, ClockRange
from odflow.functions.naming import (
    MATRIX_FILES,
    MUNICIPAL_FILES,
    WINDOW_FILES,
    ZONE_FILES,
    FileKind,
)
from odflow.operators.pings import SLICE_KEYS, filter_time_window
from odflow.operators.tally import Tally
from odflow.operators.transitions import DWELL_SECONDS
from odflow.plans.networks import endpoint_rows, municipal_tally, zone_tally
from odflow.sinks.csv_files import (
    build_file_manifest,
    list_published_files,
    unpublish_files,
    write_band_csv,
    write_matrix_csv,
)
from odflow.sources.archive import (
    MissingColumnsError,
    filter_available_days,
    days_of,
    require_columns,
    scan_days,
)
from odflow.sources.zone_list import read_zone_entries
from odflow.workspace import checkpoint

log = logging.getLogger(__name__)

OK = "ok"
MISSING = "missing"
NO_DEVICES = "no_devices"
FAILED = "failed"

# A day with zero counts is checked for these columns before it is published as empty.
_MUNICIPAL_COLUMNS = ("caid", "utc_timestamp", "cve_ent", "cve_mun")
_ZONE_COLUMNS = ("caid", "utc_timestamp", "cvegeo")


@dataclass(frozen=True)
class PublishedFile:
    """A published file with its data row count and total devices (matrix) or moves (network)."""

    band: str
    name: str
    n_rows: int = 0
    n_counted: int = 0


@dataclass(frozen=True)
class DayReport:
    """The result of publishing one requested day.

    If the day has no devices, files from earlier runs are removed and listed in `withdrawn`. A
    missing day may just be unreachable, so its earlier files are kept and listed in `remaining`.
    """

    date: dt.date
    status: str
    files: tuple[PublishedFile, ...] = ()
    total_caid: int | None = None
    error: str | None = None
    withdrawn: tuple[str, ...] = ()
    remaining: tuple[str, ...] = ()

    @property
    def n_rows(self) -> int:
        """Total number of data rows across the day's files."""
        return sum(file.n_rows for file in self.files)

    @property
    def n_counted(self) -> int:
        """Total number of devices or moves across the day's files."""
        return sum(file.n_counted for file in self.files)


def _files_by_day(
    manifest: DataFrame, slice_counts: dict
) -> dict[dt.date, tuple[PublishedFile, ...]]:
    """Group the manifest's files by day, given (n_rows, n_counted) for each non-empty slice."""
    return {
        day: tuple(
            PublishedFile(
                file.band, file.file_name, *slice_counts.get((day, file.band_no), ())
            )
            for file in files
        )
        for day, files in groupby(
            sorted(manifest.collect()), key=lambda file: file.date
        )
    }


def _report_missing_days(
    spark: SparkSession,
    days: set[dt.date],
    output: str,
    kind: FileKind,
    bands: Bands,
    tag: str,
) -> dict[dt.date, DayReport]:
    existing_files = (
        list_published_files(build_file_manifest(spark, days, kind, bands, tag), output)
        if days
        else {}
    )
    return {
        day: DayReport(day, MISSING, remaining=names)
        for day, names in existing_files.items()
    }


def publish_endpoint_matrices(
    spark: SparkSession,
    dataset: str,
    days: Iterable[dt.date],
    output: str,
    *,
    bands: Bands = MATRIX_BANDS,
    tz: str = UTC,
    pad_state: bool = True,
) -> list[DayReport]:
    """Publish `red_municipal_<band>_<YYYY_MM_DD>.csv` for every band of each day with pings."""
    days = sorted(set(days))
    reports = {}
    if available_days := filter_available_days(spark, dataset, days):
        rows = checkpoint(
            endpoint_rows(
                scan_days(spark, dataset, available_days), bands, tz, pad_state
            )
        )
        device_count = array_sum(F.col("cells.peso"), "long")
        slices = (
            rows.groupBy(*SLICE_KEYS).agg(F.count("*"), F.sum(device_count)).collect()
        )
        slice_counts = {
            (day, band): (n_zones * n_zones, n_devices)
            for day, band, n_zones, n_devices in slices
        }
        days_with_devices = {day for day, _, _, n_devices in slices if n_devices}
        require_columns(
            spark, dataset, set(available_days) - days_with_devices, _MUNICIPAL_COLUMNS
        )
        days_with_pings = {day for day, _ in slice_counts}
        if days_to_check := sorted(set(available_days) - days_with_pings):
            days_with_pings.update(days_of(scan_days(spark, dataset, days_to_check)))
        manifest = write_matrix_csv(rows, days_with_pings, output, bands)
        for day, files in _files_by_day(manifest, slice_counts).items():
            reports[day] = DayReport(day, OK, files)
    reports |= _report_missing_days(
        spark, set(days) - set(reports), output, MATRIX_FILES, bands, ""
    )
    return [reports[day] for day in days]


def backfill_endpoint_matrices(
    spark: SparkSession, dataset: str, days: Iterable[dt.date], output: str, **options
) -> list[DayReport]:
    """Run `publish_endpoint_matrices` without letting a failed day stop the others."""
    return isolate_failures(
        lambda batch: publish_endpoint_matrices(
            spark, dataset, batch, output, **options
        ),
        sorted(set(days)),
    )


def isolate_failures(
    publish: Callable[[Sequence[dt.date]], list[DayReport]], days: Sequence[dt.date]
) -> list[DayReport]:
    """Run `publish` on all `days`, recursively bisecting failed batches to isolate failing days.

    A range without failures needs only one query plan. Skipping corrupt files instead would publish
    a partial day as if it were complete.
    """
    try:
        return publish(days)
    except (PySparkException, Py4JJavaError, OSError, MissingColumnsError) as error:
        if len(days) > 1:
            mid = len(days) // 2
            return isolate_failures(publish, days[:mid]) + isolate_failures(
                publish, days[mid:]
            )
        reason = str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
        log.error("%s was not published: %s", days[0], reason)
        return [DayReport(days[0], FAILED, error=reason)]


def _publish_networks(
    spark: SparkSession,
    dataset: str,
    days: Iterable[dt.date],
    output: str,
    build_tally: Callable[[DataFrame], Tally],
    kind: FileKind,
    tag: str,
    bands: Bands,
) -> list[DayReport]:
    days = sorted(set(days))
    reports = {}
    if available_days := filter_available_days(spark, dataset, days):
        tally = build_tally(scan_days(spark, dataset, available_days)).computed()
        slices = tally.band_summary(bands).collect()
        slice_counts = {
            (row.date, row.band_no): (row.n_edges, row.n_moves) for row in slices
        }
        device_totals = {row.date: row.total_caid for row in slices}
        days_with_moves = {row.date for row in slices if row.n_moves}
        required_columns = (
            _MUNICIPAL_COLUMNS if kind == MUNICIPAL_FILES else _ZONE_COLUMNS
        )
        require_columns(
            spark, dataset, set(available_days) - days_with_moves, required_columns
        )
        manifest = write_band_csv(
            tally.network(), device_totals, output, kind, tag, bands
        )
        for day, files in _files_by_day(manifest, slice_counts).items():
            reports[day] = DayReport(day, OK, files, device_totals[day])
        if days_without_devices := [
            day for day in available_days if day not in device_totals
        ]:
            stale_files = list_published_files(
                build_file_manifest(spark, days_without_devices, kind, bands, tag),
                output,
            )
            for day, names in stale_files.items():
                unpublish_files(spark, output, names)
                reports[day] = DayReport(day, NO_DEVICES, total_caid=0, withdrawn=names)
    reports |= _report_missing_days(
        spark, set(days) - set(reports), output, kind, bands, tag
    )
    return [reports[day] for day in days]


def publish_municipal_networks(
    spark: SparkSession,
    dataset: str,
    days: Iterable[dt.date],
    output: str,
    *,
    dwell: int = DWELL_SECONDS,
    tag: str = "",
    bands: Bands = BANDS,
    tz: str = UTC,
) -> list[DayReport]:
    """Publish `[<tag>_]od_municipio_all_<YYYY_MM_DD>_<band>.csv` for each day with devices."""

    def build_tally(pings: DataFrame) -> Tally:
        return municipal_tally(pings, dwell, bands, tz)

    return _publish_networks(
        spark, dataset, days, output, build_tally, MUNICIPAL_FILES, tag, bands
    )


def publish_zone_networks(
    spark: SparkSession,
    dataset: str,
    days: Iterable[dt.date],
    output: str,
    *,
    zone_csv: str,
    dwell: int = DWELL_SECONDS,
    tag: str = "",
    bands: Bands = BANDS,
    tz: str = UTC,
) -> list[DayReport]:
    """Publish `[<tag>_]od_cvegeo_<YYYY_MM_DD>_<band>.csv` for days with devices in listed zones."""
    zones = read_zone_entries(spark, zone_csv)

    def build_tally(pings: DataFrame) -> Tally:
        return zone_tally(pings, zones, dwell, bands, tz)

    return _publish_networks(
        spark, dataset, days, output, build_tally, ZONE_FILES, tag, bands
    )


def publish_window_networks(
    spark: SparkSession,
    dataset: str,
    days: Iterable[dt.date],
    output: str,
    *,
    window: ClockRange,
    zone_csv: str,
    dwell: int = DWELL_SECONDS,
    tag: str = "",
    tz: str = UTC,
) -> list[DayReport]:
    """Publish `[<tag>_]od_cvegeo_<YYYY_MM_DD>_<hh_mm_hh_mm>.csv` for each day with devices."""
    days = sorted(set(days))
    zones = read_zone_entries(spark, zone_csv)

    def build_tally(pings: DataFrame) -> Tally:
        return zone_tally(
            filter_time_window(pings, window, tz, days), zones, dwell, [window], tz
        )

    return _publish_networks(
        spark, dataset, days, output, build_tally, WINDOW_FILES, tag, [window]
    )
