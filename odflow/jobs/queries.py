"""End-to-end trial runs of the jobs over a directory of input tables.

Each query runs a job on all dates with the default settings, writes to new directories in the
shared workspace, and returns the output as a downstream reader would see it. The input tables are
not modified.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.analytics.audits import audit_zone_list
from odflow.filesystem import Folder
from odflow.functions.clock import MORNING_PEAK, date_range
from odflow.functions.naming import (
    MATRIX_FILES,
    MUNICIPAL_FILES,
    WINDOW_FILES,
    ZONE_FILES,
    FileKind,
)
from odflow.jobs import publish
from odflow.jobs.export import export_municipal_networks
from odflow.jobs.late import rerun_late_days, upsert_late_pings
from odflow.jobs.load import REQUIRED_COLUMNS, copy_to_archive, load_pings, open_archive
from odflow.jobs.requests import serve_requests
from odflow.operators.pings import filter_time_window, filter_zones
from odflow.operators.tally import Tally
from odflow.plans.networks import endpoint_rows, municipal_tally, zone_tally
from odflow.sinks import csv_files
from odflow.sinks.archive import create_archive
from odflow.sources import archive, zone_list
from odflow.sources.published import read_published
from odflow.sources.tables import (
    DAY_COLUMNS,
    read_pings,
    read_table,
    create_small_df,
    with_date,
)
from odflow.workspace import make_scratch_path

log = logging.getLogger(__name__)

NATIONAL_TAG = "nacional"


def _new_output_path(spark: SparkSession) -> str:
    output = Folder(spark, make_scratch_path(spark, "published"))
    output.create()
    return output.path


def _write_zone_csv(spark: SparkSession, tables: str) -> str:
    path = make_scratch_path(spark, "zone-list")
    csv_files.write_zone_csv(read_table(spark, tables, "zone_list"), path)
    return path


def _read_back(spark: SparkSession, output: str, kind: FileKind) -> DataFrame:
    return read_published(spark, output, kind).drop("tag", "window")


def _publish_and_read(
    spark: SparkSession, tables: str, job: Callable, kind: FileKind, **options
) -> DataFrame:
    dataset, days = open_archive(spark, tables)
    output = _new_output_path(spark)
    for report in job(
        spark, dataset, days and date_range(days[0], days[-1]), output, **options
    ):
        if report.status != publish.OK:
            log.warning("%s has no files: %s", report.date, report.status)
    return _read_back(spark, output, kind)


def endpoint_od_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the dense municipal OD matrix (first to last ping) for each date and band."""
    return _publish_and_read(
        spark, tables, publish.publish_endpoint_matrices, MATRIX_FILES
    )


def window_od_network(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the 06:00-10:00 OD network of listed zones for each date."""
    options = {"window": MORNING_PEAK, "zone_csv": _write_zone_csv(spark, tables)}
    return _publish_and_read(
        spark, tables, publish.publish_window_networks, WINDOW_FILES, **options
    )


def zone_band_od_network(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the OD network of listed zones for each date and band."""
    zone_csv = _write_zone_csv(spark, tables)
    return _publish_and_read(
        spark, tables, publish.publish_zone_networks, ZONE_FILES, zone_csv=zone_csv
    )


def municipal_band_od_network(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the national OD network of municipalities for each date and band."""
    return _publish_and_read(
        spark, tables, publish.publish_municipal_networks, MUNICIPAL_FILES
    )


def endpoint_od_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the endpoint matrices over the full date range and return a per-day report."""
    dataset, days = open_archive(spark, tables)
    backfill_days = days and date_range(days[0], days[-1])
    output = _new_output_path(spark)
    reports = publish.backfill_endpoint_matrices(spark, dataset, backfill_days, output)
    return create_small_df(
        spark,
        [
            (day.date, day.status, len(day.files), day.n_rows, day.n_counted)
            for day in reports
        ],
        "date date, status string, n_files int, n_rows bigint, total_peso bigint",
    )


def network_export_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Stop the municipal network export halfway, resume it, and return the final manifest."""
    dataset, days = open_archive(spark, tables)
    output = _new_output_path(spark)
    export_municipal_networks(
        spark, dataset, output, tag=NATIONAL_TAG, stop_after=len(days) // 2
    )
    return export_municipal_networks(spark, dataset, output, tag=NATIONAL_TAG)


def late_day_rerun(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the municipal networks, then reprocess the days with late-arriving pings."""
    dataset = copy_to_archive(spark, tables)
    output = _new_output_path(spark)
    publish.publish_municipal_networks(
        spark, dataset, archive.list_stored_days(spark, dataset), output
    )
    late_pings = read_table(spark, tables, "late_pings").select(
        *REQUIRED_COLUMNS, *DAY_COLUMNS
    )
    rerun_days = [
        report.date for report in rerun_late_days(late_pings, dataset, output)
    ]
    return _read_back(spark, output, MUNICIPAL_FILES).withColumn(
        "rerun", F.col("date").isin(rerun_days)
    )


def late_ping_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the pings by day and upsert late-arriving pings, keeping the latest version."""
    dataset = make_scratch_path(spark, "archive")
    late_pings = read_table(spark, tables, "late_pings")
    create_archive(read_table(spark, tables, "pings"), dataset)
    upsert_late_pings(late_pings, dataset, make_scratch_path(spark, "quarantine"))
    merged = with_date(spark.read.schema(late_pings.schema).parquet(dataset))
    return merged.select("date", *REQUIRED_COLUMNS, "delivered_at")


def window_request_networks(spark: SparkSession, tables: str) -> DataFrame:
    """Serve all valid custom-window requests and log the request count for each non-OK status."""
    requests, zones = (
        read_table(spark, tables, name) for name in ("window_requests", "zone_list")
    )
    output = make_scratch_path(spark, "requests")
    served = serve_requests(requests, zones, read_pings(spark, tables), output)
    for status, n in served.report.groupBy("status").count().collect():
        if status != publish.OK:
            log.warning("%d requests were not served as asked: %s", n, status)
    return served.edges


def ping_archive_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the pings into daily partitions and return a per-day data quality report."""
    return load_pings(
        read_table(spark, tables, "pings"), make_scratch_path(spark, "archive")
    )


def zone_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the zone list, as parsed by the network jobs, against the catalogue and the pings."""
    entries = zone_list.read_zone_entries(spark, _write_zone_csv(spark, tables))
    catalogue = read_table(spark, tables, "census_zones")
    return audit_zone_list(entries, catalogue, read_pings(spark, tables))


def load_zone_list(spark: SparkSession, tables: str) -> DataFrame:
    """Load the zone CSV and count the matching pings for each zone."""
    zones = zone_list.load_zone_list(spark, _write_zone_csv(spark, tables))
    matched_pings = filter_zones(read_pings(spark, tables), zones)
    counts = matched_pings.groupBy("cvegeo").agg(F.count("*").alias("n_pings"))
    return zones.join(counts, "cvegeo", "left").fillna(0)


def _scan_pings(
    spark: SparkSession, tables: str, scan: Callable[[str, list], DataFrame]
) -> DataFrame:
    dataset, days = open_archive(spark, tables)
    pings = scan(dataset, days) if days else read_pings(spark, tables)
    return pings.select("date", *REQUIRED_COLUMNS)


def scan_day(spark: SparkSession, tables: str) -> DataFrame:
    """Read the pings from explicit daily partition paths in a single scan."""
    return _scan_pings(
        spark, tables, lambda root, days: archive.scan_days(spark, root, days)
    )


def scan_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Read the pings for the full date range in a single scan, skipping missing partitions."""

    def scan(root: str, days: list) -> DataFrame:
        return archive.scan_date_range(
            spark, root, days[0], days[-1], skip_missing=True
        )

    return _scan_pings(spark, tables, scan)


def _get_active_days(counts: Tally) -> list:
    return [row.date for row in counts.totals().collect()]


def _with_line_counts(manifest: DataFrame, output: str, kind: FileKind) -> DataFrame:
    published = read_published(manifest.sparkSession, output, kind).withColumnRenamed(
        "window", "band"
    )
    row_counts = published.groupBy("date", "band").agg(F.count("*").alias("n_rows"))
    return manifest.drop("band_no").join(row_counts, ["date", "band"], "left").fillna(0)


def write_matrix_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the endpoint matrices and return the manifest with read-back row counts."""
    pings = read_pings(spark, tables)
    output = _new_output_path(spark)
    manifest = csv_files.write_matrix_csv(
        endpoint_rows(pings), archive.days_of(pings), output
    )
    return _with_line_counts(manifest, output, MATRIX_FILES)


def write_band_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the municipal networks and return the manifest with read-back row counts."""
    counts = municipal_tally(read_pings(spark, tables)).computed()
    output = _new_output_path(spark)
    manifest = csv_files.write_band_csv(
        counts.network(),
        _get_active_days(counts),
        output,
        MUNICIPAL_FILES,
        NATIONAL_TAG,
    )
    return _with_line_counts(manifest, output, MUNICIPAL_FILES)


def write_window_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 06:00-10:00 zone networks and return the manifest with read-back row counts."""
    pings = filter_time_window(read_pings(spark, tables), MORNING_PEAK)
    zones = read_table(spark, tables, "zone_list")
    output = _new_output_path(spark)
    counts = zone_tally(pings, zones, bands=[MORNING_PEAK]).computed()
    manifest = csv_files.write_window_csv(
        counts.network(), _get_active_days(counts), output, MORNING_PEAK
    )
    return _with_line_counts(manifest, output, WINDOW_FILES)
