"""Jobs that load raw pings into an archive and published files into a table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.functions.clock import DAY, UTC, calendar_date, second_of_day
from odflow.functions.fingerprints import ROW_FINGERPRINT_COLUMNS, row_fingerprint
from odflow.functions.keys import municipality_key
from odflow.functions.naming import FileKind
from odflow.operators.pings import date_spine
from odflow.operators.skew import repartition_by_row_count
from odflow.sinks.archive import create_archive, replace_days
from odflow.sources.archive import days_of, scan_days, list_stored_days
from odflow.sources.published import read_published
from odflow.sources.tables import DAY_COLUMNS, get_table_path, with_date
from odflow.workspace import checkpoint, make_scratch_path

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo")
# Spark sizes input partitions by bytes, and these columns compress so well that one task would read
# over ten million pings. A task also reads at most 32 files, so small files cap its row count.
COPY_FILE_ROWS = 100_000


def prepare_pings(pings: DataFrame, tz: str = UTC) -> DataFrame:
    """Validate required columns; derive partition columns from the timestamp in `tz` if missing."""
    if missing := [name for name in REQUIRED_COLUMNS if name not in pings.columns]:
        raise ValueError(f"the pings lack the columns {', '.join(missing)}")
    if set(DAY_COLUMNS) <= set(pings.columns):
        return pings
    date = calendar_date(F.col("utc_timestamp"), tz)
    return pings.withColumns(
        {"year": F.year(date), "month": F.month(date), "day": F.day(date)}
    )


def load_pings(pings: DataFrame, root: str, tz: str = UTC) -> DataFrame:
    """Overwrite day partitions with the raw `pings` and report data quality on the stored rows."""
    pings = prepare_pings(pings, tz)
    days = days_of(pings)
    replace_days(pings, root)
    return daily_defects(
        scan_days(pings.sparkSession, root, days) if days else with_date(pings)
    )


def daily_defects(pings: DataFrame) -> DataFrame:
    """Count total and defective rows per date in the pings' range, zero-filling missing dates."""
    municipality = municipality_key()
    second = second_of_day()
    defect_checks = {
        "n_no_caid": F.col("caid").isNull(),
        "n_no_municipality": municipality.isNull(),
        "n_no_zone": F.col("cvegeo").isNull(),
        "n_mismatch": ~F.col("cvegeo").startswith(municipality),
        "n_other_day": ~second.between(0, DAY - 1),
        "n_midnight": second == 0,
    }
    flags = (condition.alias(name) for name, condition in defect_checks.items())
    rows = pings.select(*row_fingerprint(pings.schema), "date", *flags)
    row_count = F.col("count")
    # Repartition first: most rows are unique, so map-side aggregation would hold its whole input.
    daily_counts = checkpoint(
        repartition_by_row_count(rows, pings.count(), *ROW_FINGERPRINT_COLUMNS)
        .groupBy(*rows.columns)
        .count()
        .groupBy("date")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("n_repeats"),
            *(
                F.sum(F.when(F.col(name), row_count)).alias(name)
                for name in defect_checks
            ),
        )
    )
    return (
        date_spine(daily_counts)
        .select("date")
        .join(daily_counts, "date", "left")
        .fillna(0)
    )


def copy_to_archive(spark: SparkSession, tables_dir: str) -> str:
    """Copy the `pings` columns needed to build networks into a new archive and return its root."""
    root = make_scratch_path(spark, "archive")
    pings = prepare_pings(spark.read.parquet(get_table_path(tables_dir, "pings")))
    create_archive(pings.select(*REQUIRED_COLUMNS, *DAY_COLUMNS), root, COPY_FILE_ROWS)
    return root


def open_archive(spark: SparkSession, tables_dir: str) -> tuple[str, list[dt.date]]:
    """Return the root and days of the `pings` table, copying it first if not in archive layout."""
    root = get_table_path(tables_dir, "pings")
    days = list_stored_days(spark, root)
    if not days or len(days) != len(Folder(spark, root).glob("year=*/month=*/day=*")):
        log.warning(
            "%s is not all in zero-padded day folders, so it is copied into such", root
        )
        root = copy_to_archive(spark, tables_dir)
        days = list_stored_days(spark, root)
    return root, days


def import_published(
    spark: SparkSession, folder: str, kind: FileKind, table_path: str
) -> DataFrame:
    """Load a folder's published files of one kind into a new Parquet table and return it."""
    published = read_published(spark, folder, kind)
    published.write.parquet(table_path)
    return spark.read.schema(published.schema).parquet(table_path)
