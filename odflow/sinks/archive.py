"""Write pings to `year=YYYY/month=MM/day=DD` partitions.

Pings arrive roughly in time order, so each task covers only a few days and writes its own files
for them. This avoids a shuffle and never sends a large day to a single task. Each task keeps one
writer open per day, so it does not need to buffer and sort its rows by day either.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.functions.fingerprints import ROW_FINGERPRINT_COLUMNS, row_fingerprint
from odflow.sources.archive import filter_available_days, scan_days
from odflow.sources.tables import DAY_COLUMNS, partition_date

_FOLDER_DIGITS = {"year": 4, "month": 2, "day": 2}
# Device IDs dominate row size. Parquet's default dictionary page fills up after 15,000 IDs and
# Snappy barely compresses the rest, so storage per ping would grow with the size of the panel.
PING_WRITE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 8 * 2**20}
# Session config key for the maximum open writers per task, and the value to use if it is unset.
# A task that exceeds the limit sorts its remaining rows, spilling to disk if needed.
MAX_OPEN_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "40")
# Maximum number of bytes buffered by each open writer.
ROW_GROUP_BYTES = 32 * 2**20


def _write_day_partitions(
    pings: DataFrame,
    root: str,
    mode: str,
    max_records: int | None = None,
    mark: str | None = None,
) -> None:
    padded_cols = {
        name: F.lpad(F.col(name).cast("string"), digits, "0")
        for name, digits in _FOLDER_DIGITS.items()
    }
    partition_cols, writers_per_day = (
        ((mark, *DAY_COLUMNS), 2) if mark else (DAY_COLUMNS, 1)
    )
    writer = (
        pings.withColumns(padded_cols)
        .write.options(**PING_WRITE_OPTIONS)
        .partitionBy(*partition_cols)
    )
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    conf, (conf_key, default) = pings.sparkSession.conf, MAX_OPEN_WRITERS_SETTING
    # Spark has no per-write option for this, so set it on the session temporarily.
    if is_unset := conf.get(conf_key, None) is None:
        conf.set(conf_key, int(default) * writers_per_day)
    try:
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(root, mode)
    finally:
        if is_unset:
            conf.unset(conf_key)


def create_archive(
    pings: DataFrame, root: str, max_records: int | None = None, mark: str | None = None
) -> None:
    """Write `pings` as a new archive with at most `max_records` per file. `root` must not exist.

    If `mark` names a boolean column, the output is partitioned by that column first, then by day.
    """
    _write_day_partitions(pings, root, "error", max_records, mark)


def replace_days(pings: DataFrame, root: str) -> None:
    """Overwrite the day partitions present in `pings`, leaving other days untouched.

    To prevent data loss, new files are fully staged before any existing file is touched, each
    day is swapped all-or-nothing, and old files are moved aside rather than deleted.
    """
    archive = Folder(pings.sparkSession, root)
    with archive.staging() as staging:
        _write_day_partitions(pings, archive / staging, "append")
        staged_files = archive.glob(f"{staging}/year=*/month=*/day=*/[^_.]*")
        moves = [(name, name.removeprefix(f"{staging}/")) for name in staged_files]
        for day_dir, day_moves in groupby(
            moves, key=lambda move: move[1].rpartition("/")[0]
        ):
            archive.move_all(
                [*archive.setting_aside(archive.glob(f"{day_dir}/*")), *day_moves]
            )


def append_pings(pings: DataFrame, root: str) -> None:
    """Append `pings` to their day partitions."""
    _write_day_partitions(pings, root, "append")


@contextmanager
def append_unmarked(pings: DataFrame, mark: str, root: str) -> Iterator[DataFrame]:
    """Append the `pings` where `mark` is false, and yield the rest as a temporary table.

    A single partitioned write splits the rows, whereas two filters would scan `pings` twice.
    `mark` must name a non-null boolean column, which is dropped from both outputs.
    """
    spark = pings.sparkSession
    schema = pings.drop(mark).schema
    archive = Folder(spark, root)
    with archive.staging() as staging:
        split_dir = f"{staging}/pings"
        create_archive(pings, archive / split_dir, mark=mark)
        unmarked_dir = f"{split_dir}/{mark}=false/"
        marked_dir = f"{split_dir}/{mark}=true"
        files = archive.glob(f"{unmarked_dir}year=*/month=*/day=*/[^_.]*")
        archive.move_all((name, name.removeprefix(unmarked_dir)) for name in files)
        archive.create(marked_dir)
        yield spark.read.schema(schema).parquet(archive / marked_dir)


def append_new_pings(pings: DataFrame, root: str) -> None:
    """Deduplicate `pings` and append the rows not already in the archive. This is idempotent.

    Rows are checked against the archive itself, so no separate state is needed. The scan is limited
    to the days and time range of `pings`, and only the fingerprints of existing rows are shuffled.
    """
    spark = pings.sparkSession
    timestamp = F.col("utc_timestamp")
    dedup_keys = [timestamp, *row_fingerprint(pings.schema)]
    keyed = pings.select(*dedup_keys, F.struct("*").alias("ping"))
    day_bounds = (
        pings.groupBy(partition_date())
        .agg(F.min(timestamp), F.max(timestamp))
        .collect()
    )
    if existing_days := filter_available_days(
        spark, root, (day for day, _, _ in day_bounds)
    ):
        bounds = [
            ts for day, *min_max in day_bounds if day in existing_days for ts in min_max
        ]
        existing = scan_days(spark, root, existing_days, schema=pings.schema)
        existing = existing.filter(timestamp.between(min(bounds), max(bounds))).select(
            dedup_keys
        )
        keyed = keyed.unionByName(existing, allowMissingColumns=True)
    # Grouping by timestamp first leaves the output in time order, which compresses well.
    deduplicated = keyed.groupBy(timestamp, *ROW_FINGERPRINT_COLUMNS).agg(
        F.any_value("ping").alias("ping"),
        F.every(F.col("ping").isNotNull()).alias("is_new"),
    )
    append_pings(deduplicated.filter("is_new").select("ping.*"), root)
