"""Ingest streaming pings into the day partitions that the batch jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.functions.clock import HOUR
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    ROW_FINGERPRINT_COLUMNS,
    row_fingerprint,
    with_device,
)
from odflow.operators.membership import MAYBE_MATCH_COLUMN, flag_possible_matches
from odflow.sinks.archive import append_new_pings, append_pings, append_unmarked
from odflow.sources.tables import (
    PING_SCHEMA,
    partition_date,
    read_if_present,
    with_date,
)
from odflow.streaming.runner import start_foreach_batch
from odflow.streaming.tables import BatchLog
from odflow.workspace import step_tables

_INDEX = ("date", "hour", *ROW_FINGERPRINT_COLUMNS)
_INDEX_SCHEMA = "date date, hour bigint, row bigint, row_check bigint, is_repeated boolean, is_known boolean"
# A batch with more distinct event hours than this skips the hour filter and reads whole days.
MOST_LISTED_HOURS = 2000


def get_landing_archive_path(store: str) -> str:
    """Return the root of the archive that `start_landing` writes to."""
    return f"{store}/pings"


def start_landing(
    pings: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct ping to the archive exactly once, however late its duplicates arrive.

    Duplicates are detected with a narrow index of row fingerprints. Each batch reads only the
    index entries for its own days and hours. The archive itself is read only after a crash.
    """
    index = BatchLog(pings.sparkSession, f"{store}/index", _INDEX_SCHEMA, _merged)
    archive = get_landing_archive_path(store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The index is written first, so an already indexed batch may be partially archived.
        is_retry = bool(index.days_of(batch_id))
        hour = F.floor(F.col("utc_timestamp") / HOUR).alias("hour")
        index_cols = [
            partition_date().alias("date"),
            hour,
            *row_fingerprint(batch.schema),
        ]
        rows = batch.select(*index_cols, F.struct("*").alias("ping"))
        days = index.append(
            _sort_by_hour(_flag_duplicates(rows, index, batch_id)), batch_id
        )
        entries = index.read(days).filter(F.col("batch") == batch_id)
        with step_tables(batch.sparkSession) as materialize:
            duplicates = materialize(
                entries.filter("is_repeated").select(*_INDEX, "is_known")
            )
            flagged = flag_possible_matches(
                rows, duplicates.select(*ROW_FINGERPRINT_COLUMNS), duplicates.count()
            )
            if is_retry:
                unique_pings = flagged.filter(~F.col(MAYBE_MATCH_COLUMN)).select(
                    "ping.*"
                )
                deduplicated = _deduplicate_new_pings(
                    flagged.filter(MAYBE_MATCH_COLUMN), duplicates
                )
                append_new_pings(unique_pings.unionByName(deduplicated), archive)
                return
            # Only potential duplicates stay in staging and are shuffled as full rows.
            with append_unmarked(
                flagged.select("ping.*", MAYBE_MATCH_COLUMN),
                MAYBE_MATCH_COLUMN,
                archive,
            ) as staged:
                candidates = staged.select(*index_cols, F.struct("*").alias("ping"))
                append_pings(_deduplicate_new_pings(candidates, duplicates), archive)

    return start_foreach_batch(pings, store, "landing", process_batch, every)


def _sort_by_hour(entries: DataFrame) -> DataFrame:
    """Rebalance and sort `entries` for Parquet data skipping on `hour` and `is_repeated`."""
    rebalanced = entries.withColumn(
        "part", F.when(F.col("is_repeated"), None).otherwise(F.col("hour"))
    )
    rebalanced = rebalanced.hint("rebalance", "date", "part").drop("part")
    return rebalanced.sortWithinPartitions("date", "is_repeated", "hour")


def _merged(entries: DataFrame) -> DataFrame:
    """Compact the index: keep each ping's first entry and clear its per-batch duplicate flag."""
    first_entries = entries.filter("is_known is not true")
    return _sort_by_hour(first_entries.withColumn("is_repeated", F.lit(False)))


def _deduplicate_new_pings(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate `rows` and drop the pings that `duplicates` flags as seen in an earlier batch."""
    new_rows = rows.dropDuplicates(list(_INDEX))
    new_rows = new_rows.join(duplicates.filter("is_known"), list(_INDEX), "left_anti")
    return new_rows.select("ping.*").sortWithinPartitions("utc_timestamp")


def _flag_duplicates(rows: DataFrame, index: BatchLog, batch_id: int) -> DataFrame:
    """Return the distinct index entries for `rows`, with duplicates flagged.

    `is_known` is true if the entry appeared in an earlier batch. `is_repeated` is true if it is
    known or appears more than once in `rows`.
    """
    entries = rows.select(*_INDEX, F.lit(False).alias("is_known"))
    if batch_id > 0:
        entries = entries.unionByName(_read_prior_index_entries(rows, index, batch_id))
    counts = entries.groupBy(*_INDEX).agg(
        F.count_if(~F.col("is_known")).alias("n"), F.max("is_known").alias("is_known")
    )
    is_repeated = (F.col("n") > 1) | F.col("is_known")
    return counts.filter("n > 0").select(
        *_INDEX, is_repeated.alias("is_repeated"), "is_known"
    )


def _read_prior_index_entries(
    rows: DataFrame, index: BatchLog, batch_id: int
) -> DataFrame:
    """Read index entries from earlier batches for the days and hours present in `rows`."""
    capped_hours = F.slice(F.collect_set("hour"), 1, MOST_LISTED_HOURS + 1)
    days, hours = rows.agg(F.collect_set("date"), capped_hours).first()
    prior_entries = index.read(days).filter(F.col("batch") < batch_id)
    if 0 < len(hours) <= MOST_LISTED_HOURS:
        prior_entries = prior_entries.filter(f"hour in ({', '.join(map(str, hours))})")
    return prior_entries.select(*_INDEX, F.lit(True).alias("is_known"))


def landed_days(spark: SparkSession, store: str) -> DataFrame:
    """Return the row count, distinct device count and time range of each date ingested so far."""
    pings = with_date(
        read_if_present(spark, get_landing_archive_path(store), PING_SCHEMA)
    )
    return (
        with_device(pings)
        .groupBy("date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*DEVICE_FINGERPRINT_COLUMNS).alias("n_devices"),
            F.min("utc_timestamp").alias("first_time"),
            F.max("utc_timestamp").alias("last_time"),
        )
    )
