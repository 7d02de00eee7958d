"""Date-partitioned Parquet tables maintained by the streaming jobs.

A `BatchLog` appends one part per date and batch, and compacts a date when it has too many parts.
A `ResultTable` overwrites whole date partitions. Writes to both are idempotent per batch, and a
batch only reads and writes the dates it affects. A run deletes the obsolete directories that it
wrote itself; those written before a restart are set aside rather than deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.sources.tables import create_small_df

# Log schema for the endpoints of a trajectory fragment, with municipalities encoded as integers.
ENDPOINTS_SCHEMA = (
    "source int, target int, first_time bigint, last_time bigint, n_pings bigint"
)
DEVICE_SCHEMA = "device bigint, device_check bigint"
# Session config key and default for the number of parts per date that triggers compaction.
LOG_PARTS_SETTING = ("spark.odflow.logParts", "8")


class _LogPart(NamedTuple):
    """A directory holding one date's entries for batches `first` through `last`."""

    date: dt.date
    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> _LogPart:
        date, batch_range = (segment.partition("=")[2] for segment in name.split("/"))
        return cls(dt.date.fromisoformat(date), *map(int, batch_range.split("to")))

    @property
    def name(self) -> str:
        return f"date={self.date}/batches={self.first}to{self.last}"


class BatchLog:
    """A log of per-batch entries at `path`. Its `schema` must include a `date` column.

    `merge_fn` compacts the entries of multiple batches into a minimal equivalent set. Each part is
    committed atomically with a single rename.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._merge = merge_fn
        self._nothing = create_small_df(spark, [], f"{schema}, batch bigint")

    def days_of(self, batch_id: int) -> list[dt.date]:
        """Return the dates with entries for `batch_id`, which must be the latest batch."""
        part_names = self._folder.glob(f"date=*/batches={batch_id}to{batch_id}")
        return [_LogPart.parse(name).date for name in part_names]

    def append(self, df: DataFrame, batch_id: int) -> list[dt.date]:
        """Append one batch's entries and return the affected dates."""
        self._write(df, batch_id, batch_id)
        dates = self.days_of(batch_id)
        self._compact(dates, batch_id)
        return dates

    def read(self, dates: Iterable[dt.date]) -> DataFrame:
        """Read entries for `dates` with their `batch` ID; compacted ones carry an earlier batch's."""
        return self._read(
            [part for date in dates for part in self._current_parts(date)]
        )

    def read_all(self) -> DataFrame:
        """Read the entries for all dates."""
        return self.read(
            {
                _LogPart.parse(name).date
                for name in self._folder.glob("date=*/batches=*")
            }
        )

    def _current_parts(self, date: dt.date) -> list[_LogPart]:
        parts = [
            _LogPart.parse(name) for name in self._folder.glob(f"date={date}/batches=*")
        ]
        last_compacted_id = max(
            (part.last for part in parts if part.first == 0), default=-1
        )
        compacted_part = _LogPart(date, 0, last_compacted_id)
        return [
            part
            for part in parts
            if part == compacted_part or part.first > last_compacted_id
        ]

    def _read(self, parts: list[_LogPart]) -> DataFrame:
        if not parts:
            return self._nothing
        reader = self._spark.read.schema(self._nothing.schema).option(
            "basePath", self._folder.path
        )
        entries = reader.parquet(*(self._folder / part.name for part in parts))
        return entries.select(self._nothing.columns)

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        entries = df.withColumn("batch", F.lit(last_batch).cast("long")).select(
            self._nothing.columns
        )
        with self._folder.staging() as staging:
            entries.write.parquet(
                self._folder / staging, mode="append", partitionBy="date"
            )
            for staged_dir in self._folder.glob(f"{staging}/date=*"):
                part = _LogPart(
                    dt.date.fromisoformat(staged_dir.rpartition("=")[2]),
                    first_batch,
                    last_batch,
                )
                if not self._folder.exists(part.name):
                    self._folder.adopt(staged_dir, part.name)

    def _compact(self, dates: Iterable[dt.date], batch_id: int) -> None:
        """Compact the batches before `batch_id`, which is excluded because it may be replayed."""
        threshold = max(2, int(self._spark.conf.get(*LOG_PARTS_SETTING)))
        prior_parts = (
            [p for p in self._current_parts(date) if p.last < batch_id]
            for date in dates
        )
        if to_compact := [
            part for parts in prior_parts if len(parts) >= threshold for part in parts
        ]:
            self._write(self._merge(self._read(to_compact)), 0, batch_id - 1)
            for part in to_compact:
                self._folder.retire(part.name)


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date so that each date is written to as few files as its size allows."""
    return df.hint("rebalance", "date")


class ResultTable:
    """A plain Parquet table at `path`, partitioned by `date` and updated by a streaming job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def replace_days(self, df: DataFrame, dates: Iterable[dt.date]) -> None:
        """Overwrite the partitions for `dates` with `df`, clearing any that have no rows in it."""
        with self._folder.staging() as staging:
            repartition_by_date(df).write.parquet(
                self._folder / staging, mode="append", partitionBy="date"
            )
            for partition in (f"date={date}" for date in dates):
                self._folder.retire(partition)
                if self._folder.exists(f"{staging}/{partition}"):
                    self._folder.adopt(f"{staging}/{partition}", partition)
