"""Resumable export of the municipal networks of a whole archive.

Completed days are recorded in a small ledger in the output directory. Each entry fingerprints the
settings, the day's input partition and its published files, so a day is skipped only if all three
are unchanged. A day that was interrupted, has new pings or is missing a file is exported again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from odflow.filesystem import Folder
from odflow.functions.clock import UTC
from odflow.jobs.publish import DayReport, publish_municipal_networks
from odflow.operators.transitions import DWELL_SECONDS
from odflow.sources.archive import format_day_folder, list_stored_days
from odflow.sources.tables import create_small_df

LEDGER_DIR = "_ledger"
LEDGER_SCHEMA = (
    "date date, fingerprint string, band string, file_name string, n_edges bigint"
)


class _Ledger:
    """Export progress: one row per completed file, or a placeholder for a day with no files."""

    def __init__(
        self, spark: SparkSession, dataset: str, output: str, settings: dict
    ) -> None:
        self._spark = spark
        self._archive = Folder(spark, dataset)
        self._output = Folder(spark, output)
        self._settings = sorted(settings.items())

    def input_version(self, day: dt.date) -> tuple | None:
        """Return the current version of the day's partition in the archive."""
        return self._archive.version(format_day_folder(day))

    def _fingerprint(
        self, input_version: tuple | None, file_names: Iterable[str | None]
    ) -> str:
        files = [
            (name, self._output.version(name))
            for name in sorted(filter(None, file_names))
        ]
        state = (self._settings, input_version, files)
        return hashlib.sha256(repr(state).encode()).hexdigest()

    def valid_entries(self) -> list[tuple]:
        """Return the entries of the days whose fingerprint still matches."""
        if not self._output.holds_data(LEDGER_DIR):
            return []
        stored = self._spark.read.schema(LEDGER_SCHEMA).parquet(
            self._output / f"{LEDGER_DIR}/part-*"
        )
        valid = []
        entries = sorted(set(stored.collect()), key=lambda entry: entry[:2])
        for (day, fingerprint), group in groupby(entries, key=lambda entry: entry[:2]):
            files = list(group)
            file_names = (file.file_name for file in files)
            if fingerprint == self._fingerprint(self.input_version(day), file_names):
                valid += files
        return valid

    def record(self, reports: Iterable[DayReport], input_versions: dict) -> list[tuple]:
        """Append and return entries for the reported days, fingerprinted with `input_versions`."""
        entries = []
        for report in reports:
            file_names = (file.name for file in report.files)
            fingerprint = self._fingerprint(input_versions[report.date], file_names)
            files = [(file.band, file.name, file.n_rows) for file in report.files]
            entries += [
                (report.date, fingerprint, *file) for file in files or [(None,) * 3]
            ]
        entries_df = create_small_df(self._spark, entries, LEDGER_SCHEMA)
        entries_df.coalesce(1).write.parquet(self._output / LEDGER_DIR, mode="append")
        return entries


def export_municipal_networks(
    spark: SparkSession,
    dataset: str,
    output: str,
    *,
    tag: str = "",
    dwell: int = DWELL_SECONDS,
    tz: str = UTC,
    days_per_step: int = 31,
    stop_after: int | None = None,
) -> DataFrame:
    """Publish every pending day of the archive, oldest first.

    An interruption loses at most the current batch of `days_per_step` days. `stop_after` limits the
    run to that many days, to fit an export into a maintenance window. Returns the manifest of all
    completed files, including those from earlier runs: date, band, file_name and n_edges.
    """
    settings = {"tag": tag.strip(), "dwell": dwell, "tz": tz}
    ledger = _Ledger(spark, dataset, output, settings)
    entries = ledger.valid_entries()
    completed = {entry[0] for entry in entries}
    pending = [day for day in list_stored_days(spark, dataset) if day not in completed][
        :stop_after
    ]
    for start in range(0, len(pending), days_per_step):
        batch = pending[start : start + days_per_step]
        # Capture versions first, so pings arriving mid-batch invalidate their day's entries.
        input_versions = {day: ledger.input_version(day) for day in batch}
        reports = publish_municipal_networks(spark, dataset, batch, output, **settings)
        entries += ledger.record(reports, input_versions)
    return create_small_df(spark, entries, LEDGER_SCHEMA).dropna().drop("fingerprint")
