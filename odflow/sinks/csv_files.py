"""Publish networks as named CSV files, one per slice (a date and a band or window).

Executors write all slices to a hidden staging folder. Completed files are then renamed into
place, all-or-nothing for each day. Readers never see a partial file, and a rerun overwrites only
its own files. A slice is an aggregate with at most one row per zone pair, so the size of a write
task does not grow with ping volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.functions.clock import BANDS, MATRIX_BANDS, Bands, ClockRange, band_labels
from odflow.functions.naming import MATRIX_FILES, WINDOW_FILES, FileKind, output_name
from odflow.operators.matrix import repartition_by_slice, densify_slices
from odflow.operators.pings import SLICE_KEYS
from odflow.operators.skew import spread
from odflow.sources.tables import create_small_df
from odflow.sources.zone_list import CSV_DIALECT, ZONE_HEADER


def _format_header(kind: FileKind) -> str:
    return ",".join(kind.columns) + "\n"


def publish_slices(
    edges: DataFrame,
    manifest: DataFrame,
    keys: Sequence[str],
    kind: FileKind,
    output_dir: str,
) -> None:
    """Write one file per row of `manifest`, which must have the `keys` columns and `file_name`.

    Keys must be dates or integers. An empty slice produces a header-only file. Files that share
    the first key are committed together: if one fails, none of them change.
    """
    _publish_partitioned_slices(spread(edges, *keys), manifest, keys, kind, output_dir)


def _publish_partitioned_slices(
    edges: DataFrame,
    manifest: DataFrame,
    keys: Sequence[str],
    kind: FileKind,
    output_dir: str,
) -> None:
    """Publish like `publish_slices`, assuming each slice is already in a single partition."""
    folder = Folder(edges.sparkSession, output_dir)
    with folder.staging() as staging:
        (
            edges.select(*keys, *kind.columns)
            .sortWithinPartitions(*keys, "source", "target")
            .write.partitionBy(*keys)
            # Use .tmp so that files left by a killed run are not mistaken for CSV output.
            .options(
                **CSV_DIALECT, extension="tmp", maxRecordsPerFile=0, compression="none"
            )
            .csv(folder / staging, mode="append")
        )
        part_files = folder.glob(
            "/".join([staging, *(f"{key}=*" for key in keys), "part-*"])
        )
        staged_files = {path.rpartition("/")[0]: path for path in part_files}

        def ensure_staged_file(entry: Row) -> str:
            slice_dir = "/".join([staging, *(f"{key}={entry[key]}" for key in keys)])
            if slice_dir not in staged_files:
                staged_files[slice_dir] = f"{slice_dir}/empty.tmp"
                folder.write_text(staged_files[slice_dir], _format_header(kind))
            return staged_files[slice_dir]

        sorted_entries = sorted(manifest.select(*keys, "file_name").collect())
        for _, entries in groupby(sorted_entries, key=lambda entry: entry[0]):
            moves = [(ensure_staged_file(entry), entry.file_name) for entry in entries]
            folder.move_all([*folder.setting_aside(name for _, name in moves), *moves])


def list_published_files(
    manifest: DataFrame, output_dir: str
) -> dict[dt.date, tuple[str, ...]]:
    """Map each date in `manifest` to its file names that exist in `output_dir`."""
    folder = Folder(manifest.sparkSession, output_dir)
    return {
        day: tuple(
            entry.file_name for entry in entries if folder.exists(entry.file_name)
        )
        for day, entries in groupby(
            sorted(manifest.collect()), key=lambda entry: entry.date
        )
    }


def unpublish_files(spark: SparkSession, output_dir: str, names: Iterable[str]) -> None:
    """Unpublish the named files, all-or-nothing. They are moved aside rather than deleted."""
    folder = Folder(spark, output_dir)
    folder.move_all(folder.setting_aside(names))


def build_file_manifest(
    spark: SparkSession,
    days: Iterable[dt.date],
    kind: FileKind,
    bands: Bands,
    tag: str = "",
) -> DataFrame:
    """Build the manifest of output files for `days`: date, band_no, band and file_name."""
    if "/" in tag or (":" in tag and kind != WINDOW_FILES):
        raise ValueError(f"the tag {tag!r} cannot be part of a file name")
    slices = [
        (day, n, band.label) for day in sorted(days) for n, band in enumerate(bands, 1)
    ]
    slices_df = create_small_df(spark, slices, "date date, band_no int, band string")
    file_name = output_name(kind, F.col("date"), F.col("band"), F.lit(tag))
    return slices_df.withColumn("file_name", file_name)


def write_band_csv(
    edges: DataFrame,
    days: Iterable[dt.date],
    output_dir: str,
    kind: FileKind,
    tag: str = "",
    bands: Bands = BANDS,
) -> DataFrame:
    """Publish one file per day and band, and return the manifest.

    `edges` has date, source, target, the value column, and either `band_no` or a `band` label.
    A matrix can also be passed in `sparse_rows` form to avoid shuffling its zeros.
    """
    if "band_no" not in edges.columns:
        edges = edges.withColumn(
            "band_no", F.array_position(band_labels(bands), F.col("band"))
        )
    days = sorted(days)
    manifest = build_file_manifest(edges.sparkSession, days, kind, bands, tag)
    repartitioned = repartition_by_slice(edges, days, len(bands))
    output_rows = (
        densify_slices(repartitioned) if "cells" in edges.columns else repartitioned
    )
    _publish_partitioned_slices(output_rows, manifest, SLICE_KEYS, kind, output_dir)
    return manifest


def write_matrix_csv(
    matrix: DataFrame,
    days: Iterable[dt.date],
    output_dir: str,
    bands: Bands = MATRIX_BANDS,
) -> DataFrame:
    """Publish one endpoint matrix per day and band, and return the manifest."""
    return write_band_csv(matrix, days, output_dir, MATRIX_FILES, bands=bands)


def write_window_csv(
    edges: DataFrame,
    days: Iterable[dt.date],
    output_dir: str,
    window: ClockRange,
    tag: str = "",
) -> DataFrame:
    """Publish each day's network for one time-of-day window, and return the manifest."""
    banded_edges = edges.withColumn("band_no", F.lit(1))
    return write_band_csv(banded_edges, days, output_dir, WINDOW_FILES, tag, [window])


def write_zone_csv(zone_list: DataFrame, path: str) -> None:
    """Write a zone table to a new folder in the CSV format that the network jobs expect."""
    zone_list.withColumnRenamed("cvegeo", ZONE_HEADER).write.options(**CSV_DIALECT).csv(
        path
    )
