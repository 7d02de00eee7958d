"""Skew-aware window operations over each device's time-ordered rows.

A normal device is one window partition. A heavy device, such as a placeholder id shared by many
handsets, is split into one-minute segments that are sorted in parallel. A second, small window
over the first and last row of each segment then links rows across segment boundaries. The result
is the same as with one window per device. If a single second has too many rows for one task, as
when a ping was resent millions of times, the heavy devices' rows are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.operators.skew import DeviceSkew, spread

COPIES_PER_BLOCK = 100_000


def _device_key_columns(df: DataFrame) -> list[str]:
    """Return the device key columns: the fingerprint, plus `caid` if present in `df`."""
    return (
        ["caid", *DEVICE_FINGERPRINT_COLUMNS]
        if "caid" in df.columns
        else list(DEVICE_FINGERPRINT_COLUMNS)
    )


def _repartition_by_segment(
    df: DataFrame, keys: Sequence[str], segment: Column
) -> tuple[DataFrame, list[str]]:
    """Repartition `df` by `segment` and `keys`, and return it with its window partition columns."""
    partition_cols = ["_part", *keys]
    partitioned = df.withColumn("_part", segment).repartition(*partition_cols)
    # Spark's sort compares a prefix of the first column; a leading hash resolves most comparisons.
    return partitioned.withColumn("_hash", F.xxhash64(*partition_cols)), [
        "_hash",
        *partition_cols,
    ]


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    lead_names: Mapping[str, str],
    skew: DeviceSkew,
    keep: Column | None = None,
) -> DataFrame:
    """Add lead columns with the values of the next row for the same `keys` and device.

    `lead_names` maps the sort columns (timestamp first, sorted nulls last) to their lead column
    names. Lead columns are null on a trajectory's last row. `keep` filters the result early, so
    discarded rows are not shuffled a second time. Devices are identified by their fingerprint, so
    `caid` is only shuffled if it is read downstream.
    """
    keep = F.lit(True) if keep is None else keep
    df = with_device(df).select(*keys, *_device_key_columns(df), *lead_names)
    partition_cols = [*DEVICE_FINGERPRINT_COLUMNS, *keys]
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.asc_nulls_last, lead_names)
    )
    if skew.has_bursts:
        light = (
            df.filter(~skew.is_heavy())
            .withColumns(_lead_columns(lead_names, window))
            .filter(keep)
        )
        heavy = _pair_deduplicated(
            df.filter(skew.is_heavy()), partition_cols, lead_names, skew, keep
        )
        paired = light.union(heavy.select(light.columns))
    elif skew.heavy:
        paired = _pair_in_segments(df, partition_cols, lead_names, skew, keep)
    else:
        paired = df.withColumns(_lead_columns(lead_names, window)).filter(keep)
    return paired.select(*df.columns, *lead_names.values())


def _lead_columns(
    lead_names: Mapping[str, str], window: WindowSpec
) -> dict[str, Column]:
    return {alias: F.lead(name).over(window) for name, alias in lead_names.items()}


def _pair_in_segments(
    df: DataFrame,
    keys: list[str],
    lead_names: Mapping[str, str],
    skew: DeviceSkew,
    keep: Column,
) -> DataFrame:
    """Pair rows within each segment, then pair its last row with the next segment's first row."""
    time_col, next_time_col = next(iter(lead_names.items()))
    sort_cols = [F.asc_nulls_last(column) for column in lead_names]
    df, partition_cols = _repartition_by_segment(df, keys, skew.segment(time_col))
    segment_window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    is_first = F.lag(time_col).over(segment_window).isNull()
    df = df.withColumns(
        {**_lead_columns(lead_names, segment_window), "_first": is_first}
    )

    is_last = F.col(next_time_col).isNull()
    is_boundary = F.col("_part").isNotNull() & (F.col("_first") | is_last)
    # A null `_part` co-locates a device's boundary rows. Other rows keep theirs and pass through.
    df, partition_cols = _repartition_by_segment(
        df.filter(is_boundary | keep), keys, F.when(~is_boundary, F.col("_part"))
    )
    boundary_window = Window.partitionBy(*partition_cols).orderBy(*sort_cols, is_last)
    filled_leads = {
        name: F.when(is_last, boundary_lead).otherwise(F.col(name))
        for name, boundary_lead in _lead_columns(lead_names, boundary_window).items()
    }
    return df.withColumns(filled_leads).filter(keep)


def _pair_deduplicated(
    df: DataFrame,
    keys: list[str],
    lead_names: Mapping[str, str],
    skew: DeviceSkew,
    keep: Column,
) -> DataFrame:
    """Deduplicate and pair the rows, then restore each duplicate paired with its own values."""
    deduped = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    distinct_pairs = _pair_in_segments(
        deduped.drop("_copies"), keys, lead_names, skew, keep
    )
    self_pairs = deduped.withColumns(
        {alias: F.col(name) for name, alias in lead_names.items()}
    )
    duplicate_pairs = _expand_duplicates(self_pairs.filter(keep))
    return distinct_pairs.unionByName(duplicate_pairs, allowMissingColumns=True)


def _expand_duplicates(deduped: DataFrame) -> DataFrame:
    """Repeat each row `_copies` - 1 times, in blocks to distribute the explode across tasks."""
    n_copies = F.col("_copies")
    block_start = F.col("_block")
    blocks = deduped.filter(n_copies > 1).withColumn(
        "_block", F.explode(F.sequence(F.lit(2), n_copies, F.lit(COPIES_PER_BLOCK)))
    )
    copy_indices = F.sequence(
        block_start, F.least(block_start + (COPIES_PER_BLOCK - 1), n_copies)
    )
    return spread(blocks, *blocks.columns).withColumn("_copy", F.explode(copy_indices))


def zone_runs(
    tracks: DataFrame, max_gap: int, min_duration: int, skew: DeviceSkew
) -> DataFrame:
    """Sessionize each device's pings into same-zone runs lasting over `min_duration` seconds.

    A run ends when the zone changes or the gap exceeds `max_gap`. `tracks` must have no null zones.
    Output columns: the device fingerprint, caid if present in `tracks`, zone, start_time, end_time
    and n_times, the number of distinct timestamps in the run.
    """
    timestamp = F.col("utc_timestamp")
    device_cols = _device_key_columns(tracks)
    pings = with_device(tracks).select(
        *device_cols,
        "zone",
        timestamp.alias("start_time"),
        timestamp.alias("end_time"),
        F.lit(1).alias("n_times"),
        skew.segment().alias("_segment"),
    )
    if skew.has_bursts:
        pings = pings.distinct()
    is_long_run = F.col("end_time") - F.col("start_time") > min_duration
    runs = _merge_partial_runs(
        pings, device_cols, F.col("_segment"), max_gap, across_seams=False
    )
    if skew.heavy:
        is_boundary = F.col("_segment").isNotNull() & F.col("_outermost")
        partial_runs = runs.filter(is_boundary | is_long_run)
        segment = F.when(~is_boundary, F.col("_segment"))
        runs = _merge_partial_runs(
            partial_runs, device_cols, segment, max_gap, across_seams=True
        )
    return runs.filter(is_long_run).select(
        *device_cols, "zone", "start_time", "end_time", "n_times"
    )


def _merge_partial_runs(
    runs: DataFrame,
    device_cols: Sequence[str],
    segment: Column,
    max_gap: int,
    across_seams: bool,
) -> DataFrame:
    """Merge adjacent partial runs within each `segment` of a trajectory."""
    runs, partition_cols = _repartition_by_segment(
        runs, DEVICE_FINGERPRINT_COLUMNS, segment
    )
    window = Window.partitionBy(*partition_cols).orderBy("start_time", "zone")
    gap = F.col("start_time") - F.lag("end_time").over(window)
    is_same_run = (F.lag("zone").over(window) == F.col("zone")) & (gap <= max_gap)
    if across_seams:
        # A segment's first and last runs only look adjacent: the rest are in another partition.
        is_same_run &= F.lag("_segment").over(window) != F.col("_segment")
    run_cols = {
        "_starts_run": F.when(is_same_run, 0).otherwise(1),
        "n_times": F.col("n_times") - F.when(is_same_run & (gap == 0), 1).otherwise(0),
        "_outermost": gap.isNull() | F.lead("start_time").over(window).isNull(),
    }
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumns(run_cols)
        .withColumn("_run", F.sum("_starts_run").over(cumulative_window))
        .groupBy("_hash", "_part", *device_cols, "_run", "zone")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_times").alias("n_times"),
            F.max("_outermost").alias("_outermost"),
        )
        .withColumnRenamed("_part", "_segment")
    )
