"""Detect and mitigate data skew caused by hot device ids or heavily duplicated pings.

These helpers only control how rows are partitioned across tasks. They never change a result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.clock import MINUTE, floor_time
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    device_hash,
    has_device,
)
from odflow.workspace import checkpoint

# Spark session config keys and their defaults.
BROADCAST_ROWS = ("spark.odflow.broadcastRows", "500000")
HEAVY_DEVICE_ROWS = ("spark.odflow.heavyDeviceRows", "50000")
KNOWN_HEAVY_DEVICES = ("spark.odflow.heavyDevices", None)
TASK_ROWS = ("spark.odflow.taskRows", "250000")

# Expected number of sampled pings for a device right at the heavy-device threshold.
HOT_KEY_SAMPLE_HITS = 500
# Devices outside the top N by row count hold too small a share to cause straggler tasks.
MAX_HEAVY_DEVICES = 1000
# One second of a heavy device's data is a burst if it holds at least this fraction of all pings.
BURST_SHARE = 1e-4
JOIN_SALTS = 256


@dataclass(frozen=True)
class DeviceSkew:
    """Heavy device ids (too many rows for one task), and whether any has a single-second burst."""

    heavy: tuple = ()
    has_bursts: bool = False

    def is_heavy(self) -> Column:
        """Return a predicate for rows of heavy devices. Requires the `with_device` columns."""
        hashes = [device_hash(F.lit(caid)) for caid in self.heavy if caid is not None]
        return F.when(has_device(), F.col("device").isin(hashes)).otherwise(
            None in self.heavy
        )

    def segment(self, time_col: str = "utc_timestamp") -> Column:
        """Return the minute bucket that partitions a heavy device's rows, or null otherwise."""
        return F.when(self.is_heavy(), floor_time(F.col(time_col), MINUTE))


def measure_skew(pings: DataFrame) -> DeviceSkew:
    """Detect the device ids, including null, with about `HEAVY_DEVICE_ROWS` pings or more.

    Scans two columns and counts a sample. An estimate is enough, because results are exact whether
    or not a device is detected. Setting `KNOWN_HEAVY_DEVICES` to a comma-separated list of ids
    skips the scan; all of those devices are then assumed to have bursts.
    """
    if (
        configured_ids := pings.sparkSession.conf.get(*KNOWN_HEAVY_DEVICES)
    ) is not None:
        device_ids = filter(None, map(str.strip, configured_ids.split(",")))
        return DeviceSkew((None, *device_ids), has_bursts=True)
    row_threshold = int(pings.sparkSession.conf.get(*HEAVY_DEVICE_ROWS))
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / row_threshold)
    top_counts = (
        pings.select("caid", F.floor("utc_timestamp").alias("second"))
        .sample(fraction=fraction, seed=0)
        .rollup("caid", "second")
        .agg(F.count("*").alias("n"), F.grouping("caid").alias("is_total"))
        .filter(F.col("n") >= row_threshold * fraction)
        .orderBy(F.desc("n"))
        .take(MAX_HEAVY_DEVICES)
    )
    per_second_counts = [row.n for row in top_counts if row.second is not None]
    return DeviceSkew(
        heavy=tuple(dict.fromkeys(row.caid for row in top_counts if not row.is_total)),
        has_bursts=any(n >= BURST_SHARE * top_counts[0].n for n in per_second_counts),
    )


def join_by_device(
    df: DataFrame, device_df: DataFrame, skew: DeviceSkew, how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per device fingerprint, salting only heavy devices."""
    if not skew.heavy:
        return df.join(device_df, list(DEVICE_FINGERPRINT_COLUMNS), how)
    n_salts = F.when(skew.is_heavy(), JOIN_SALTS).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
    replicated = device_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*DEVICE_FINGERPRINT_COLUMNS, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows. Assumes narrow rows.

    Triggers a count unless `n_rows` is given. A larger table falls back to a shuffle join, where
    adaptive query execution (AQE) splits the hot keys.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return (
        F.broadcast(df)
        if n_rows <= int(df.sparkSession.conf.get(*BROADCAST_ROWS))
        else df
    )


def join_summary(
    df: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to its own aggregate on `keys`, checkpointing the aggregate to allow skew handling.

    Otherwise Spark reuses the aggregate's partitioning and cannot split a skewed partition.
    """
    return df.join(checkpoint(summary), list(keys), how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, for small inputs to expensive operations.

    AQE sizes partitions by bytes and would coalesce such an input into a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` to about `TASK_ROWS` rows per task, given at most `n_rows` in total.

    AQE sizes partitions by compressed bytes, a poor estimate of sort memory, and never creates more
    tasks than the session's shuffle partition count.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / int(spark.conf.get(*TASK_ROWS)))
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )
