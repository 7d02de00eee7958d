"""Streaming jobs for exact distinct device counts and surge alerts.

Each device must be counted once per place and period, even with late or duplicate pings. Without a
watermark, Spark's streaming deduplication would keep every such key in state indefinitely. These
jobs log the keys to Parquet instead, as bitmasks over consecutive periods, and read back only the
days a batch touches. Bits that a batch sets for the first time increment the stored counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.functions.clock import DAY, HOUR, MINUTE, calendar_date, floor_time
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.functions.keys import municipality_key
from odflow.operators.pings import drop_anonymous, drop_unlocated, tag_areas
from odflow.sources.tables import read_if_present
from odflow.streaming.runner import start_foreach_batch
from odflow.streaming.tables import (
    DEVICE_SCHEMA,
    BatchLog,
    ResultTable,
    repartition_by_date,
)

ONE_DAY = dt.timedelta(days=1)
PERIODS_PER_MASK = 48
_MASK_KEYS = ("date", "place", "first", *DEVICE_FINGERPRINT_COLUMNS)


def _merge_masks(entries: DataFrame) -> DataFrame:
    return repartition_by_date(
        entries.groupBy(*_MASK_KEYS).agg(F.bit_or("mask").alias("mask"))
    )


def _sum_device_counts(entries: DataFrame) -> DataFrame:
    by_period = entries.groupBy("date", "place", "start")
    return repartition_by_date(by_period.agg(F.sum("n_devices").alias("n_devices")))


class _DeviceCountStore:
    """Persistent distinct device counts, keyed by `place` and period `start`."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        masks_schema = (
            f"date date, place string, first bigint, {DEVICE_SCHEMA}, mask bigint"
        )
        counts_schema = "date date, place string, start bigint, n_devices bigint"
        self._seen = BatchLog(spark, f"{store}/seen", masks_schema, _merge_masks)
        self._newcomers = BatchLog(
            spark, f"{store}/counts", counts_schema, _sum_device_counts
        )

    def add(self, observations: DataFrame, step: int, batch_id: int) -> list[dt.date]:
        """Update the counts from a batch and return the dates that changed.

        `observations` has the columns place, start (a multiple of `step`) and caid.
        """
        mask_start = floor_time(F.col("start"), PERIODS_PER_MASK * step)
        keys = list(_MASK_KEYS)
        masks = (
            with_device(observations)
            .withColumns({"first": mask_start, "date": calendar_date(mask_start)})
            .groupBy(*keys)
            .agg(
                F.expr(
                    f"bit_or(shiftleft(1L, int((start - first) div {step}))) as mask"
                )
            )
        )
        entries = self._seen.read(self._seen.append(masks, batch_id))
        batch_masks = entries.filter(F.col("batch") == batch_id)
        prior_entries = entries.filter(F.col("batch") < batch_id).join(
            batch_masks, keys, "left_semi"
        )
        prior_masks = prior_entries.groupBy(*keys).agg(F.bit_or("mask").alias("known"))
        count_deltas = (
            batch_masks.join(prior_masks, keys, "left")
            .groupBy(
                "place", "first", F.expr("mask & ~coalesce(known, 0)").alias("new")
            )
            .count()
            .withColumn(
                "bit", F.explode(F.sequence(F.lit(0), F.lit(PERIODS_PER_MASK - 1)))
            )
            .filter("getbit(new, bit) = 1")
            .groupBy("place", (F.col("first") + F.col("bit") * step).alias("start"))
            .agg(F.sum("count").alias("n_devices"))
            .withColumn("date", calendar_date(F.col("start")))
        )
        return self._newcomers.append(count_deltas.hint("rebalance", "date"), batch_id)

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Return place, start and n_devices for periods starting on `days` (all periods if None)."""
        entries = (
            self._newcomers.read_all() if days is None else self._newcomers.read(days)
        )
        return entries.groupBy("place", "start").agg(
            F.sum("n_devices").alias("n_devices")
        )


def start_area_presence(
    pings: DataFrame,
    store: str,
    every: str | None = None,
    *,
    zone_list: DataFrame,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
) -> StreamingQuery:
    """Start a query that counts distinct devices per study area in sliding windows.

    Windows are `length` seconds long and start every `slide` seconds.
    """
    if not 0 < slide <= length:
        raise ValueError("windows must advance, and by no more than their length")
    timestamp = F.col("utc_timestamp")
    window_starts = F.sequence(
        floor_time(timestamp - length, slide) + slide, timestamp, F.lit(slide)
    )
    tagged = tag_areas(drop_anonymous(pings), zone_list)
    observations = tagged.select("area", F.explode(window_starts), "caid").toDF(
        "place", "start", "caid"
    )
    count_store = _DeviceCountStore(pings.sparkSession, store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        count_store.add(batch, slide, batch_id)

    job_key = f"area-presence,length={length},slide={slide}"
    return start_foreach_batch(observations, store, job_key, process_batch, every)


def area_presence(spark: SparkSession, store: str) -> DataFrame:
    """Read the counts written by `start_area_presence`."""
    return (
        _DeviceCountStore(spark, store).read().toDF("area", "window_start", "n_devices")
    )


def find_surges(
    hourly_counts: DataFrame, factor: float = 2, least: int = 3
) -> DataFrame:
    """Return the hours in which a municipality's device count surges.

    The count must reach both `least` and `factor` times the previous day's count for that hour.
    """
    previous_day_counts = hourly_counts.select(
        "municipality",
        (F.col("hour_start") + DAY).alias("hour_start"),
        F.col("n_devices").alias("previous_devices"),
    )
    threshold = F.greatest(F.lit(least), factor * F.col("previous_devices"))
    joined = hourly_counts.join(previous_day_counts, ["municipality", "hour_start"])
    return joined.filter(F.col("n_devices") >= threshold)


def start_surge_alerts(
    pings: DataFrame,
    store: str,
    every: str | None = None,
    *,
    factor: float = 2,
    least: int = 3,
) -> StreamingQuery:
    """Start a query that maintains a table of the municipality-hours flagged by `find_surges`.

    A late ping also changes the next day's baseline, so it can retract that day's alerts.
    """
    observations = drop_anonymous(drop_unlocated(pings)).select(
        municipality_key().alias("place"),
        floor_time(F.col("utc_timestamp"), HOUR).alias("start"),
        "caid",
    )
    count_store = _DeviceCountStore(pings.sparkSession, store)
    alerts_table = ResultTable(pings.sparkSession, f"{store}/alerts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed_days = count_store.add(batch, HOUR, batch_id)
        affected_days = {*changed_days, *(day + ONE_DAY for day in changed_days)}
        hourly_counts = count_store.read(
            affected_days | {day - ONE_DAY for day in affected_days}
        )
        alerts = (
            find_surges(
                hourly_counts.toDF("municipality", "hour_start", "n_devices"),
                factor,
                least,
            )
            .withColumn("date", calendar_date(F.col("hour_start")))
            .filter(F.col("date").isin(affected_days))
        )
        alerts_table.replace_days(alerts, affected_days)

    job_key = f"surge-alerts,factor={factor:g},least={least}"
    return start_foreach_batch(observations, store, job_key, process_batch, every)


def surge_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Read the alerts written by `start_surge_alerts` that have not been retracted."""
    schema = "municipality string, hour_start bigint, n_devices bigint, previous_devices bigint"
    return read_if_present(spark, f"{store}/alerts", schema)
