"""Helpers to collect job metrics from Spark's event log and generate pings for performance tests."""

from __future__ import annotations

import json
import random
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tests.building import DAY, LISTED_ZONES, NEXT_DAY, ping


@dataclass
class JobMetrics:
    """Total rows read and bytes shuffled, plus peak task memory in bytes (overall and for writers)."""

    rows_read: int = 0
    shuffled: int = 0
    task_memory: int = 0
    writer_memory: int = 0
    memory_by_rows_written: dict[int, int] = field(default_factory=dict)


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield `JobMetrics` for the tasks run inside the block, populated when the block exits."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    conf = spark_context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    for task in filter(None, (event.get("Task Metrics") for event in events)):
        metrics.rows_read += task["Input Metrics"]["Records Read"]
        metrics.shuffled += task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        metrics.task_memory = max(metrics.task_memory, task["Peak Execution Memory"])
        if rows_written := task["Output Metrics"]["Records Written"]:
            metrics.memory_by_rows_written[rows_written] = task["Peak Execution Memory"]
            metrics.writer_memory = max(
                metrics.writer_memory, task["Peak Execution Memory"]
            )


def generate_local_movement_pings(
    n_devices: int = 200, pings_per_day: int = 50
) -> list[dict]:
    """Generate two days of pings near each device's home, using device IDs of realistic length."""
    rng, rows = random.Random(0), []
    for _ in range(n_devices):
        caid = rng.randbytes(32).hex()
        home_lat = rng.uniform(35, 35.1)
        home_lon = rng.uniform(45, 45.1)
        for day in (DAY, NEXT_DAY):
            for second in rng.sample(range(86_400), pings_per_day):
                coordinates = {
                    "latitude": home_lat + rng.uniform(0, 0.003),
                    "longitude": home_lon + rng.uniform(0, 0.003),
                }
                rows.append(
                    ping(caid, rng.choice(LISTED_ZONES), second, day, **coordinates)
                )
    return sorted(rows, key=lambda row: row["utc_timestamp"])
