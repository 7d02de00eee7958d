"""Incremental sessionization of device activity from a stream of pings.

Spark's session windows either drop late rows or rewrite every session on every micro-batch. This
job instead aggregates a batch into fragments, one per device and `gap`-second bucket, and merges
them into the stored sessions of only the affected devices and UTC dates. Sessions per device and
day are bounded regardless of ping frequency. Sessions that cross midnight are merged on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.functions.clock import calendar_date, floor_time
from odflow.operators.endpoints import merge_endpoints, trajectory_endpoints
from odflow.operators.pings import located_device_tracks, decode_zone_ids
from odflow.operators.skew import repartition_by_row_count
from odflow.streaming.runner import start_foreach_batch
from odflow.streaming.tables import ENDPOINTS_SCHEMA, BatchLog, repartition_by_date

SESSION_GAP = 1800


def merge_session_fragments(
    fragments: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Merge each device's fragments that overlap or are at most `gap` seconds apart."""
    device_window = Window.partitionBy("caid", *keys).orderBy("first_time")
    preceding_window = device_window.rangeBetween(Window.unboundedPreceding, -1)
    is_same_session = (
        F.col("first_time") - F.max("last_time").over(preceding_window) <= gap
    )
    flagged = fragments.withColumn("starts", F.when(is_same_session, 0).otherwise(1))
    sessionized = flagged.withColumn("session", F.sum("starts").over(device_window))
    return merge_endpoints(sessionized, [*keys, "caid", "session"]).drop("session")


def _create_session_log(spark: SparkSession, store: str) -> BatchLog:
    schema = f"date date, caid string, {ENDPOINTS_SCHEMA}"
    return BatchLog(
        spark,
        f"{store}/sessions",
        schema,
        lambda entries: repartition_by_date(_get_latest_sessions(entries)),
    )


def _get_latest_sessions(entries: DataFrame) -> DataFrame:
    """Return the sessions from the latest batch that updated each device and date."""
    is_latest = F.col("batch") == F.max("batch").over(
        Window.partitionBy("caid", "date")
    )
    return (
        entries.withColumn("latest", is_latest).filter("latest").drop("batch", "latest")
    )


def start_device_sessions(
    pings: DataFrame, store: str, every: str | None = None, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Start the sessionization query. More than `gap` seconds of inactivity ends a session."""
    event_time = F.col("utc_timestamp")
    session_log = _create_session_log(pings.sparkSession, store)
    tracks = located_device_tracks(pings.withColumn("date", calendar_date(event_time)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucketed = batch_df.withColumn("stretch", floor_time(event_time, gap))
        fragments = trajectory_endpoints(bucketed, ["date", "caid", "stretch"]).drop(
            "stretch"
        )
        counts_by_date = dict(batch_df.groupBy("date").count().collect())
        affected_keys = batch_df.select("caid", "date").distinct()
        history = session_log.read(counts_by_date).filter(F.col("batch") < batch_id)
        existing = _get_latest_sessions(
            history.join(affected_keys, affected_keys.columns, "left_semi")
        )
        max_rows = sum(counts_by_date.values()) + history.count()
        combined = repartition_by_row_count(
            fragments.unionByName(existing), max_rows, "caid", "date"
        )
        session_log.append(merge_session_fragments(combined, ["date"], gap), batch_id)

    return start_foreach_batch(
        tracks, store, f"device-sessions,gap={gap}", process_batch, every
    )


def device_sessions(
    spark: SparkSession, store: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Read all sessions, including open ones. `gap` must match the value the job started with."""
    entries = _create_session_log(spark, store).read_all()
    daily_sessions = _get_latest_sessions(
        repartition_by_row_count(entries, entries.count(), "caid")
    )
    return decode_zone_ids(merge_session_fragments(daily_sessions, [], gap)).select(
        "caid",
        F.col("first_time").alias("start_time"),
        F.col("last_time").alias("end_time"),
        "source",
        "target",
        "n_pings",
    )
