"""Replay stored tables through each streaming job and return its final result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from odflow.jobs.load import REQUIRED_COLUMNS
from odflow.sources.tables import DAY_COLUMNS, read_table
from odflow.streaming import landing, networks, presence, sessions
from odflow.streaming.runner import replay


def _replay_pings(spark: SparkSession, tables_dir: str, start_query: Callable) -> str:
    return replay(
        read_table(spark, tables_dir, "pings").select(*REQUIRED_COLUMNS, *DAY_COLUMNS),
        start_query,
    )


def stream_ping_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest deduplicated pings into day partitions and return a summary of each day."""
    store = replay(read_table(spark, tables_dir, "pings"), landing.start_landing)
    return landing.landed_days(spark, store)


def stream_municipal_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the banded municipal network incrementally, correcting for out-of-order pings."""
    store = _replay_pings(spark, tables_dir, networks.start_municipal_network)
    return networks.municipal_network(spark, store)


def stream_endpoint_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the first-to-last-ping municipal flows incrementally."""
    return networks.endpoint_flows(
        spark, _replay_pings(spark, tables_dir, networks.start_endpoint_flows)
    )


def stream_area_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct devices per study area in one-hour windows that slide every 15 minutes."""
    start_query = partial(
        presence.start_area_presence,
        zone_list=read_table(spark, tables_dir, "zone_list"),
    )
    return presence.area_presence(spark, _replay_pings(spark, tables_dir, start_query))


def stream_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each device's activity sessions with their start and end locations."""
    return sessions.device_sessions(
        spark, _replay_pings(spark, tables_dir, sessions.start_device_sessions)
    )


def stream_surge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hours in which a municipality's device count at least doubles day over day."""
    return presence.surge_alerts(
        spark, _replay_pings(spark, tables_dir, presence.start_surge_alerts)
    )
