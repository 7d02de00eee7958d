"""Network variant and diagnostic queries over a directory of tables, using default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.operators import endpoints
from odflow.operators.pings import assign_band, located_device_tracks
from odflow.plans import accounting, requests, variants
from odflow.sources.tables import read_pings, read_table


def study_area_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the banded zone network for each study area."""
    zone_list = read_table(spark, data_dir, "zone_list")
    return variants.study_area_networks(read_pings(spark, data_dir), zone_list)


def sliding_window_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build listed-zone networks over four-hour windows that slide by one hour."""
    zone_list = read_table(spark, data_dir, "zone_list")
    return variants.sliding_window_networks(read_pings(spark, data_dir), zone_list)


def local_day_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the municipal network with dates and bands in Mexico City local time."""
    return variants.local_day_network(read_pings(spark, data_dir))


def overnight_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipal moves that cross midnight, which daily networks exclude."""
    return variants.overnight_moves(read_pings(spark, data_dir))


def window_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each custom-window request and return its status and output file name."""
    queue, zone_list = (
        read_table(spark, data_dir, t) for t in ("window_requests", "zone_list")
    )
    return requests.check_requests(queue, zone_list, read_pings(spark, data_dir))


def device_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first and last municipality per date and band."""
    return endpoints.device_endpoints(
        assign_band(located_device_tracks(read_pings(spark, data_dir)))
    )


def device_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all census zone changes with their dwell time and band."""
    return accounting.device_transitions(read_pings(spark, data_dir))


def daily_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three daily device totals used to normalize network weights."""
    zone_list = read_table(spark, data_dir, "zone_list")
    return accounting.daily_device_totals(read_pings(spark, data_dir), zone_list)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day, and moves and edges per band, for the municipal and zone networks."""
    zone_list = read_table(spark, data_dir, "zone_list")
    return accounting.network_summary(read_pings(spark, data_dir), zone_list)


def municipal_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all devices and pass-through devices per date, band and municipality."""
    return accounting.municipal_presence(read_pings(spark, data_dir))


def transition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per date by outcome: the start of a municipal move, or an exclusion reason."""
    return accounting.transition_funnel(read_pings(spark, data_dir))


def dwell_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of the municipal network at each dwell threshold."""
    return accounting.dwell_threshold_sweep(read_pings(spark, data_dir))


def od_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ping-to-ping move counts with first-to-last-ping device counts by edge."""
    return accounting.od_method_comparison(read_pings(spark, data_dir))
