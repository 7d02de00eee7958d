"""Entry points that run each analysis on a directory of tables with default settings."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from odflow.analytics import (
    audits,
    centres,
    contacts,
    devices,
    estimates,
    flows,
    geotag,
    positions,
    privacy,
    releases,
    reliability,
    residents,
    stays,
    trends,
)
from odflow.operators.endpoints import endpoint_flows
from odflow.operators.transitions import municipal_moves, zone_moves
from odflow.plans.networks import daily_municipal_tally, municipal_tally
from odflow.sources.tables import (
    PING_SCHEMA,
    read_if_present,
    read_pings,
    read_table,
    with_date,
)
from odflow.workspace import make_scratch_path


def municipality_key_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the unpadded keys in legacy matrix files to their current keys and names."""
    municipalities = read_table(spark, tables_dir, "municipalities")
    return audits.municipality_key_crosswalk(
        read_pings(spark, tables_dir), municipalities
    )


def weekly_od_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count weekly moves and distinct devices between zones, municipalities and states."""
    return flows.weekly_od_rollup(zone_moves(read_pings(spark, tables_dir)))


def cordon_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count moves within, into and out of each study area."""
    zone_list = read_table(spark, tables_dir, "zone_list")
    return flows.cordon_flows(zone_moves(read_pings(spark, tables_dir)), zone_list)


def municipal_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute inflow, outflow, net flow and self-containment for each municipality."""
    return flows.municipal_flow_balance(endpoint_flows(read_pings(spark, tables_dir)))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five destinations for each census zone and time band."""
    return flows.top_destinations(zone_moves(read_pings(spark, tables_dir)))


def tidal_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how strongly each municipal corridor's flow reverses from morning to evening."""
    return flows.tidal_corridors(municipal_moves(read_pings(spark, tables_dir)))


def travel_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact travel time percentiles between municipalities, by departure band."""
    return flows.travel_time_percentiles(municipal_moves(read_pings(spark, tables_dir)))


def move_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate daily zone moves and kilometres by distance bucket."""
    census_zones = read_table(spark, tables_dir, "census_zones")
    return flows.move_length_distribution(
        zone_moves(read_pings(spark, tables_dir)), census_zones
    )


def typical_day_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the municipal network for a typical weekday and a typical weekend day."""
    return trends.typical_day_network(municipal_tally(read_pings(spark, tables_dir)))


def mobility_change_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each state's daily mobility with the same weekday of the first week."""
    return trends.mobility_change_index(read_pings(spark, tables_dir))


def flow_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect days with an anomalous spike or drop in a municipal flow."""
    return trends.flow_anomalies(daily_municipal_tally(read_pings(spark, tables_dir)))


def day_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pairwise similarity of daily zone networks."""
    return trends.day_similarity(zone_moves(read_pings(spark, tables_dir)))


def device_activity_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each device id and flag shared or abnormally active ids."""
    return devices.device_activity_screen(read_pings(spark, tables_dir))


def screened_municipal_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the municipal network, excluding null, shared and abnormally active device ids."""
    return reliability.screened_municipal_network(read_pings(spark, tables_dir))


def edge_weight_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the standard error and contributing device count of each municipal edge weight."""
    return reliability.edge_weight_errors(read_pings(spark, tables_dir))


def ping_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each date's ping arrival delays in days, to help decide when to publish."""
    late_pings = with_date(read_table(spark, tables_dir, "late_pings"))
    return reliability.arrival_delays(read_pings(spark, tables_dir), late_pings)


def late_ping_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how late-arriving pings would change each affected day's municipal network."""
    late_pings = with_date(read_table(spark, tables_dir, "late_pings"))
    return reliability.late_ping_impact(read_pings(spark, tables_dir), late_pings)


def panel_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute panel retention for device cohorts defined by first-seen date."""
    return devices.panel_retention(read_pings(spark, tables_dir))


def device_panel_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a deterministic 10% device sample to the workspace and return the sampled devices."""
    output_path = make_scratch_path(spark, "sample")
    return devices.write_device_sample(
        read_table(spark, tables_dir, "pings"), output_path
    )


def position_spike_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pings without position spikes to the workspace and return the removed spikes."""
    output_path = make_scratch_path(spark, "cleaned")
    return positions.remove_position_spikes(
        read_table(spark, tables_dir, "pings"), output_path
    )


def radius_of_gyration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the weekly radius of gyration of each device."""
    return positions.radius_of_gyration(read_pings(spark, tables_dir))


def geotag_unlocated_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a census zone to each ping that has coordinates but no zone."""
    census_zones = read_table(spark, tables_dir, "census_zones")
    return geotag.geotag_unlocated_pings(read_pings(spark, tables_dir), census_zones)


def stay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each device's stays in census zones."""
    return stays.stay_episodes(read_pings(spark, tables_dir))


def stay_to_stay_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily zone network of complete trips between stays."""
    return stays.stay_to_stay_trips(read_pings(spark, tables_dir))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find three-municipality routes followed by multiple devices."""
    return stays.frequent_routes(read_pings(spark, tables_dir))


def hourly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count devices in each municipality at the start of every hour."""
    return stays.hourly_occupancy(read_pings(spark, tables_dir))


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare resident device counts with census population."""
    municipalities = read_table(spark, tables_dir, "municipalities")
    return residents.panel_coverage(read_pings(spark, tables_dir), municipalities)


def commuting_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count devices by home and work municipality."""
    return residents.commuting_matrix(read_pings(spark, tables_dir))


def home_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count devices whose home municipality changes between consecutive weeks."""
    return residents.home_relocations(read_pings(spark, tables_dir))


def stay_at_home_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily share of resident devices seen only in their home zone."""
    return residents.stay_at_home_share(read_pings(spark, tables_dir))


def population_expanded_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale daily municipal moves from the device panel to the population."""
    municipalities = read_table(spark, tables_dir, "municipalities")
    return residents.population_expanded_flows(
        read_pings(spark, tables_dir), municipalities
    )


def colocation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often residents of two municipalities share a zone in the same hour."""
    return residents.colocation_matrix(read_pings(spark, tables_dir))


def approx_rolling_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct devices per municipality over a trailing seven-day window."""
    return estimates.rolling_devices(read_pings(spark, tables_dir))


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time between a device's pings."""
    return estimates.gap_quantiles(read_pings(spark, tables_dir))


def approx_heavy_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate which municipal corridors account for at least 0.2% of all moves."""
    return estimates.heavy_corridors(municipal_moves(read_pings(spark, tables_dir)))


def approx_visitor_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find municipality pairs with a high estimated overlap in visiting devices."""
    return estimates.visitor_overlap(read_pings(spark, tables_dir))


def suppressed_od_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build endpoint matrices, pooling or suppressing cells with fewer than five devices."""
    return releases.suppress_small_cells(endpoint_flows(read_pings(spark, tables_dir)))


def private_od_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build differentially private daily municipal matrices, with new noise on every run."""
    return releases.private_od_release(read_pings(spark, tables_dir))


def pseudonymised_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pings with daily pseudonyms derived from a new secret, then read them back."""
    output_path = make_scratch_path(spark, "pseudonymised")
    privacy.write_pseudonymised(
        read_pings(spark, tables_dir), secrets.token_hex(32), output_path
    )
    pseudonymised = with_date(read_if_present(spark, output_path, PING_SCHEMA))
    passthrough_cols = ("utc_timestamp", "cve_ent", "cve_mun", "cvegeo")
    return pseudonymised.selectExpr("date", "caid as pseudonym", *passthrough_cols)


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count devices uniquely identified by their one to four most visited locations."""
    return privacy.reidentification_risk(read_pings(spark, tables_dir))


def proximity_contact_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write device pairs seen within 100 metres and 300 seconds, and count them per device."""
    output_path = make_scratch_path(spark, "contacts")
    return contacts.write_contact_network(read_pings(spark, tables_dir), output_path)


def zone_catchments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the number and distance of visitors' home zones for each census zone."""
    census_zones = read_table(spark, tables_dir, "census_zones")
    return centres.zone_catchments(read_pings(spark, tables_dir), census_zones)


def activity_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure relative device concentration within 2 km of each census zone, per time band."""
    census_zones = read_table(spark, tables_dir, "census_zones")
    return centres.activity_hotspots(read_pings(spark, tables_dir), census_zones)
