"""Graph metric queries over a directory of tables, using the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.graph import communities, paths, reach, regions, structure
from odflow.graph.backbone import extract_backbone
from odflow.graph.components import connected_components
from odflow.graph.pagerank import pagerank
from odflow.operators.transitions import (
    band_by_departure,
    count_transitions,
    municipal_moves,
    zone_moves,
)
from odflow.sources.tables import read_pings

_ZONE_COLUMN_RENAMES = {"node": "cvegeo", "n_nodes": "n_zones"}


def daily_network_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the size, reciprocity, triangle count and clustering of each day's zone network."""
    return structure.daily_network_structure(zone_moves(read_pings(spark, tables_dir)))


def zone_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the PageRank of each census zone in the network of all moves."""
    edges = count_transitions(zone_moves(read_pings(spark, tables_dir)))
    return pagerank(edges).withColumnsRenamed(_ZONE_COLUMN_RENAMES)


def zone_network_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the zone edges with significantly more weight than their endpoints' other edges."""
    return extract_backbone(
        count_transitions(zone_moves(read_pings(spark, tables_dir)))
    )


def daily_zone_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the weakly connected components of each day's zone network."""
    moves = zone_moves(read_pings(spark, tables_dir))
    return connected_components(moves, ["date"], strong=False).withColumnsRenamed(
        _ZONE_COLUMN_RENAMES
    )


def band_strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongly connected components of each time band's zone network."""
    moves = band_by_departure(zone_moves(read_pings(spark, tables_dir)))
    return connected_components(moves, ["band_no"], strong=True).withColumnsRenamed(
        _ZONE_COLUMN_RENAMES
    )


def dominant_flow_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each zone to a regional centre by following its dominant flows."""
    return regions.dominant_flow_regions(zone_moves(read_pings(spark, tables_dir)))


def mobility_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities of zones whose moves are mostly internal."""
    return communities.mobility_communities(zone_moves(read_pings(spark, tables_dir)))


def fastest_municipal_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortest travel time between all connected municipalities."""
    return paths.fastest_paths(
        paths.median_links(municipal_moves(read_pings(spark, tables_dir)))
    )


def municipal_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each municipality's betweenness centrality over the fastest paths."""
    edges = paths.median_links(municipal_moves(read_pings(spark, tables_dir)))
    return paths.betweenness(edges).withColumnRenamed("node", "municipality")


def temporal_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the earliest arrival time in each zone from the day's busiest zone."""
    return reach.temporal_reach(zone_moves(read_pings(spark, tables_dir)))
