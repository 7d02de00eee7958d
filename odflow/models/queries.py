"""Entry points that run each model on a directory of tables with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.models import embeddings, forecasts, gravity, zones
from odflow.models.balancing import balance_matrices
from odflow.models.decomposition import decompose_matrices
from odflow.operators.endpoints import endpoint_flows
from odflow.operators.transitions import municipal_moves
from odflow.plans.networks import municipal_tally
from odflow.sources.tables import read_pings, read_table
from odflow.workspace import make_scratch_path


def od_matrix_balancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale each band's endpoint matrix towards the census populations."""
    flows = endpoint_flows(read_pings(spark, tables_dir), ["band_no"])
    return balance_matrices(flows, read_table(spark, tables_dir, "municipalities"))


def od_matrix_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the top three flow patterns to the workspace and return their loadings per slice."""
    decomposition = decompose_matrices(endpoint_flows(read_pings(spark, tables_dir)))
    decomposition.patterns.write.parquet(make_scratch_path(spark, "flow-patterns"))
    return decomposition.loadings


def gravity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how municipal flows depend on source population, target population and distance."""
    moves = municipal_moves(read_pings(spark, tables_dir))
    return gravity.gravity_model(moves, read_table(spark, tables_dir, "municipalities"))


def next_municipality_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted and actual destination of each move in the last week."""
    return forecasts.predict_next_municipality(read_pings(spark, tables_dir))


def departure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast and actual departures per municipality and band in the last week."""
    return forecasts.forecast_departures(municipal_tally(read_pings(spark, tables_dir)))


def zone_rhythm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group census zones into six clusters by their time-of-day visit profile."""
    return zones.zone_rhythm_clusters(read_pings(spark, tables_dir))


def land_use_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each zone's land use from its ping activity."""
    census_zones = read_table(spark, tables_dir, "census_zones")
    return zones.classify_land_use(read_pings(spark, tables_dir), census_zones)


def zone_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn an embedding for each census zone from device visit sequences."""
    return embeddings.zone_embeddings(read_pings(spark, tables_dir))
