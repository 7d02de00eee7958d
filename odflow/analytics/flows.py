"""Origin-destination flow reports: roll-ups, balances, rankings, travel times and distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import BANDS, second_of_day, week_start
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS
from odflow.functions.geo import great_circle_km
from odflow.functions.keys import municipality_of, state_of
from odflow.operators.pings import SLICE_KEYS
from odflow.operators.quantiles import exact_percentiles
from odflow.operators.transitions import band_by_departure, count_transitions, gap
from odflow.sources.zone_list import get_area_zones

ENDPOINT_COLUMNS = ("source", "target")
LENGTH_CLASSES_KM = (0, 1, 2, 5, 10, 20, 50, 100)
UNKNOWN_LENGTH = -1
MORNING, EVENING = BANDS[1], BANDS[4]


def weekly_od_rollup(zone_moves: DataFrame) -> DataFrame:
    """Count weekly moves and exact distinct devices between zones, municipalities and states."""
    key_funcs = {"zone": F.col, "municipality": municipality_of, "state": state_of}
    levels = (
        F.struct(
            F.lit(level).alias("level"),
            *(key_func(endpoint).alias(endpoint) for endpoint in ENDPOINT_COLUMNS),
        )
        for level, key_func in key_funcs.items()
    )
    return (
        zone_moves.select(
            week_start().alias("week_start"),
            *DEVICE_FINGERPRINT_COLUMNS,
            F.inline(F.array(*levels)),
        )
        .groupBy("week_start", "level", "source", "target")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct(*DEVICE_FINGERPRINT_COLUMNS).alias("n_devices"),
        )
    )


def cordon_flows(zone_moves: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Count moves within, into and out of each study area per date and time band."""
    areas_df = (
        get_area_zones(zone_list)
        .groupBy("cvegeo")
        .agg(F.collect_list("area").alias("areas"))
    )
    edges_df = count_transitions(band_by_departure(zone_moves), SLICE_KEYS)
    for endpoint in ENDPOINT_COLUMNS:
        edges_df = edges_df.join(
            areas_df.toDF(endpoint, f"{endpoint}_areas"), endpoint, "left"
        )
        edges_df = edges_df.withColumn(
            f"{endpoint}_areas", F.coalesce(f"{endpoint}_areas", F.array())
        )
    source_in_area = F.array_contains("source_areas", F.col("area"))
    target_in_area = F.array_contains("target_areas", F.col("area"))
    return (
        edges_df.withColumn(
            "area", F.explode(F.array_union("source_areas", "target_areas"))
        )
        .groupBy("area", *SLICE_KEYS)
        .agg(
            _sum_if(source_in_area & target_in_area, "n_moves").alias("n_internal"),
            _sum_if(~source_in_area, "n_moves").alias("n_entering"),
            _sum_if(~target_in_area, "n_moves").alias("n_leaving"),
        )
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def municipal_flow_balance(endpoint_flows: DataFrame) -> DataFrame:
    """Count devices staying in, leaving and entering each municipality per date and time band.

    `containment` is the fraction of devices starting in a municipality that also end there.
    """
    is_source, is_target = (
        F.col(endpoint) == F.col("municipality") for endpoint in ENDPOINT_COLUMNS
    )
    exploded_endpoints = F.explode(F.array_distinct(F.array("source", "target")))
    return (
        endpoint_flows.withColumn("municipality", exploded_endpoints)
        .groupBy(*SLICE_KEYS, "municipality")
        .agg(
            _sum_if(is_source & is_target, "peso").alias("n_staying"),
            _sum_if(~is_target, "peso").alias("n_out"),
            _sum_if(~is_source, "peso").alias("n_in"),
        )
        .withColumn("net", F.col("n_in") - F.col("n_out"))
        .withColumn(
            "containment",
            F.try_divide("n_staying", F.col("n_staying") + F.col("n_out")),
        )
    )


def top_destinations(moves: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` targets per source and time band, with each one's share of its moves."""
    source_window = Window.partitionBy("band_no", "source")
    rank = F.row_number().over(source_window.orderBy(F.desc("n_moves"), "target"))
    share = F.col("n_moves") / F.sum("n_moves").over(source_window)
    return (
        count_transitions(band_by_departure(moves), ["band_no"])
        .select(
            "band_no",
            "source",
            rank.alias("rank"),
            "target",
            "n_moves",
            share.alias("share"),
        )
        .filter(F.col("rank") <= k)
    )


def tidal_corridors(moves: DataFrame) -> DataFrame:
    """Count morning and evening moves in both directions along each corridor.

    `tide` is 1 if all traffic goes from `mun_a` to `mun_b` in the morning and back in the
    evening, -1 for the reverse, and 0 if the directions cancel out.
    """
    is_morning, is_evening = (
        band.contains(second_of_day()) for band in (MORNING, EVENING)
    )
    is_forward = F.col("source") < F.col("target")
    tidal_flow = F.col("morning_ab") + F.col("evening_ba")
    counterflow = F.col("morning_ba") + F.col("evening_ab")
    return (
        moves.filter(is_morning | is_evening)
        .groupBy(
            F.least("source", "target").alias("mun_a"),
            F.greatest("source", "target").alias("mun_b"),
        )
        .agg(
            F.count_if(is_morning & is_forward).alias("morning_ab"),
            F.count_if(is_morning & ~is_forward).alias("morning_ba"),
            F.count_if(is_evening & is_forward).alias("evening_ab"),
            F.count_if(is_evening & ~is_forward).alias("evening_ba"),
        )
        .withColumn("tide", (tidal_flow - counterflow) / (tidal_flow + counterflow))
    )


def travel_time_percentiles(moves: DataFrame) -> DataFrame:
    """Return min, median and p90 travel time per edge and departure band, without interpolation."""
    percentiles = {"min_seconds": 0, "p50_seconds": 50, "p90_seconds": 90}
    group_keys = ["band_no", "source", "target"]
    travel_times_df = exact_percentiles(
        band_by_departure(moves), group_keys, gap(), percentiles
    )
    return travel_times_df.withColumnRenamed("n", "n_moves")


def move_length_distribution(
    zone_moves: DataFrame,
    census_zones: DataFrame,
    bins_km: Sequence[int] = LENGTH_CLASSES_KM,
) -> DataFrame:
    """Sum moves and kilometres per date and distance bin, measured between zone centres.

    `from_km` is the bin's lower bound, or -1 if either zone is missing from the catalogue.
    """
    edges_df = count_transitions(zone_moves, ["date"])
    centres_df = census_zones.select("cvegeo", "latitude", "longitude")
    for endpoint in ENDPOINT_COLUMNS:
        edges_df = edges_df.join(
            centres_df.toDF(endpoint, f"{endpoint}_lat", f"{endpoint}_lon"),
            endpoint,
            "left",
        )
    km = F.col("km")
    distance_bin = F.greatest(
        F.lit(UNKNOWN_LENGTH), *(F.when(km >= low, low) for low in bins_km)
    )
    distance = great_circle_km("source_lat", "source_lon", "target_lat", "target_lon")
    return (
        edges_df.withColumn("km", distance)
        .groupBy("date", distance_bin.alias("from_km"))
        .agg(
            F.sum("n_moves").alias("n_moves"),
            F.sum(km * F.col("n_moves")).alias("total_km"),
        )
    )
