"""Tests for the four standard OD networks, covering hand-computed results and invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from odflow.functions.clock import ClockRange, parse_window
from odflow.plans import networks, variants
from odflow.sources.tables import read_pings, read_table
from tests.building import DAY, A, B, C, E, ping, make_pings_df, make_zones_df
from tests.comparing import assert_same_rows, rows_of

MEXICO_TIME_ZONE = "America/Mexico_City"


def make_weighted_edges(n_devices: int, *edges: tuple) -> list[tuple]:
    return sorted((DAY, *edge, n * 1e6 / n_devices) for *edge, n in edges)


def test_window_network_filters_before_pairing(spark, golden):
    network = networks.window_od_network(golden, make_zones_df(spark))
    assert rows_of(network) == make_weighted_edges(4, (A, B, 2), (B, A, 1), (B, C, 2))


def test_zone_network_skips_pings_with_unlisted_or_null_zone(spark, golden):
    assert rows_of(
        networks.zone_band_od_network(golden, make_zones_df(spark))
    ) == make_weighted_edges(
        9,
        ("Madrugada", B, C, 1),
        *(("Mañana", *edge) for edge in [(A, B, 2), (A, C, 1), (B, A, 1), (B, C, 1)]),
        ("MedioDia", A, B, 1),
        ("Tarde", A, B, 1),
        ("Noche", A, E, 1),
        ("MediaNoche", A, B, 1),
    )


def test_municipal_network_splits_trajectories_at_null_locations(golden):
    assert rows_of(networks.municipal_band_od_network(golden)) == make_weighted_edges(
        10,
        ("Madrugada", "09003", "15033", 1),
        ("Mañana", "09002", "09003", 2),
        ("Mañana", "09002", "15033", 1),
        ("Mañana", "09003", "09002", 1),
        ("Mañana", "09003", "15033", 1),
        ("MediaNoche", "09002", "09003", 1),
    )


def test_endpoint_matrix_has_every_pair_of_observed_municipalities(golden):
    matrix = networks.endpoint_od_matrix(golden).filter(F.col("date") == DAY)
    expected_counts = {
        "madrugada": 1,
        "mañana": 9,
        "mediodia": 16,
        "tarde": 4,
        "noche": 4,
        "medianoche": 9,
    }
    assert dict(rows_of(matrix.groupBy("band").count())) == expected_counts
    assert rows_of(matrix.filter("peso > 0").drop("date")) == sorted(
        [
            ("madrugada", "09003", "09003", 2),
            ("mañana", "09002", "09002", 1),
            ("mañana", "09002", "09003", 1),
            ("mañana", "09002", "15033", 1),
            ("mañana", "15033", "15033", 1),
            ("mediodia", "09002", "09003", 1),
            ("mediodia", "15033", "15033", 1),
            ("tarde", "09002", "09003", 1),
            ("noche", "02004", "02004", 1),
            ("noche", "09002", "09002", 1),
            ("medianoche", "15033", "15033", 1),
        ]
    )


def test_legacy_keys_leave_the_state_unpadded(golden):
    matrix = networks.endpoint_od_matrix(golden, pad_state=False)
    keys = [("15033",), ("2004",), ("9002",), ("9003",)]
    assert [rows_of(matrix.select(col).distinct()) for col in ("source", "target")] == [
        keys,
        keys,
    ]


def test_legacy_keys_preserve_string_state_codes(golden):
    padded_pings = golden.withColumn(
        "cve_ent", F.lpad(F.col("cve_ent").cast("string"), 2, "0")
    )
    legacy = networks.endpoint_od_matrix(padded_pings, pad_state=False)
    assert_same_rows(legacy, networks.endpoint_od_matrix(golden))


@pytest.mark.parametrize("order", [1, -1])
def test_timestamp_ties_are_broken_by_zone(spark, order):
    rows = [ping("d", B, "07:00"), ping("d", A, "07:00"), ping("d", C, "08:00")]
    pings = make_pings_df(spark, rows[::order])
    zone_network = networks.zone_band_od_network(pings, make_zones_df(spark))
    assert rows_of(zone_network, "source", "target") == [(B, C)]
    matrix = networks.endpoint_od_matrix(pings).filter("peso > 0")
    assert rows_of(matrix, "source", "target") == [("09002", "15033")]


def test_bands_respect_time_zone_within_partition_date(spark):
    morning = [ping("early", A, "13:00"), ping("early", B, "14:00")]
    evening_before = [ping("late", A, "02:00"), ping("late", B, "03:00")]
    pings = make_pings_df(spark, morning + evening_before)
    network = networks.municipal_band_od_network(pings, tz=MEXICO_TIME_ZONE)
    assert rows_of(network) == make_weighted_edges(2, ("Mañana", "09002", "09003", 1))


def test_local_bands_handle_daylight_saving_start(spark):
    day = dt.date(2021, 4, 4)
    rows = [
        ping("d", *visit, day) for visit in [(A, "11:00"), (B, "11:30"), (C, "13:00")]
    ]
    network = variants.local_day_network(make_pings_df(spark, rows))
    assert rows_of(network, "date", "band_no", "source") == [
        (day, 1, "09002"),
        (day, 2, "09003"),
    ]


def test_custom_bands_may_leave_gaps(golden):
    bands = [
        ClockRange("dawn", "06:00", "06:59:59"),
        ClockRange("night", "22:00", "23:00"),
    ]
    network = networks.municipal_band_od_network(golden, bands=bands)
    assert rows_of(network, "band", "source") == [("dawn", "09003"), ("night", "09002")]
    matrix = networks.endpoint_od_matrix(golden, bands).filter("peso > 0")
    assert rows_of(matrix) == [(DAY, "dawn", "09003", "15033", 1)]


@pytest.mark.parametrize(
    "build", [networks.endpoint_od_matrix, networks.municipal_band_od_network]
)
def test_accepts_string_codes_and_numeric_device_ids(golden, build):
    retyped = golden.withColumns(
        {
            "caid": F.when(F.col("caid").isNotNull(), F.xxhash64("caid")),
            "utc_timestamp": F.col("utc_timestamp").cast("int"),
            "cve_ent": F.coalesce(
                F.lpad(F.col("cve_ent").cast("string"), 2, "0"), F.lit("NA")
            ),
            "cve_mun": F.col("cve_mun").cast("string"),
        }
    )
    assert_same_rows(build(retyped), build(golden))


@pytest.mark.parametrize(
    "build", [networks.endpoint_od_matrix, networks.municipal_band_od_network]
)
def test_output_is_invariant_to_duplicates_row_order_and_other_dates(
    spark, awkward, build
):
    pings = read_pings(spark, awkward)
    date_filter = F.col("date") == dt.date(2021, 1, 1)
    perturbed = pings.union(pings).repartition(5, "utc_timestamp")
    assert_same_rows(
        build(perturbed).filter(date_filter), build(pings.filter(date_filter))
    )


def test_higher_dwell_threshold_never_increases_edge_weights(spark, awkward):
    pings = read_pings(spark, awkward)
    loose, strict = (
        {
            row[:4]: row.w
            for row in networks.municipal_band_od_network(pings, dwell).collect()
        }
        for dwell in (0, 1800)
    )
    assert 0 < len(strict) < len(loose)
    assert all(
        0 < w <= loose[edge] and edge[2] != edge[3] for edge, w in strict.items()
    )


def test_sliding_window_matches_standalone_window(spark, awkward):
    pings = read_pings(spark, awkward)
    zone_list = read_table(spark, awkward, "zone_list")
    sliding = variants.sliding_window_networks(pings, zone_list, hours=3).filter(
        "start_hour = 14"
    )
    standalone = networks.window_od_network(
        pings, zone_list, parse_window("14:00-17:00")
    )
    assert_same_rows(sliding.drop("start_hour"), standalone)
