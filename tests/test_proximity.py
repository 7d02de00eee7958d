"""Test contacts, catchments and hotspots against hand-computed and brute-force results."""

from __future__ import annotations

import math
import random

import pytest

from odflow.analytics import centres, contacts, queries, sql
from odflow.functions.geo import great_circle_km
from odflow.operators.proximity import join_nearby
from odflow.sources.tables import create_small_df
from tests.building import (
    DAY,
    NEXT_DAY,
    A,
    B,
    C,
    E,
    to_epoch,
    make_df,
    ping,
    make_pings_df,
    write_tables,
)
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.measuring import measured, generate_local_movement_pings

KM_PER_DEGREE = 6371 * math.pi / 180


def seen(caid: str | None, second: int, metres_north: float = 0, day=DAY) -> dict:
    latitude = 19 + metres_north / 1000 / KM_PER_DEGREE
    return ping(caid, None, second, day, latitude=latitude, longitude=-99.0)


def test_contacts_use_inclusive_thresholds_and_do_not_span_dates(spark, tmp_path):
    rows = [*(seen("a", second) for second in (10, 20, 290)), seen("b", 320, 99.9)]
    rows += [seen("far", 20, -101)]
    rows += [
        seen("slow", 621, 50),
        seen("tomorrow", -86_390, day=NEXT_DAY),
        seen(None, 10),
    ]
    output_path = str(tmp_path / "contacts")
    devices = contacts.write_contact_network(
        make_pings_df(spark, rows * 2), output_path
    )
    assert rows_of(spark.read.parquet(output_path)) == [
        ("a", "b", to_epoch(20), to_epoch(320), DAY)
    ]
    assert rows_of(devices, "caid", "n_contacts", "first_contact_time") == [
        ("a", 1, to_epoch(20)),
        ("b", 1, to_epoch(320)),
        *((caid, 0, None) for caid in ("far", "slow", "tomorrow")),
    ]


def test_contacts_near_pole_and_antimeridian_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    locations = [
        (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)) for _ in range(30)
    ]
    for sign in (1, -1) * 15:
        locations.append((rng.uniform(-0.002, 0.002), sign * rng.uniform(179.998, 180)))
    rows = [
        ping(
            f"d{device}", None, start + rng.randrange(500), latitude=lat, longitude=lon
        )
        for device in range(120)
        for (lat, lon), start in [(rng.choice(locations), rng.randrange(6000))] * 4
    ]
    tables = write_tables(tmp_path, pings=rows)
    expected = run_sql(tables, sql.PROXIMITY_CONTACT_NETWORK)
    assert len(set(expected["n_contacts"].to_pylist())) > 3
    assert_same_rows(queries.proximity_contact_network(spark, tables), expected)


def test_join_nearby_matches_each_pair_once_across_grid_cells(spark):
    rng = random.Random(2)
    rows = [
        (n, 35 + rng.uniform(0, 0.03), 45 + rng.uniform(0, 0.03)) for n in range(1500)
    ]
    points = create_small_df(spark, rows, "n int, latitude double, longitude double")
    other_points = points.filter("n % 3 > 0")
    distance_km = great_circle_km(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    all_pairs = points.crossJoin(
        other_points.toDF(*(f"other_{name}" for name in other_points.columns))
    )
    assert rows_of(join_nearby(points, other_points, 0.1)) == rows_of(
        all_pairs.filter(distance_km <= 0.1)
    )


def test_contact_detection_shuffles_few_bytes_per_ping(spark, settings, tmp_path):
    rows = generate_local_movement_pings()
    tables = write_tables(tmp_path, pings=rows)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        devices = queries.proximity_contact_network(spark, tables)
    assert metrics.shuffled < 200 * len(rows)
    assert_same_rows(devices, run_sql(tables, sql.PROXIMITY_CONTACT_NETWORK))


def test_single_scan_resolves_ids_for_devices_with_and_without_contacts(
    spark, tmp_path
):
    rows = generate_local_movement_pings(50)
    tables = write_tables(tmp_path, pings=rows)
    with measured(spark) as metrics:
        queries.proximity_contact_network(spark, tables).collect()
    assert metrics.rows_read < 2.5 * len(rows)


def test_edge_case_contact_counts_match_with_and_without_writing_network(
    spark, tmp_path
):
    invalid_positions = [
        ping("a", A, 0, NEXT_DAY),
        ping("lost", A, 0, latitude=0.0, longitude=0.0),
    ]
    pings = make_pings_df(
        spark, [seen("", 0), seen("a", 5), seen(None, 5), *invalid_positions] * 2
    )
    expected = [(DAY, "", 1, to_epoch(0)), (DAY, "a", 1, to_epoch(5))]
    assert (
        rows_of(contacts.write_contact_network(pings, str(tmp_path / "all")))
        == expected
    )
    assert (
        rows_of(contacts.contacts_per_device(pings, contacts.contact_network(pings)))
        == expected
    )
    assert contacts.write_contact_network(
        make_pings_df(spark, invalid_positions), f"{tmp_path}/none"
    ).isEmpty()


@pytest.fixture
def zones_in_a_row(spark):
    """Return zones A, E, B and C at 0, 1, 10 and 30 km along a meridian."""
    zone_offsets = zip((A, E, B, C), (0, 1, 10, 30))
    rows = [(zone, 1, None, km / KM_PER_DEGREE, 5.0) for zone, km in zone_offsets]
    return make_df(spark, "census_zones", rows)


def test_catchment_counts_distinct_visitors_by_home_zone(spark, zones_in_a_row):
    homes = {"a": E, "b": E, "c": B, "d": C, "resident": A}
    rows = [ping(caid, home, "03:00") for caid, home in homes.items()]
    rows += [ping(caid, A, "12:00") for caid in [*homes, "a", "never at night"]]
    [catchment] = rows_of(
        centres.zone_catchments(make_pings_df(spark, rows), zones_in_a_row)
    )
    assert catchment == (A, 4, 3, pytest.approx(1), pytest.approx(30))


def test_hotspot_includes_neighbouring_zone_without_visits(spark, zones_in_a_row):
    rows = [ping(caid, A, "07:00") for caid in "aabc"] + [ping("a", C, "08:00")]
    hotspots = centres.activity_hotspots(make_pings_df(spark, rows), zones_in_a_row)
    # With N = 4 zones, T = 4 visits and a sum of squared visit counts Q = 10, N * Q - T^2 = 24.
    paired_z_score = 4 / math.sqrt(24 * 2 * 2 / 3)
    isolated_z_score = -4 / math.sqrt(24)
    assert rows_of(hotspots.filter("band_no = 2").drop("band_no")) == [
        (A, 3, 2, 3, pytest.approx(paired_z_score)),
        (E, 0, 2, 3, pytest.approx(paired_z_score)),
        (B, 0, 1, 0, pytest.approx(isolated_z_score)),
        (C, 1, 1, 1, 0),
    ]
    assert (
        rows_of(hotspots.filter("band_no != 2"), "n_visits", "z_score")
        == [(0, None)] * 20
    )
