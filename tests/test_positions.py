"""Tests for position spike removal and geotagging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from odflow.analytics.geotag import assign_zones
from odflow.analytics.positions import (
    FIX_COLUMNS,
    position_spikes,
    remove_position_spikes,
)
from odflow.operators.membership import anti_join_keys
from odflow.sources.tables import read_table, create_small_df
from tests.building import A, make_df, ping, write_tables
from tests.comparing import assert_same_rows, rows_of
from tests.measuring import measured, generate_local_movement_pings


def test_spike_removal_drops_only_spikes(spark, tmp_path):
    def make_trajectory(caid: str | None, *latitudes: float | None) -> list[dict]:
        return [
            ping(caid, A, 60 * minute, latitude=latitude, longitude=5.0)
            for minute, latitude in enumerate(latitudes)
        ]

    spike_trajectory = make_trajectory("spiky", 10.0, 11.0, None, 10.0)
    non_spike_rows = [
        *make_trajectory("jumps and stays", 10.0, 11.0, 11.0),
        *make_trajectory("jitters", 10.0, 10.005, 10.0),
        *make_trajectory("out of range", 10.0, 95.0, 10.0),
        *make_trajectory(None, 10.0, 11.0, 10.0),
    ]
    spike = spike_trajectory.pop(1)
    output_path = str(tmp_path / "cleaned")
    expected_rows = (spike_trajectory + non_spike_rows) * 2
    spikes = remove_position_spikes(
        make_df(spark, "pings", [spike, spike, *expected_rows]), output_path
    )
    one_degree_km = pytest.approx(111.19, abs=0.01)
    assert rows_of(spikes) == [
        ("spiky", spike["utc_timestamp"], 11.0, 5.0, one_degree_km, one_degree_km)
    ]
    assert_same_rows(
        spark.read.parquet(output_path), make_df(spark, "pings", expected_rows)
    )


def test_spike_removal_avoids_full_shuffle_above_broadcast_limit(
    spark, settings, tmp_path
):
    rows = generate_local_movement_pings()
    for row in rows[::40]:
        row["latitude"] = -60.0
    pings = read_table(spark, write_tables(tmp_path, pings=rows), "pings")
    output_path = str(tmp_path / "cleaned")
    conf = {
        "spark.odflow.broadcastRows": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(conf):
        with measured(spark) as detection_metrics:
            assert len(position_spikes(pings).collect()) > 100
        with measured(spark) as removal_metrics:
            spikes = remove_position_spikes(pings, output_path)
    assert removal_metrics.shuffled < 1.3 * detection_metrics.shuffled
    expected = pings.join(spikes, list(FIX_COLUMNS), "left_anti").select(pings.columns)
    assert_same_rows(spark.read.parquet(output_path), expected)


@pytest.mark.parametrize("broadcast_rows", [20, 10_000])
def test_single_scan_writes_cleaned_table_and_returns_spikes(
    spark, settings, tmp_path, broadcast_rows
):
    rows = generate_local_movement_pings(50)
    for row in rows[::40]:
        row["latitude"] = -60.0
    pings = read_table(spark, write_tables(tmp_path, pings=rows), "pings")
    with settings({"spark.odflow.broadcastRows": str(broadcast_rows)}), measured(
        spark
    ) as metrics:
        spikes = remove_position_spikes(pings, str(tmp_path / "cleaned")).toArrow()
    # Heavy-device detection and spike detection account for the other two scans.
    assert metrics.rows_read < 3.5 * len(rows)
    assert_same_rows(spikes, position_spikes(pings))


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_spike_candidate_check_preserves_edge_case_pings_and_extra_columns(
    spark, settings, tmp_path, broadcast_rows
):
    def make_ping(caid: str | None, minute: int, latitude: float | None) -> dict:
        return ping(caid, None, 60 * minute, latitude=latitude, longitude=5.0)

    # At a broadcast limit of 0, the spikes saturate the filter, so nearly every ping is a candidate.
    zigzag = [make_ping("", minute, 10.0 * (minute % 2)) for minute in range(600)]
    expected_rows = [
        zigzag[0],
        zigzag[-1],
        make_ping(None, 1, 10.0),
        make_ping("", 1, None),
        make_ping("d", 1, 10.0),
    ] * 2
    pings, expected = (
        make_df(spark, "pings", rows).withColumn("device", F.lit("handset"))
        for rows in (
            [*expected_rows, *zigzag[1:-1], zigzag[1], make_ping("", 2, -0.0)],
            expected_rows,
        )
    )
    with settings({"spark.odflow.broadcastRows": str(broadcast_rows)}):
        spikes = remove_position_spikes(pings, str(tmp_path / "cleaned"))
    assert rows_of(spikes, *FIX_COLUMNS) == [
        tuple(row[name] for name in FIX_COLUMNS) for row in zigzag[1:-1]
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cleaned")).select(pings.columns), expected
    )


def test_spike_removal_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    output_path = str(tmp_path / "cleaned")
    assert remove_position_spikes(make_df(spark, "pings", []), output_path).isEmpty()
    with pytest.raises(FileExistsError):
        remove_position_spikes(make_df(spark, "pings", [ping("d", A, 0)]), output_path)
    assert not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("broadcast_rows", [0, 3, 100, 10_000])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    spark, settings, broadcast_rows
):
    unmatched_rows = [
        (None, 1.0),
        (1, None),
        *((n, 1.0) for n in range(1, 2000, 2)),
    ] * 2
    matched_rows = [(n, 1.0) for n in range(0, 2000, 2)] * 2
    df = create_small_df(
        spark, [*unmatched_rows, *matched_rows, (1, -0.0)], "n int, x double"
    )
    keys = create_small_df(
        spark, [*matched_rows, (None, 1.0), (1, 0.0)], "n int, x double"
    )
    with settings({"spark.odflow.broadcastRows": str(broadcast_rows)}):
        assert_same_rows(
            anti_join_keys(df, keys),
            create_small_df(spark, unmatched_rows, "n int, x double"),
        )


@pytest.mark.parametrize("broadcast_edges", [10_000, 0])
def test_assign_zones_handles_concave_overlapping_and_mixed_size_polygons(
    spark, broadcast_edges
):
    rings = {
        "b horseshoe": [(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)],
        "a diamond": [(2.5, 0.4), (2.4, 0.5), (2.5, 0.6), (2.6, 0.5)],
        "c vast": [(-60, -40), (-10, -40), (-10, 40)],
        "d no area": [(7, 7), (7, 7), (7, 7)],
    }
    zone_rows = [
        {
            "cvegeo": name,
            "boundary": [{"lon": x, "lat": y} for x, y in [*ring, ring[0]]],
        }
        for name, ring in rings.items()
    ]
    expected = [
        (-59.0, 39.0, None),
        (-11.0, 30.0, "c vast"),
        (0.5, 1.0, "b horseshoe"),
        (1.5, 2.0, None),
        (2.3, 0.5, "b horseshoe"),
        (2.5, 0.5, "a diamond"),
        (170.0, 80.0, None),
    ]
    points = create_small_df(
        spark, [row[:2] for row in expected], "longitude double, latitude double"
    )
    zones = make_df(spark, "census_zones", zone_rows)
    assert rows_of(assign_zones(points, zones, broadcast_edges)) == expected
