"""Tests that integer-encoding listed zones changes the query plan but not the resulting moves."""

from __future__ import annotations

import pytest

from odflow.functions.clock import HOUR
from odflow.operators.endpoints import MAX_ENCODED_ZONES
from odflow.operators.pings import filter_zones, zone_tracks
from odflow.operators.transitions import (
    listed_moves_and_last_pings,
    moves_and_last_pings,
)
from odflow.plans.networks import zone_band_od_network
from odflow.sources.tables import read_pings, read_table
from tests.building import ping, make_pings_df
from tests.comparing import assert_same_rows, rows_of
from tests.test_plans import get_final_plan


@pytest.mark.parametrize(
    ("dwell", "every"), [(300, None), (0, None), (-1, None), (420, HOUR)]
)
def test_encoded_zones_produce_same_transitions_as_string_keys(
    spark, awkward, dwell, every
):
    pings = read_pings(spark, awkward)
    zone_list = read_table(spark, awkward, "zone_list")
    tracks = zone_tracks(filter_zones(pings, zone_list))
    expected = moves_and_last_pings(tracks, dwell=dwell, every=every)
    actual = listed_moves_and_last_pings(pings, zone_list, dwell=dwell, every=every)
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize("n_zones", [MAX_ENCODED_ZONES, MAX_ENCODED_ZONES + 1])
def test_last_zone_is_kept_at_and_above_encoding_limit(spark, n_zones):
    zone_list = spark.range(n_zones).selectExpr(
        "format_string('09002%08d', id) as cvegeo"
    )
    first, last = (f"09002{index:08d}" for index in (0, n_zones - 1))
    pings = make_pings_df(spark, [ping("d", first, "07:00"), ping("d", last, "08:00")])
    assert rows_of(zone_band_od_network(pings, zone_list), "source", "target") == [
        (first, last)
    ]


def test_zone_network_plan_has_filter_pushdown_one_scan_and_one_sort(
    spark, settings, tables
):
    pings = read_pings(spark, tables)
    zone_list = read_table(spark, tables, "zone_list")
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(zone_band_od_network(pings, zone_list))
    [scan] = [line for line in plan.splitlines() if "/pings.parquet" in line]
    assert "GreaterThanOrEqual(cvegeo" in scan.partition("PushedFilters")[2]
    assert "SortAggregate" not in plan
    assert plan.count(" Sort [") == 1
