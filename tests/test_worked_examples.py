"""Test the analyses on small synthetic ping datasets against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pytest import approx

from odflow.analytics import audits, flows, residents, stays, trends
from odflow.graph.backbone import extract_backbone
from odflow.graph.structure import daily_network_structure
from odflow.models.balancing import balance_matrices
from odflow.operators.endpoints import endpoint_flows
from odflow.operators.transitions import municipal_moves, zone_moves
from odflow.plans import accounting
from odflow.plans.networks import daily_municipal_tally, municipal_tally
from odflow.sources.tables import create_small_df
from tests.building import (
    DAY,
    NEXT_DAY,
    A,
    B,
    C,
    E,
    U,
    to_epoch,
    make_df,
    ping,
    make_pings_df,
    make_zones_df,
)
from tests.comparing import rows_of

# Municipality keys for zones A (and E), B and C.
TOWN_A, TOWN_B, TOWN_C = "09002", "09003", "15033"
WEEK = dt.timedelta(days=7)


def make_route_pings(
    caid: str | None, *waypoints: tuple, day: dt.date = DAY
) -> list[dict]:
    return [ping(caid, zone, time_of_day, day) for zone, time_of_day in waypoints]


def make_commute_pings(caid: str, day: dt.date = DAY) -> list[dict]:
    """Build pings for a night in A, a 30-minute morning trip to B, and an evening return."""
    times = ["03:00", "07:00", "07:30", "12:00", "18:00", "19:00"]
    return make_route_pings(caid, *zip([A, A, B, B, B, A], times), day=day)


@pytest.fixture(scope="module")
def friday(spark):
    """Return pings for two commuters, a device going from A to C via B, and one stationary in C."""
    courier_rows = make_route_pings(
        "courier", (A, "02:00"), (A, "08:00"), (B, "08:10"), (C, "09:10")
    )
    stationary_rows = make_route_pings(
        "homebody", (C, "03:00"), (C, "08:00"), (C, "12:00")
    )
    return make_pings_df(
        spark,
        [
            *make_commute_pings("ana"),
            *make_commute_pings("ben"),
            *courier_rows,
            *stationary_rows,
        ],
    )


@pytest.fixture(scope="module")
def towns(spark):
    populations = {TOWN_A: 600, TOWN_B: 200, TOWN_C: 0}
    rows = [
        (key, "name", "state", population, 1.0, 1.0)
        for key, population in populations.items()
    ]
    return make_df(spark, "municipalities", rows)


def test_zone_audit_reports_zero_counts_for_malformed_key(spark, friday):
    census_zones_df = make_df(spark, "census_zones", [(A,), (B,)])
    audit_df = audits.audit_zone_list(
        make_zones_df(spark, [A, A, C, f" {B}", ""]), census_zones_df, friday
    )
    assert rows_of(audit_df) == [
        (f" {B}", 1, False, 0, 0, 0),
        (A, 2, True, 8, 3, 1),
        (C, 1, False, 4, 2, 1),
    ]


def test_full_and_legacy_keys_differ_only_for_single_digit_states(friday, towns):
    crosswalk_df = audits.municipality_key_crosswalk(friday, towns)
    assert rows_of(crosswalk_df, "cve_mun_full", "legacy_key", "n_pings") == [
        (TOWN_A, "9002", 8),
        (TOWN_B, "9003", 7),
        (TOWN_C, TOWN_C, 4),
    ]


def test_rollup_preserves_total_moves_at_every_level(friday):
    rollup_df = flows.weekly_od_rollup(zone_moves(friday))
    assert {
        n_moves for _, n_moves in rows_of(rollup_df.groupBy("level").sum("n_moves"))
    } == {6}
    states_df = rollup_df.filter("level = 'state'").drop("level")
    monday = dt.date(2021, 1, 11)
    assert rows_of(states_df) == [
        (monday, "09", "09", 5, 3),
        (monday, "09", "15", 1, 1),
    ]


def test_cordon_flows_count_crossings_by_direction(spark, friday):
    area_df = make_df(spark, "zone_list", [(B, "east"), (C, "east"), (C, "east")])
    crossings_df = flows.cordon_flows(zone_moves(friday), area_df)
    assert rows_of(crossings_df) == [
        ("east", DAY, 2, 1, 3, 0),
        ("east", DAY, 5, 0, 0, 2),
    ]


def test_municipal_outflows_balance_inflows(friday):
    morning_df = flows.municipal_flow_balance(endpoint_flows(friday)).filter(
        "band_no = 2"
    )
    assert rows_of(morning_df.drop("date", "band_no")) == [
        (TOWN_A, 0, 3, 0, -3, 0.0),
        (TOWN_B, 0, 0, 2, 2, None),
        (TOWN_C, 1, 0, 1, 1, 1.0),
    ]


def test_share_denominator_includes_destinations_outside_top_k(spark):
    destinations = enumerate([C, C, B, B, E])
    rows = [
        row
        for n, zone in destinations
        for row in make_route_pings(f"d{n}", (A, "07:00"), (zone, "08:00"))
    ]
    top_df = flows.top_destinations(zone_moves(make_pings_df(spark, rows)), k=1)
    assert rows_of(top_df) == [(2, A, 1, B, 2, 0.4)]


def test_commuter_corridors_are_fully_tidal(friday):
    corridors_df = flows.tidal_corridors(municipal_moves(friday))
    assert rows_of(corridors_df) == [
        (TOWN_A, TOWN_B, 3, 0, 0, 2, 1),
        (TOWN_B, TOWN_C, 1, 0, 0, 0, 1),
    ]


def test_travel_time_percentiles_are_not_interpolated(friday):
    percentiles_df = flows.travel_time_percentiles(municipal_moves(friday))
    assert rows_of(percentiles_df)[0] == (2, TOWN_A, TOWN_B, 3, 600, 1800, 1800)


def test_moves_to_unknown_zone_use_separate_distance_bucket(spark, friday):
    three_km_in_degrees = math.degrees(3 / 6371)
    zones_df = make_df(
        spark,
        "census_zones",
        [(A, 1, None, 0.0, 5.0), (B, 1, None, three_km_in_degrees, 5.0)],
    )
    lengths_df = flows.move_length_distribution(zone_moves(friday), zones_df)
    assert rows_of(lengths_df) == [(DAY, -1, 1, None), (DAY, 2, 5, approx(15))]


def test_typical_day_mean_treats_missing_edges_as_zero(spark):
    rows = [
        *make_commute_pings("ana"),
        ping("ana", A, 5, DAY + WEEK),
        *make_commute_pings("ana", NEXT_DAY),
    ]
    typical_df = trends.typical_day_network(municipal_tally(make_pings_df(spark, rows)))
    morning_rows = rows_of(
        typical_df.filter("band_no = 2"), "day_type", "n_dates", "mean_w"
    )
    assert morning_rows == [("weekday", 1, 5e5), ("weekend", 1, 1e6)]


def test_mobility_baseline_is_same_weekday_of_first_week(spark):
    rows = [
        *make_commute_pings("ana"),
        *make_commute_pings("ana", DAY + WEEK),
        ping("idle", A, 5, DAY + WEEK),
    ]
    index_df = trends.mobility_change_index(
        make_pings_df(spark, rows + make_commute_pings("ana", NEXT_DAY + WEEK))
    )
    assert rows_of(index_df) == [
        (DAY, 9, 1, 2, 100),
        (DAY + WEEK, 9, 2, 2, 50),
        (NEXT_DAY + WEEK, 9, 1, 2, None),
    ]


def test_flow_anomalies_include_surges_and_zero_traffic_days(spark):
    moves_by_day = {
        DAY + dt.timedelta(offset): n for offset, n in enumerate([4, 4, 0, 5, 9])
    }
    rows = [
        row
        for day, n in moves_by_day.items()
        for device in range(n)
        for row in make_commute_pings(f"d{device}", day)[:3]
    ]
    rows += [ping("idle", A, 5, day) for day in moves_by_day]
    anomalies_df = trends.flow_anomalies(
        daily_municipal_tally(make_pings_df(spark, rows))
    )
    assert rows_of(anomalies_df, "n_moves", "usual", "spread") == [(0, 4, 1), (9, 4, 1)]


def test_day_similarity_reflects_shared_edges(spark):
    last_day = DAY + WEEK
    rows = (
        make_commute_pings("a")
        + make_commute_pings("a", NEXT_DAY)[:3]
        + make_route_pings("a", (C, 9), (U, 999), day=last_day)
    )
    assert rows_of(trends.day_similarity(zone_moves(make_pings_df(spark, rows)))) == [
        (DAY, NEXT_DAY, 1, approx(1 / math.sqrt(2))),
        (DAY, last_day, 0, 0),
        (NEXT_DAY, last_day, 0, 0),
    ]


def test_residents_are_counted_by_nighttime_location(friday, towns):
    coverage_df = residents.panel_coverage(friday, towns)
    assert rows_of(coverage_df) == [
        (TOWN_A, 600, 3, 5),
        (TOWN_B, 200, 0, 0),
        (TOWN_C, 0, 1, None),
    ]
    shares_df = residents.stay_at_home_share(friday)
    assert rows_of(shares_df) == [(DAY, TOWN_A, 3, 0, 0), (DAY, TOWN_C, 1, 1, 1)]


def test_commuting_matrix_includes_only_devices_seen_in_office_hours(friday):
    matrix_df = residents.commuting_matrix(friday)
    assert rows_of(matrix_df) == [(TOWN_A, TOWN_B, 2, 1), (TOWN_C, TOWN_C, 1, 1)]


def test_home_relocation_requires_consecutive_weeks(spark):
    night_locations = [
        ("mover", A, 0),
        ("mover", B, 1),
        ("absent", A, 0),
        ("absent", C, 2),
    ]
    rows = [
        ping(caid, zone, "03:00", DAY + weeks * WEEK)
        for caid, zone, weeks in night_locations
    ]
    relocations_df = residents.home_relocations(make_pings_df(spark, rows))
    assert rows_of(relocations_df) == [(dt.date(2021, 1, 18), TOWN_A, TOWN_B, 1)]


def test_expanded_flows_scale_moves_by_population_per_device(friday, towns):
    expanded_df = residents.population_expanded_flows(friday, towns)
    assert rows_of(expanded_df, "n_moves", "persons") == [(1, 200), (2, 400), (3, 600)]


def test_colocation_counts_each_device_pair_once_per_slot(spark):
    home_zones = enumerate([A, A, E, B], start=1)
    rows = [
        row
        for n, home in home_zones
        for row in make_route_pings(f"d{n}", (home, 3600 * n), (C, "12:30"))
    ]
    colocation_df = residents.colocation_matrix(make_pings_df(spark, rows * 2))
    assert rows_of(colocation_df) == [(TOWN_A, TOWN_A, 3), (TOWN_A, TOWN_B, 3)]


def test_stay_to_stay_trips_skip_pass_through_zones(spark):
    waypoints = [(A, "07:00"), (A, "08:00"), (B, "08:10"), (C, "08:30"), (C, "09:00")]
    pings_df = make_pings_df(spark, make_route_pings("d", *waypoints) * 2)
    assert rows_of(stays.stay_episodes(pings_df)) == [
        ("d", to_epoch("07:00"), to_epoch("08:00"), A, 2),
        ("d", to_epoch("08:30"), to_epoch("09:00"), C, 2),
    ]
    assert rows_of(stays.stay_to_stay_trips(pings_df)) == [(DAY, A, C, 1, 1800)]


def test_frequent_routes_require_at_least_two_devices(friday):
    assert rows_of(stays.frequent_routes(friday)) == [(TOWN_A, TOWN_B, TOWN_A, 2, 2)]


def test_hourly_occupancy_forward_fills_location_until_ping_is_stale(spark):
    occupancy_df = stays.hourly_occupancy(
        make_pings_df(spark, make_route_pings("d", (A, "06:30"), (B, "08:00")))
    )
    expected_locations = zip(range(7, 12), [TOWN_A] + [TOWN_B] * 4)
    assert rows_of(occupancy_df) == [
        (to_epoch(3600 * hour), municipality, 1)
        for hour, municipality in expected_locations
    ]


def test_daily_totals_count_all_listed_and_in_window_devices(spark, golden):
    assert rows_of(accounting.daily_device_totals(golden, make_zones_df(spark)))[0] == (
        DAY,
        10,
        9,
        4,
    )


def test_network_summary_includes_empty_bands(spark, friday):
    summary_df = accounting.network_summary(
        friday, make_zones_df(spark, [A, C])
    ).filter("network = 'zone'")
    expected = [(band, 4, int(band == 2), int(band == 2)) for band in range(1, 7)]
    assert rows_of(summary_df.drop("network", "date")) == expected


def test_presence_counts_pass_through_only_in_intermediate_municipality(friday):
    presence_df = (
        accounting.municipal_presence(friday)
        .filter("band_no = 2")
        .drop("date", "band_no")
    )
    assert rows_of(presence_df) == [(TOWN_A, 3, 0), (TOWN_B, 3, 1), (TOWN_C, 2, 0)]


def test_transition_funnel_accounts_for_every_ping(spark):
    zones = [A, B, B, C, A, None, B]
    seconds = [0, 1000, 2000, 2300, 3000, 4000, 5000]
    funnel_df = accounting.transition_funnel(
        make_pings_df(spark, make_route_pings("d", *zip(zones, seconds)))
    )
    expected_counts = dict.fromkeys(
        ["no_band", "same_place", "short_gap", "move", "last_ping"], 1
    )
    assert dict(rows_of(funnel_df, "outcome", "n_pings")) == {
        **expected_counts,
        "unlocated": 2,
    }


def test_dwell_sweep_thresholds_are_exclusive(friday):
    sweep_df = accounting.dwell_threshold_sweep(friday, (0, 600, 1800))
    assert rows_of(sweep_df.drop("date")) == [
        (0, 6, 3, 3),
        (600, 5, 3, 3),
        (1800, 3, 2, 3),
    ]


def test_network_structure_of_triangle_with_pendant_edge(spark):
    rows = [(DAY, *edge) for edge in ("ab", "ab", "ba", "bc", "ca", "cd")]
    moves_df = create_small_df(spark, rows, "date date, source string, target string")
    # Three of the five connected triplets are closed.
    assert rows_of(daily_network_structure(moves_df)) == [(DAY, 4, 5, 2, 1, 0.6)]


def test_backbone_keeps_dominant_outgoing_edge(spark):
    rows = [("hub", "a", 8), ("hub", "b", 1), ("hub", "c", 1)]
    edges_df = create_small_df(
        spark, rows, "source string, target string, n_moves bigint"
    )
    assert rows_of(extract_backbone(edges_df)) == [("hub", "a", 8, approx(0.2**2))]


def test_balanced_uniform_matrix_is_proportional_to_population_product(spark, towns):
    rows = [
        (1, source, target, 5)
        for source in (TOWN_A, TOWN_B)
        for target in (TOWN_A, TOWN_B, TOWN_C)
    ]
    matrix_df = create_small_df(
        spark, rows, "band_no int, source string, target string, peso bigint"
    )
    balanced_weights = [row[-1] for row in rows_of(balance_matrices(matrix_df, towns))]
    assert balanced_weights == approx([450, 150, 150, 50])
