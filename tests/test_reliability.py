"""Test standard errors, arrival delays, late pings and screening against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from odflow.analytics import reliability
from odflow.sources.tables import with_date
from tests.building import DAY, A, B, C, with_delivered_at, make_df, ping, make_pings_df
from tests.comparing import rows_of


def make_trip_pings(caid: str | None, n_trips: int) -> list[dict]:
    """Build pings for `n_trips` morning A-to-B moves. Return legs are below the dwell threshold."""
    starts = (25_000 + 1000 * trip for trip in range(n_trips))
    return [
        ping(caid, zone, start + gap)
        for start in starts
        for zone, gap in ((A, 0), (B, 900))
    ]


def compute_edge_errors(spark, rows: list[dict]) -> tuple:
    edges_df = reliability.edge_weight_errors(make_pings_df(spark, rows))
    [edge] = rows_of(edges_df, "w", "standard_error", "n_movers", "top_share")
    return edge


def test_standard_error_is_zero_when_all_devices_make_same_move(spark):
    assert compute_edge_errors(
        spark, [row for caid in "abcd" for row in make_trip_pings(caid, 1)]
    ) == (1e6, 0, 4, 0.25)


def test_standard_error_is_computed_over_all_identified_devices(spark):
    rows = [
        *make_trip_pings("a", 3),
        *make_trip_pings("b", 1),
        ping("c", A, 5),
        ping("d", A, 5),
        *make_trip_pings(None, 4),
    ]
    # The four devices make 3, 1, 0 and 0 moves, so the sum of squared deviations is 6.
    assert compute_edge_errors(spark, rows) == pytest.approx(
        (2e6, 1e6 * math.sqrt(6) / 4, 2, 0.5)
    )


def test_arrival_delays_deduplicate_resent_and_corrected_pings(spark):
    day = dt.date(2021, 1, 27)
    on_time_rows = [ping(caid, A, "07:00", day) for caid in [*"abcdefg", None]]
    corrected_row = ping("a", B, "07:00", day)
    new_rows = [ping(caid, B, "07:00", day) for caid in ("z", None)]
    late_rows = [
        with_delivered_at(row, 1) for row in [*on_time_rows, corrected_row, *new_rows]
    ] + [with_delivered_at(new_rows[0], 3)]
    stored_df = make_pings_df(spark, on_time_rows * 2)
    delays_df = reliability.arrival_delays(
        stored_df, make_df(spark, "late_pings", late_rows)
    )
    assert rows_of(delays_df) == [(day, 0, 8, 0.8), (day, 5, 2, 1.0)]


def test_late_ping_splits_one_edge_into_two(spark):
    stored_rows = [
        ping("d", A, "07:00"),
        ping("d", C, "09:00"),
        *make_trip_pings("e", 1),
    ]
    late_rows = [
        with_delivered_at(row, 1)
        for row in (ping("d", B, "08:00"), ping("new", A, "08:00"))
    ]
    impact_df = reliability.late_ping_impact(
        make_pings_df(spark, stored_rows),
        with_date(make_df(spark, "late_pings", late_rows)),
    )
    # B to C is added, A to C is removed, and A to B goes from one move to two.
    assert rows_of(impact_df) == [(DAY, 2, 3, 2, 3, 1, 1, 1)]


def test_screening_excludes_outlier_and_null_ids_from_moves_and_device_total(spark):
    outlier_rows = [ping("shared", (B, C)[i % 2], 400 * i) for i in range(200)]
    rows = [
        *make_trip_pings("a", 1),
        *make_trip_pings("b", 1),
        *make_trip_pings(None, 2),
        ping("c", A, 5),
        ping("d", A, 5),
    ]
    network_df = reliability.screened_municipal_network(
        make_pings_df(spark, rows + outlier_rows)
    )
    assert rows_of(network_df) == [(DAY, 2, "09002", "09003", 5e5)]
