"""Tests for pseudonymisation, re-identification risk and secret handling. All secrets are fake."""

from __future__ import annotations

import hashlib

import pytest

from odflow.analytics import queries
from odflow.analytics.privacy import pseudonymise, reidentification_risk
from odflow.analytics.releases import private_od_release
from odflow.plans.networks import municipal_band_od_network
from odflow.sources.tables import read_pings
from tests.building import DAY, NEXT_DAY, A, B, E, ping, make_pings_df
from tests.comparing import assert_same_rows, rows_of

SECRET = "made-up secret"


def test_pseudonyms_depend_only_on_device_day_and_secret(spark):
    device_days = [
        ("a", DAY),
        ("a", DAY),
        ("a", NEXT_DAY),
        ("A", DAY),
        ("", DAY),
        (None, DAY),
    ]
    rows = [
        ping(caid, A, second, day) for second, (caid, day) in enumerate(device_days)
    ]

    def collect_pseudonyms(ping_rows: list[dict], secret: str) -> list[str | None]:
        return [
            row.caid
            for row in pseudonymise(make_pings_df(spark, ping_rows), secret).collect()
        ]

    pseudonyms = collect_pseudonyms(rows, SECRET)
    assert [pseudonyms.index(pseudonym) for pseudonym in pseudonyms] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]
    assert pseudonyms[-1] is None
    assert collect_pseudonyms(rows[2:3], SECRET) == pseudonyms[2:3]
    assert set(collect_pseudonyms(rows, "another made-up secret")) & set(
        pseudonyms
    ) == {None}


def test_pseudonymisation_drops_coordinates_and_preserves_networks(spark, awkward):
    pings = read_pings(spark, awkward)
    assert not {"latitude", "longitude", "source_info"} & set(
        pseudonymise(pings, SECRET).columns
    )
    pseudonymised = queries.pseudonymised_archive(spark, awkward).withColumnRenamed(
        "pseudonym", "caid"
    )
    assert_same_rows(
        pseudonymised.drop("caid"), pings.select(pseudonymised.drop("caid").columns)
    )
    assert_same_rows(
        municipal_band_od_network(pseudonymised), municipal_band_od_network(pings)
    )


@pytest.mark.parametrize("job", [pseudonymise, private_od_release])
def test_query_plans_do_not_leak_secret(spark, golden, capsys, job):
    result = job(golden, secret=SECRET)
    result.collect()
    for mode in ("extended", "formatted", "codegen"):
        result.explain(mode)
    explain_output = capsys.readouterr().out
    assert "sha2" in explain_output
    assert SECRET not in explain_output
    assert hashlib.sha256(SECRET.encode()).hexdigest()[:16] not in explain_output


def test_second_location_increases_reidentification_risk(spark):
    home_pings = [ping(caid, A, 5, day) for caid in "abcde" for day in (DAY, NEXT_DAY)]
    # A location seen once on each of two dates outranks one with many pings on a single date.
    away_pings = [ping("a", B, 9)] * 9 + [
        ping("b", E, 9),
        ping(None, B, 9),
        ping("c", None, 9),
    ]
    risk = reidentification_risk(
        make_pings_df(spark, home_pings + away_pings), most_places=2
    )
    assert rows_of(risk) == [
        ("municipality", 1, 5, 0, 0, 5),
        ("municipality", 2, 5, 1, 5, 4),
        ("zone", 1, 5, 0, 0, 5),
        ("zone", 2, 5, 2, 5, 3),
    ]
