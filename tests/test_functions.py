"""Tests for the key, fingerprint, time, file naming, distance and random draw helpers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from odflow.functions import clock, naming
from odflow.functions.draws import conceal_secret, keyed_uniform_draw, uniform_draw
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    row_fingerprint,
    with_device,
)
from odflow.functions.geo import great_circle_km
from odflow.functions.keys import municipality_key, municipality_key_unpadded
from odflow.operators.endpoints import trajectory_endpoints
from odflow.operators.pings import assign_band
from odflow.sources.tables import create_small_df
from tests.building import DAY, to_epoch
from tests.comparing import rows_of


def values(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("state", "code", "keys"),
    [
        ("2", "4", ("02004", "2004")),
        ("32", "999", ("32999", "32999")),
        ("02", "004", ("02004", "02004")),
        (None, "4", (None, None)),
        ("100", None, (None, None)),
    ],
)
def test_municipality_keys_require_state_and_municipality_codes(
    spark, state, code, keys
):
    pings = create_small_df(spark, [(state, code)], "cve_ent string, cve_mun string")
    assert rows_of(pings.select(municipality_key(), municipality_key_unpadded())) == [
        keys
    ]


@pytest.mark.parametrize(
    "codes", [("2", "x"), ("2", "1004"), ("-1", "4"), ("100", "4")]
)
def test_municipality_key_rejects_invalid_codes(spark, codes):
    pings = create_small_df(spark, [codes], "cve_ent string, cve_mun string")
    with pytest.raises(PySparkException, match="make no municipality key"):
        pings.select(municipality_key()).collect()


def test_device_fingerprints_have_no_collisions_across_one_million_ids(spark):
    devices = with_device(
        spark.range(1_000_000).selectExpr("lpad(hex(id), 64, '0') as caid")
    )
    assert tuple(
        devices.agg(*map(F.count_distinct, DEVICE_FINGERPRINT_COLUMNS)).first()
    ) == (1_000_000, 1_000_000)


def test_row_fingerprints_distinguish_null_positions(spark):
    rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("", "a", None),
        (None, None, []),
        (None, None, [None]),
        (None, None, [None, 1]),
        (None, None, [1, None]),
    ]
    df = create_small_df(
        spark, rows * 2, "`odd.name` string, other string, numbers array<int>"
    )
    assert df.select(*row_fingerprint(df.schema)).distinct().count() == len(rows)


@pytest.mark.parametrize(
    "text", ["10:00-06:00", "06:00", "6-10", "18:00-24:00", "06:60-09:00", ""]
)
def test_invalid_windows_are_rejected(text):
    with pytest.raises(ValueError):
        clock.parse_window(text)


def test_zero_length_window_is_allowed():
    window = clock.parse_window("10:00-10:00")
    assert window.first_second == window.last_second == 36000


def test_overlapping_bands_are_rejected(spark):
    bands = [clock.parse_window("06:00-10:00"), clock.parse_window("10:00-12:00")]
    with pytest.raises(ValueError, match="overlap"):
        clock.band_number(F.lit(0), bands)


def test_date_range_is_inclusive_and_rejects_reversed_bounds():
    assert clock.date_range("2020-02-28", "2020-03-01")[1:] == [
        dt.date(2020, 2, 29),
        dt.date(2020, 3, 1),
    ]
    assert clock.date_range(DAY) == [DAY]
    with pytest.raises(ValueError):
        clock.date_range("2020-03-02", "2020-03-01")


def test_assign_band_drops_fractional_timestamps_between_bands(spark):
    rows = [(DAY, to_epoch("06:00") + fraction) for fraction in (0.0, 0.5, 1.0)]
    pings = create_small_df(spark, rows, "date date, utc_timestamp double")
    assert rows_of(assign_band(pings), "band_no") == [(1,), (2,)]


def test_band_bounds_respect_time_zone(spark):
    bounds = clock.band_bounds(F.lit(DAY), clock.BANDS[1], "America/Mexico_City")
    assert values(spark, *bounds) == (to_epoch("12:00:01"), to_epoch("16:00"))


def test_calendar_date_handles_negative_and_rejects_out_of_range_timestamps(spark):
    dates = (
        clock.calendar_date(F.lit(timestamp)) for timestamp in (-1, -5_000_000_000)
    )
    assert values(spark, *dates) == (dt.date(1969, 12, 31), dt.date(1811, 7, 23))
    with pytest.raises(PySparkException, match="no calendar date"):
        values(spark, clock.calendar_date(F.lit(2**62)))


def test_trajectory_endpoints_rejects_timestamps_that_would_overflow(spark):
    tracks = create_small_df(
        spark, [(9, 1), (2**45 + 5, 2)], "utc_timestamp bigint, zone int"
    )
    with pytest.raises(PySparkException, match="not in epoch seconds"):
        trajectory_endpoints(tracks, []).collect()


@pytest.mark.parametrize(
    ("kind", "part", "tag", "name", "tag_read"),
    [
        (
            naming.MATRIX_FILES,
            "mañana",
            "x",
            "red_municipal_mañana_2021_01_15.csv",
            None,
        ),
        (
            naming.WINDOW_FILES,
            "06:00-10:00",
            " a-b:c ",
            "a_b_c_od_cvegeo_2021_01_15_06_00_10_00.csv",
            "a_b_c",
        ),
        (
            naming.ZONE_FILES,
            "Mañana",
            "a-b",
            "a-b_od_cvegeo_2021_01_15_Mañana.csv",
            "a-b",
        ),
        (naming.ZONE_FILES, "Noche", " \t", "od_cvegeo_2021_01_15_Noche.csv", None),
        (
            naming.MUNICIPAL_FILES,
            "Tarde",
            None,
            "od_municipio_all_2021_01_15_Tarde.csv",
            None,
        ),
    ],
)
def test_output_file_names_round_trip(spark, kind, part, tag, name, tag_read):
    name_col = naming.output_name(
        kind, F.lit(DAY), F.lit(part), F.lit(tag).cast("string")
    )
    assert values(spark, name_col) == (name,)
    fields = naming.parse_output_name(kind, F.lit(name))
    parsed = dict(zip(fields, values(spark, *fields.values())))
    assert parsed["date"] == DAY
    assert parsed.get("band", parsed.get("window")) == part
    assert parsed.get("tag") == tag_read


def test_great_circle_distances(spark):
    rows = [
        (0.0, 0.0, 0.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 10.0, -30.0, -170.0),
    ]
    pairs = create_small_df(spark, rows, "a double, b double, c double, d double")
    distances = [
        km for km, in rows_of(pairs.select(great_circle_km("a", "b", "c", "d")))
    ]
    assert distances == pytest.approx([0, 6371 * math.pi / 180, 6371 * math.pi])


def test_draws_are_uniformly_distributed(spark):
    secret = conceal_secret(spark, "made-up secret")
    for draw in (uniform_draw(F.col("id")), keyed_uniform_draw(secret, F.col("id"))):
        bucket_counts = dict(
            rows_of(spark.range(20_000).groupBy(F.floor(draw * 10)).count())
        )
        assert list(bucket_counts) == list(range(10))
        assert all(1800 < n < 2200 for n in bucket_counts.values())
