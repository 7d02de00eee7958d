"""Tests that estimates, samples and differentially private releases meet their stated bounds."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.analytics import devices, estimates, queries, releases, sql
from odflow.functions.draws import conceal_secret
from odflow.sources.tables import read_pings
from tests.building import DAY, A, B, to_epoch, ping, make_pings_df
from tests.comparing import assert_same_rows, rows_of, run_sql_to_pandas

# Test-only value; a real release generates its own secret.
SECRET = "not a real secret"


@pytest.fixture(params=["large_tables", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def generate_pings(
    spark, n_rows: int, device_expr: str, municipality_expr: str, day: str = "0"
):
    """Generate `n_rows` noon pings; device, municipality and day are SQL expressions over `id`."""
    return spark.range(n_rows).selectExpr(
        f"string({device_expr}) as caid",
        f"int(1 + ({municipality_expr}) div 1000) as cve_ent",
        f"int(({municipality_expr}) % 1000) as cve_mun",
        f"date_add(date'{DAY}', int({day})) as date",
        f"{to_epoch('12:00')} + 86400L * ({day}) as utc_timestamp",
    )


def test_approx_rolling_devices_are_within_tolerance(spark, folder):
    exact = run_sql_to_pandas(folder, sql.EXACT_ROLLING_DEVICES)
    merged = (
        queries.approx_rolling_devices(spark, folder)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(merged) == len(exact)
    np.testing.assert_allclose(
        merged.approx_devices, merged.n_devices, rtol=0.03, atol=1
    )


def test_approx_rolling_devices_are_within_tolerance_above_sketch_capacity(spark):
    pings = generate_pings(
        spark, 400_000, "id div 2 + id % 2 * 20000", "1", "id div 40000"
    )
    estimated = [
        n
        for _, n in rows_of(estimates.rolling_devices(pings), "date", "approx_devices")
    ]
    exact = [20_000 * (min(day, 6) + 2) for day in range(10)]
    np.testing.assert_allclose(estimated, exact, rtol=0.03)


def test_approx_gap_quantiles_are_observed_values_within_rank_error(spark, folder):
    gaps = dict(iter(run_sql_to_pandas(folder, sql.EXACT_GAPS).groupby("date").gap))
    rows = rows_of(queries.approx_gap_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (date, len(values)) for date, values in gaps.items()
    ]
    for date, _, *quantiles in rows:
        for prob, gap in zip((0.5, 0.9, 0.99), quantiles):
            assert gap in gaps[date].values
            assert (
                (gaps[date] < gap).mean() - 0.002
                <= prob
                <= (gaps[date] <= gap).mean() + 0.002
            )


def test_visitor_overlap_is_exact_for_small_municipalities(spark, folder):
    exact = run_sql_to_pandas(folder, sql.EXACT_VISITOR_OVERLAP).query(
        "overlap >= 0.125"
    )
    merged = (
        queries.approx_visitor_overlap(spark, folder)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(merged) == len(exact) > 0
    np.testing.assert_allclose(merged.approx_overlap, merged.overlap)


def test_visitor_overlap_is_within_tolerance_above_sketch_capacity(spark):
    id_ranges = {
        1: (0, 90_000),
        2: (30_000, 120_000),
        3: (0, 20_000),
        4: (118_000, 200_000),
    }
    ping_dfs = (
        generate_pings(spark, b - a, f"id + {a}", str(n))
        for n, (a, b) in id_ranges.items()
    )
    overlaps = rows_of(estimates.visitor_overlap(reduce(DataFrame.union, ping_dfs)))
    assert overlaps == [
        ("01001", "01002", pytest.approx(1 / 2, abs=0.03)),
        ("01001", "01003", pytest.approx(2 / 9, abs=0.03)),
    ]


def test_sample_keeps_all_pings_for_ten_percent_of_devices(
    spark, large_tables, tmp_path
):
    pings = read_pings(spark, large_tables)
    sample_path = str(tmp_path / "sample")
    sampled_devices = devices.write_device_sample(pings, sample_path)
    n_devices = pings.select("caid").dropna().distinct().count()
    assert abs(sampled_devices.count() - n_devices / 10) <= math.sqrt(n_devices)
    sampled_pings = pings.join(sampled_devices, "caid", "left_semi")
    assert_same_rows(
        spark.read.parquet(sample_path).select(sampled_pings.columns), sampled_pings
    )
    activity = sampled_pings.groupBy("caid").agg(F.count("*"), F.count_distinct("date"))
    assert rows_of(sampled_devices) == rows_of(activity)
    assert_same_rows(queries.device_panel_sample(spark, large_tables), sampled_devices)


def test_device_sample_is_stable_under_filtering_and_repartitioning(spark, tables):
    pings = read_pings(spark, tables)
    one_day = pings.where("day = 7").repartition(3)
    sampled_ids = [
        row.caid
        for row in devices.sample_devices(pings).select("caid").distinct().collect()
    ]
    assert_same_rows(
        devices.sample_devices(one_day), one_day.where(F.col("caid").isin(sampled_ids))
    )


def test_device_contributions_are_bounded_to_one_cell_per_day_and_max_days(spark):
    days = [DAY + dt.timedelta(n) for n in range(9)]
    rows = [
        ping("d", (A, B)[hour % 2], hour * 3600, day)
        for day in days
        for hour in range(10)
    ]
    contributions = releases.bounded_contributions(
        make_pings_df(spark, rows), 4, conceal_secret(spark, SECRET)
    )
    cells = rows_of(contributions, "date", "source", "target")
    assert len({cell[0] for cell in cells}) == len(cells) == 4
    assert {cell[1:] for cell in cells} == {("09002", "09003")}


def release_corridors(pings: DataFrame, budget: releases.PrivacyBudget) -> DataFrame:
    release = releases.private_od_release(pings, budget, SECRET)
    return release.where(F.col("source") != releases.POOLED_LABEL)


def test_release_noise_follows_discrete_laplace_distribution(spark):
    # Half of the privacy budget is allocated to the counts.
    budget = releases.PrivacyBudget(epsilon=2.0)
    pings = generate_pings(spark, 200_000, "id", "id % 5000")
    noise = release_corridors(pings, budget).toPandas().noisy_devices - 40
    assert len(noise) == 5000
    assert noise.std() == pytest.approx(budget.noise_sd, rel=0.05)
    frequencies = noise.value_counts(normalize=True)
    for k in range(-2, 3):
        assert frequencies[k] == pytest.approx(
            math.tanh(0.5) * math.exp(-abs(k)), abs=0.02
        )


def test_single_device_corridor_release_rate_is_bounded_by_delta(spark):
    pings = generate_pings(spark, 20_000, "id", "id")
    assert (
        0
        < release_corridors(pings, releases.PrivacyBudget(delta=0.05)).count()
        <= 0.05 * 20_000
    )
    assert release_corridors(pings, releases.PrivacyBudget(delta=1e-9)).isEmpty()


def test_releases_busy_corridor_on_all_dates_and_suppresses_single_device_corridor(
    spark,
):
    busy_corridor_pings = generate_pings(spark, 500, "id", "1")
    single_device_pings = generate_pings(spark, 60, "'regular'", "2", day="id")
    budget = releases.PrivacyBudget(max_days=60)
    release = releases.private_od_release(
        busy_corridor_pings.union(single_device_pings), budget, SECRET
    )
    assert rows_of(release.groupBy("source").count()) == [("01001", 60), ("other", 60)]
    assert release.toPandas().noisy_devices.agg(
        ["min", "max"]
    ).tolist() == pytest.approx([0, 500], rel=0.05)


def test_noise_is_deterministic_within_release_and_differs_across_releases(
    spark, large_tables
):
    first, second = (queries.private_od_release(spark, large_tables) for _ in range(2))
    assert rows_of(first) == rows_of(first.repartition(3)) != rows_of(second)
