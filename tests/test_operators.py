"""Test skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.operators.gram import column_products
from odflow.operators.quantiles import exact_percentiles
from odflow.operators.skew import DeviceSkew, join_by_device, measure_skew
from odflow.operators.trajectories import COPIES_PER_BLOCK, zone_runs
from odflow.operators.transitions import (
    is_move,
    moves_and_last_pings,
    pair_with_next_ping,
    time_bucket_endpoints,
)
from odflow.sources.tables import create_small_df
from tests.comparing import assert_same_rows, rows_of

TRACKS_SCHEMA = "caid string, utc_timestamp bigint, zone string"
DEVICE_LOADS = {
    "no heavy device": DeviceSkew(),
    "some heavy devices": DeviceSkew(("a", None)),
    "some heavy, with bursts": DeviceSkew(("a", None), has_bursts=True),
    "all heavy, with bursts": DeviceSkew(("a", "b", "c", None), has_bursts=True),
}
parametrize_device_loads = pytest.mark.parametrize(
    "load", DEVICE_LOADS.values(), ids=DEVICE_LOADS
)


def generate_random_tracks(zones: list) -> list[tuple]:
    """Generate pings with tied timestamps, timestamps on minute boundaries and multi-minute gaps."""
    rng, rows = random.Random(3), []
    for caid in ("a", "b", "c", None):
        time, zone = -500, zones[0]
        for _ in range(400):
            time += rng.choice([0, 0, 1, 7, 20, -time % 60, 59, 60, 150, 700])
            zone = rng.choice(zones) if rng.random() < 0.3 else zone
            rows.append((caid, time, zone))
    rng.shuffle(rows)
    return rows


def group_trajectories(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] or "", row[1], row[2] is None, row[2])
    )
    return [list(pings) for _, pings in groupby(sorted_rows, key=lambda row: row[0])]


def pair_consecutive_pings(rows: list[tuple]) -> list[tuple]:
    return [
        (*current_ping, *next_ping[1:])
        for pings in group_trajectories(rows)
        for current_ping, next_ping in zip_longest(
            pings, pings[1:], fillvalue=(None,) * 3
        )
    ]


def filter_expected_moves(pairs: list[tuple], dwell: int) -> list[tuple]:
    return [p for p in pairs if p[2] and p[4] and p[2] != p[4] and p[3] - p[1] > dwell]


def collect_transitions(df) -> Counter:
    return Counter(rows_of(df.drop(*DEVICE_FINGERPRINT_COLUMNS)))


@parametrize_device_loads
def test_every_ping_is_paired_with_the_next(spark, load):
    rows = generate_random_tracks(["x", "y", "z", None])
    tracks = create_small_df(spark, rows, TRACKS_SCHEMA)
    pairs = pair_consecutive_pings(rows)
    assert collect_transitions(pair_with_next_ping(tracks, [], load=load)) == Counter(
        pairs
    )
    moves = pair_with_next_ping(tracks, [], is_move(10), load)
    assert collect_transitions(moves) == Counter(filter_expected_moves(pairs, 10))


@pytest.mark.parametrize("dwell", [-1, 0, 1, 7, 59, 60, 149, 300, 699])
@pytest.mark.parametrize("zone_type", ["string", "int"])
def test_time_bucketing_preserves_all_moves(spark, dwell, zone_type):
    rows = generate_random_tracks(["02004", "09003", "32999", None])
    tracks = create_small_df(spark, rows, TRACKS_SCHEMA).withColumn(
        "zone", F.col("zone").cast(zone_type)
    )
    pairs = pair_consecutive_pings(rows)
    expected = filter_expected_moves(pairs, dwell) + [
        pair for pair in pairs if pair[3] is None
    ]
    actual = moves_and_last_pings(
        tracks.withColumn("name", F.col("caid")), ["name"], dwell
    )
    assert collect_transitions(actual) == Counter(expected)


@pytest.mark.parametrize("dwell", [0, 20])
def test_moves_support_fractional_timestamps(spark, dwell):
    rows = [
        (caid, time / 4, zone)
        for caid, time, zone in generate_random_tracks(["02004", "09003"])
    ]
    tracks = create_small_df(spark, rows, TRACKS_SCHEMA.replace("bigint", "double"))
    int_zone_tracks = tracks.withColumns(
        {"zone": F.col("zone").cast("int"), "name": F.col("caid")}
    )
    moves = moves_and_last_pings(int_zone_tracks, ["name"], dwell).dropna(
        subset="target"
    )
    assert collect_transitions(moves) == Counter(
        filter_expected_moves(pair_consecutive_pings(rows), dwell)
    )


@parametrize_device_loads
@pytest.mark.parametrize(("max_gap", "longer_than"), [(200, 100), (10, -1)])
def test_zone_runs_merge_across_segments(spark, load, max_gap, longer_than):
    rows = generate_random_tracks(["x", "y"])
    runs = []
    for pings in group_trajectories(rows):
        for previous, (caid, time, zone) in zip([None, *pings], pings):
            if previous is None or previous[2] != zone or time - previous[1] > max_gap:
                runs.append((caid, zone, set()))
            runs[-1][2].add(time)
    expected = [
        (*run_key, min(times), max(times), len(times)) for *run_key, times in runs
    ]
    actual = zone_runs(
        create_small_df(spark, rows, TRACKS_SCHEMA), max_gap, longer_than, load
    ).drop(*DEVICE_FINGERPRINT_COLUMNS)
    assert Counter(rows_of(actual)) == Counter(
        r for r in expected if r[3] - r[2] > longer_than
    )


def crowd(spark, hot_time: str):
    """Generate skewed pings: one third each for a hot device, null IDs and low-volume devices."""
    return spark.range(0, 3 * (COPIES_PER_BLOCK + 5), 1, 8).selectExpr(
        "case id % 3 when 0 then 'hot' when 1 then string(id % 5000) end as caid",
        f"if(id % 3 = 0, {hot_time}, id) as utc_timestamp",
        "'x' as zone",
    )


def test_measure_skew_detects_heavy_devices_and_bursts(spark):
    skew = measure_skew(crowd(spark, "id"))
    assert (set(skew.heavy), skew.has_bursts) == ({"hot", None}, False)
    assert measure_skew(crowd(spark, "7")).has_bursts


def test_measure_skew_skips_scan_when_heavy_devices_are_configured(spark, settings):
    unreadable_pings = crowd(spark, "bigint(raise_error('scanned'))")
    with settings({"spark.odflow.heavyDevices": "hot, warm"}):
        assert measure_skew(unreadable_pings) == DeviceSkew(
            (None, "hot", "warm"), has_bursts=True
        )


def test_hot_key_spread_over_short_window_is_not_a_burst(spark, settings):
    pings = spark.range(2_000_000).selectExpr(
        "if(id % 10 = 0, 'hot', string(id)) as caid",
        "id div 10 % 14400 as utc_timestamp",
    )
    with settings({"spark.odflow.heavyDeviceRows": "700"}):
        assert measure_skew(pings) == DeviceSkew(("hot",), has_bursts=False)


def test_burst_threshold_scales_with_table_size(spark, settings):
    uniform_pings = spark.range(4_000_000).selectExpr(
        "'hot' as caid", "id div 2 as utc_timestamp"
    )
    with settings({"spark.odflow.heavyDeviceRows": "100"}):
        assert measure_skew(uniform_pings) == DeviceSkew(("hot",), has_bursts=False)


@pytest.mark.parametrize(
    "hot_time", ["id", "7"], ids=["one device", "copies of one ping"]
)
def test_hot_key_is_split_across_partitions(spark, settings, hot_time):
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    ):
        pairs = pair_with_next_ping(crowd(spark, hot_time), []).withColumn(
            "task", F.spark_partition_id()
        )
        sizes = [
            n for _, n in rows_of(pairs.filter("caid = 'hot'").groupBy("task").count())
        ]
    assert sum(sizes) == COPIES_PER_BLOCK + 5
    assert max(sizes) <= (sum(sizes) / 5 if hot_time == "id" else COPIES_PER_BLOCK + 4)


@pytest.mark.parametrize(("hot_time", "n_rows"), [("1 + id % 86400", 288), ("7", 1)])
def test_hot_key_aggregates_to_one_row_per_time_bucket(spark, hot_time, n_rows):
    buckets = time_bucket_endpoints(crowd(spark, hot_time), ["caid"], 300).filter(
        "caid = 'hot'"
    )
    assert tuple(buckets.agg(F.count("*"), F.sum("n_pings")).first()) == (
        n_rows,
        COPIES_PER_BLOCK + 5,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    tracks = create_small_df(spark, generate_random_tracks(["x", "y"]), TRACKS_SCHEMA)
    homes = create_small_df(spark, [("a", 1), ("b", 2)], "caid string, home int")
    per_device = with_device(homes).drop("caid")
    skew = DeviceSkew(("a", "c", None))
    salted = join_by_device(with_device(tracks), per_device, skew, how)
    assert_same_rows(
        salted.drop(*DEVICE_FINGERPRINT_COLUMNS), tracks.join(homes, "caid", how)
    )


def test_percentiles_are_observed_values(spark):
    rows = [("ten", n) for n in (1, 1, 2, 3, 5, 8, 8, 8, 9, 40)] + [("one", 7)]
    numbers = create_small_df(spark, rows, "key string, value int")
    percentiles = {"least": 0, "median": 50, "p90": 90, "p91": 91}
    actual = exact_percentiles(numbers, ["key"], F.col("value"), percentiles)
    assert rows_of(actual) == [("one", 1, 7, 7, 7, 7), ("ten", 10, 1, 5, 9, 40)]


@pytest.mark.parametrize("diagonal", [True, False])
def test_column_products_are_exact_beyond_double_precision(spark, diagonal):
    rng = random.Random(5)
    nonzero_columns = (rng.sample("abcdef", rng.randint(1, 4)) for _ in range(60))
    matrix = [
        {column: rng.choice([1, 3, 200_000_001]) for column in row}
        for row in nonzero_columns
    ]
    dot_products, cooccurrences = Counter(), Counter()
    for row in matrix:
        for a, b in combinations_with_replacement(sorted(row), 2):
            dot_products[a, b] += row[a] * row[b]
            cooccurrences[a, b] += 1
    cells = [(i, *cell) for i, row in enumerate(matrix) for cell in row.items()]
    entries = create_small_df(spark, cells, "i int, j string, x bigint")
    actual = column_products(
        entries, ["i"], "j", F.col("x"), diagonal=diagonal, block_cells=40
    )
    expected = [
        (a, b, dot_products[a, b], cooccurrences[a, b])
        for a, b in dot_products
        if diagonal or a != b
    ]
    assert rows_of(actual) == sorted(expected)
