"""Check that physical plans stay scalable: pruned scans, one ping shuffle and no Python UDFs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from odflow.catalogue import all_queries
from odflow.functions.clock import MORNING_PEAK, date_range
from odflow.operators.matrix import (
    repartition_by_slice,
    densify_matrix,
    densify_slices,
    sparse_rows,
    zone_pairs,
)
from odflow.operators.pings import SLICE_KEYS, filter_time_window, filter_zones
from odflow.operators.transitions import zone_moves
from odflow.plans import networks
from odflow.sources.archive import scan_day
from odflow.sources.tables import read_pings, read_table, create_small_df
from tests.building import (
    DAY,
    GOLDEN_ROWS,
    A,
    B,
    to_epoch,
    write_archive,
    make_zones_df,
)


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def test_network_and_device_totals_share_one_scan_and_window(spark, tables):
    plan = get_final_plan(networks.municipal_band_od_network(read_pings(spark, tables)))
    assert plan.count("FileScan") == plan.count("Window [") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    read_columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert read_columns == [
        "caid",
        "utc_timestamp",
        "cve_ent",
        "cve_mun",
        "year",
        "month",
        "day",
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("study_area_networks", 1),
        ("sliding_window_networks", 1),
        ("typical_day_network", 1),
        ("radius_of_gyration", 1),
        ("network_summary", 2),
        ("population_expanded_flows", 2),
        ("colocation_matrix", 2),
    ],
)
def test_reused_results_are_not_recomputed(spark, tables, name, scans):
    plan = get_final_plan(all_queries()[name](spark, tables))
    assert len(re.findall(r"FileScan.*/pings\.parquet", plan)) == scans


def test_densified_matrix_cells_are_not_shuffled(spark, tables):
    rows = networks.endpoint_rows(read_pings(spark, tables))
    plan = get_final_plan(
        densify_slices(
            repartition_by_slice(rows, date_range("2021-01-01", "2021-01-28"), 6)
        )
    )
    assert "Exchange shufflepartitionidpassthrough" in re.search("Exchange .*", plan)[0]
    assert "Exchange" not in plan[: plan.index("Generate")]
    assert not re.search("SortAggregate|Join|Cartesian", plan)


@pytest.mark.parametrize("n_days", [1, 4, 28])
def test_repartition_balances_partitions_without_splitting_slices(spark, n_days):
    days = date_range("2021-01-01", "2021-12-31")[::8][:n_days]
    slices = [(day, band_no) for day in days for band_no in range(1, 7)]
    repartitioned = repartition_by_slice(
        create_small_df(spark, slices * 3, "date date, band_no int"), days, 6
    )
    slice_partitions = repartitioned.withColumn(
        "task", F.spark_partition_id()
    ).distinct()
    sizes = [n for _, n in slice_partitions.groupBy("task").count().collect()]
    assert sum(sizes) == len(slices)
    assert len(sizes) == min(len(slices), spark.sparkContext.defaultParallelism)
    assert max(sizes) - min(sizes) <= 1


def test_window_scan_prunes_partitions_and_pushes_down_time_filter(spark, tmp_path):
    pings = scan_day(spark, write_archive(tmp_path, GOLDEN_ROWS), DAY)
    assert [path.split("/")[-2] for path in pings.inputFiles()] == ["day=15"]
    plan = get_final_plan(filter_time_window(pings, MORNING_PEAK, days=[DAY]))
    assert f"GreaterThanOrEqual(utc_timestamp,{to_epoch('06:00')})" in plan
    assert f"LessThanOrEqual(utc_timestamp,{to_epoch('10:00')})" in plan


@pytest.mark.parametrize(
    ("limit", "join"), [("5000", "BroadcastHashJoin"), ("9", "SortMergeJoin")]
)
def test_zone_list_is_broadcast_only_within_row_limit(
    spark, settings, tables, limit, join
):
    pings = read_pings(spark, tables)
    zone_list = read_table(spark, tables, "zone_list")
    conf = {
        "spark.odflow.broadcastRows": limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(conf):
        assert join in get_final_plan(filter_zones(pings.select("cvegeo"), zone_list))


def test_zone_filter_is_pushed_down_to_parquet(spark, tmp_path):
    pings = scan_day(spark, write_archive(tmp_path, GOLDEN_ROWS), DAY)
    pushed_filters = re.search(
        "PushedFilters: (.*)", get_final_plan(filter_zones(pings, make_zones_df(spark)))
    )[1]
    assert (
        f"And(GreaterThanOrEqual(cvegeo,{A}),LessThanOrEqual(cvegeo,{B}))"
        in pushed_filters
    )


def generate_morning_pings(spark, caid_expr: str):
    return spark.range(100_000).selectExpr(
        f"date'{DAY}' as date",
        f"{caid_expr} as caid",
        f"{to_epoch('06:00')} + id div 7 as utc_timestamp",
        f"if(id % 3 = 0, '{A}', '{B}') as cvegeo",
    )


def test_planning_zone_moves_does_not_scan_pings(spark):
    unreadable_pings = generate_morning_pings(spark, "string(raise_error('scanned'))")
    zone_moves(unreadable_pings)
    networks.window_od_network(unreadable_pings, make_zones_df(spark))
    networks.zone_band_od_network(unreadable_pings, make_zones_df(spark))


def test_hot_key_adds_no_exchange_to_window_network(spark, settings):
    def count_exchanges(caid_expr: str) -> int:
        network = networks.window_od_network(
            generate_morning_pings(spark, caid_expr), make_zones_df(spark)
        )
        return get_final_plan(network).count("Exchange")

    with settings({"spark.odflow.heavyDeviceRows": "30"}):
        uniform_caid = "string(id % 5000)"
        assert count_exchanges(
            f"if(id % 10 = 0, 'hot', {uniform_caid})"
        ) == count_exchanges(uniform_caid)


def test_single_matrix_is_generated_across_partitions(spark):
    zones = spark.range(300).selectExpr(
        f"date'{DAY}' date", "1 band_no", "string(id) zone"
    )
    flows = zones.selectExpr(
        *SLICE_KEYS, "zone as source", "zone as target", "1L as peso"
    )
    for cells in (zone_pairs(zones), densify_matrix(sparse_rows(zones, flows))):
        sizes = [n for _, n in cells.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 300 * 300
        assert max(sizes) <= 3 * sum(sizes) / min(
            8, spark.sparkContext.defaultParallelism
        )


def test_day_partitions_are_read_in_a_single_scan(spark, tables):
    assert (
        get_final_plan(all_queries()["scan_day"](spark, tables)).count("FileScan") == 1
    )


def test_only_zone_changes_and_segment_boundaries_are_reshuffled(
    spark, settings, tables
):
    with settings({"spark.odflow.heavyDeviceRows": "1000"}):
        plan = get_final_plan(all_queries()["filter_moves"](spark, tables))
    between_shuffles = plan.split("Exchange")[1]
    assert re.search(r"Filter .*NOT \(source#\d+ = target#\d+\)", between_shuffles)
