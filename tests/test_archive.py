"""Test loads, scans and upserts on the date-partitioned archive."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.jobs.late import upsert_late_pings
from odflow.jobs.load import load_pings, open_archive
from odflow.sinks.archive import (
    MAX_OPEN_WRITERS_SETTING,
    append_unmarked,
    create_archive,
)
from odflow.sources.archive import scan_date_range, list_stored_days
from tests.building import (
    DAY,
    GOLDEN_ROWS,
    NEXT_DAY,
    A,
    B,
    C,
    with_delivered_at,
    make_df,
    ping,
    write_archive,
)
from tests.comparing import assert_same_rows, rows_of
from tests.measuring import measured


def get_file_mtimes(root: Path, day: dt.date) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in root.glob(f"*/*/day={day:%d}/*")}


def test_load_preserves_rows_and_columns_in_zero_padded_partitions(spark, tmp_path):
    single_digit_day = dt.date(2021, 1, 5)
    pings_df = make_df(
        spark, "pings", [ping("d", A, 0, single_digit_day)] * 2
    ).withColumn("extra", F.lit("kept"))
    report_df = load_pings(pings_df, str(tmp_path))
    assert rows_of(report_df) == [(single_digit_day, 2, 1, 0, 0, 0, 0, 0, 2)]
    assert (tmp_path / "year=2021/month=01/day=05").is_dir()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(pings_df.columns), pings_df
    )


def test_storage_per_ping_is_stable_as_device_count_grows(spark, tmp_path):
    def measure_bytes_per_device(n_devices: int) -> float:
        root = tmp_path / str(n_devices)
        caid_expr = f"sha2(string(id % {n_devices}), 256) as caid"
        ids_df = spark.range(20 * n_devices, numPartitions=1).selectExpr(
            "id div 2 as id"
        )
        pings_df = ids_df.selectExpr(
            caid_expr, "2021 as year", "1 as month", "5 as day"
        )
        create_archive(pings_df, str(root))
        return sum(path.stat().st_size for path in root.rglob("*.parquet")) / n_devices

    assert measure_bytes_per_device(50_000) < 1.5 * measure_bytes_per_device(10_000)


def test_load_writes_partitions_without_sorting(spark, tmp_path):
    pings_df = make_df(spark, "pings", GOLDEN_ROWS).coalesce(1)
    with measured(spark) as metrics:
        load_pings(pings_df, str(tmp_path))
    assert metrics.task_memory > metrics.writer_memory == 0
    assert_same_rows(spark.read.parquet(str(tmp_path)), pings_df)


def test_writes_more_partitions_than_max_open_writers_and_restores_config(
    spark, settings, tmp_path
):
    config_key, max_writers = MAX_OPEN_WRITERS_SETTING
    rows = [
        ping("d", A, 0, DAY + dt.timedelta(n)) for n in range(int(max_writers) + 5)
    ] * 2
    pings_df = make_df(spark, "pings", rows).coalesce(1)
    root = str(tmp_path / "archive")
    create_archive(pings_df, root)
    assert_same_rows(spark.read.parquet(root), pings_df)
    with pytest.raises(AnalysisException, match="already exists"):
        create_archive(pings_df, root)
    assert spark.conf.get(config_key, None) is None
    with settings({config_key: "2"}):
        create_archive(pings_df.limit(3), str(tmp_path / "other"))
        assert spark.conf.get(config_key) == "2"


def test_splits_month_of_marked_and_unmarked_pings_without_sorting(spark, tmp_path):
    days = [dt.date(2021, 1, day) for day in range(1, 32)]
    pings_df = make_df(
        spark, "pings", [ping(caid, A, 0, day) for day in days for caid in ("d", None)]
    )
    marked_df = pings_df.coalesce(1).withColumn("held", F.col("caid").isNull())
    with measured(spark) as metrics, append_unmarked(
        marked_df, "held", str(tmp_path)
    ) as excluded_df:
        assert_same_rows(excluded_df, pings_df.filter("caid is null"))
    assert metrics.writer_memory == 0
    assert_same_rows(spark.read.parquet(str(tmp_path)), pings_df.filter("caid = 'd'"))


def test_reload_overwrites_only_affected_partition(spark, tmp_path):
    root = write_archive(tmp_path, GOLDEN_ROWS)
    original_mtimes = get_file_mtimes(tmp_path, NEXT_DAY)
    load_pings(make_df(spark, "pings", [ping("new", A, "07:00")]), root)
    assert rows_of(spark.read.parquet(root), "day", "caid") == [
        (15, "new"),
        (16, "out late"),
    ]
    assert get_file_mtimes(tmp_path, NEXT_DAY) == original_mtimes


def test_derives_missing_partition_columns_from_local_date(spark, tmp_path):
    pings_df = make_df(spark, "pings", [ping("d", A, "02:00", NEXT_DAY)]).drop(
        "year", "month", "day"
    )
    load_pings(pings_df, str(tmp_path), "America/Mexico_City")
    assert list_stored_days(spark, str(tmp_path)) == [DAY]


@pytest.mark.parametrize(
    "column", ["caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo"]
)
def test_rejects_missing_required_column_before_writing(spark, tmp_path, column):
    with pytest.raises(ValueError, match=column):
        load_pings(make_df(spark, "pings", GOLDEN_ROWS).drop(column), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_missing_partition_raises_unless_skipped(spark, tmp_path):
    root = write_archive(tmp_path, GOLDEN_ROWS)
    (tmp_path / "year=2021/month=01/day=14").mkdir()
    with pytest.raises(FileNotFoundError, match="2021-01-13, 2021-01-14"):
        scan_date_range(spark, root, "2021-01-13", DAY)
    pings_df = scan_date_range(spark, root, "2021-01-13", DAY, skip_missing=True)
    assert rows_of(pings_df.select("date").distinct()) == [(DAY,)]


def test_reads_date_partitioned_table_in_place(spark, tmp_path):
    root = write_archive(tmp_path / "pings.parquet", GOLDEN_ROWS)
    assert open_archive(spark, str(tmp_path)) == (root, [DAY, NEXT_DAY])


def test_rewrites_unpadded_partitions_so_all_days_are_scanned(spark, tmp_path):
    days = [dt.date(2021, 11, 5), dt.date(2021, 11, 15)]
    pings_df = make_df(spark, "pings", [ping("d", A, 0, day) for day in days])
    pings_df.write.partitionBy("year", "month", "day").parquet(
        str(tmp_path / "pings.parquet")
    )
    root, stored_days = open_archive(spark, str(tmp_path))
    assert stored_days == days
    assert scan_date_range(spark, root, *days, skip_missing=True).count() == 2


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_upsert_is_idempotent_and_keeps_latest_delivery_in_any_order(
    spark, tmp_path, order
):
    existing_rows = [ping("fixed", A, "07:00"), ping("kept", A, "07:00")] * 2
    root = write_archive(
        tmp_path / "archive", [*existing_rows, ping("other day", A, 5, NEXT_DAY)]
    )
    original_mtimes = get_file_mtimes(Path(root), NEXT_DAY)
    deliveries = [
        [
            with_delivered_at(ping("fixed", C, "07:00"), 1),
            with_delivered_at(ping(None, C, "07:00"), 1),
        ],
        [
            with_delivered_at(ping(caid, zone, "07:00"), 2)
            for caid in ("fixed", "new")
            for zone in (None, B)
        ],
    ]
    quarantine_path = str(tmp_path / "quarantine")
    for delivery_idx in order:
        late_df = make_df(spark, "late_pings", deliveries[delivery_idx])
        assert upsert_late_pings(late_df, root, quarantine_path) == [DAY]
    assert rows_of(spark.read.parquet(root), "caid", "cvegeo") == [
        ("fixed", B),
        ("kept", A),
        ("kept", A),
        ("new", B),
        ("other day", A),
    ]
    assert rows_of(spark.read.parquet(quarantine_path), "caid", "cvegeo") == [(None, C)]
    assert get_file_mtimes(Path(root), NEXT_DAY) == original_mtimes


def test_failed_upsert_commit_causes_no_data_loss(spark, tmp_path, monkeypatch):
    root = write_archive(tmp_path / "archive", GOLDEN_ROWS)
    original_move = Folder.move
    original_mtimes = get_file_mtimes(Path(root), DAY)
    late_df = make_df(
        spark, "late_pings", [with_delivered_at(ping("new", A, "07:00"), 1)]
    )

    def fail_on_staging_move(folder, name, new_name):
        if name.startswith("_staging"):
            raise OSError("blocked")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="blocked"):
        patch.setattr(Folder, "move", fail_on_staging_move)
        upsert_late_pings(late_df, root, str(tmp_path / "quarantine"))
    assert get_file_mtimes(Path(root), DAY) == original_mtimes
    upsert_late_pings(late_df, root, str(tmp_path / "quarantine"))
    assert spark.read.parquet(root).count() == len(GOLDEN_ROWS) + 1
    assert [path.name for path in Path(root).rglob("*.old")] == ["pings.parquet.old"]
