"""Tests that per-task memory stays bounded in jobs that first write pings partitioned by day."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from odflow.jobs import queries, sql
from odflow.jobs.load import copy_to_archive
from tests.building import LISTED_ZONES, A, with_delivered_at, ping, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import measured, generate_local_movement_pings

FILE_WRITING_QUERIES = [
    "network_export_resume",
    "scan_date_range",
    "scan_day",
    "window_od_network",
    "zone_band_od_network",
    "late_day_rerun",
    "municipal_band_od_network",
    "late_ping_upsert",
]


def test_copy_to_archive_limits_rows_per_file(spark, tmp_path):
    root = copy_to_archive(
        spark, write_tables(tmp_path, pings=[ping("d", A, 0)] * 250_000)
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in Path(root).rglob("*.parquet")
    ]
    assert sorted(row_counts) == [50_000, 100_000, 100_000]


@pytest.mark.parametrize("name", FILE_WRITING_QUERIES)
def test_partitioned_write_does_not_buffer_pings_for_sort(spark, tmp_path, name):
    rows = generate_local_movement_pings(20)
    late_rows = [with_delivered_at(ping("late", A, "08:00"), 1)]
    zones = [(zone,) for zone in LISTED_ZONES]
    tables = write_tables(tmp_path, pings=rows, late_pings=late_rows, zone_list=zones)
    with measured(spark) as metrics:
        result = getattr(queries, name)(spark, tables)
    assert metrics.memory_by_rows_written[len(rows)] == 0
    assert_same_rows(result, run_sql(tables, getattr(sql, name.upper())))
