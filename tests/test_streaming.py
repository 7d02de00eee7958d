"""Test that streaming jobs handle late-arriving pings and recover from mid-batch failures."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from odflow.sources.tables import read_table, create_small_df
from odflow.streaming import landing, networks, presence, sessions, sql
from odflow.streaming.runner import read_ping_stream
from odflow.streaming.tables import BatchLog
from tests.building import (
    DAY,
    NEXT_DAY,
    A,
    B,
    C,
    make_arrow_table,
    generate_dirty_tables,
    to_epoch,
    make_df,
    ping,
)
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.measuring import measured, generate_local_movement_pings

JOBS = {
    "ping_landing": (landing.start_landing, landing.landed_days),
    "municipal_network": (networks.start_municipal_network, networks.municipal_network),
    "endpoint_flows": (networks.start_endpoint_flows, networks.endpoint_flows),
    "device_sessions": (sessions.start_device_sessions, sessions.device_sessions),
    "area_presence": (presence.start_area_presence, presence.area_presence),
    "surge_alerts": (presence.start_surge_alerts, presence.surge_alerts),
}


@pytest.fixture(autouse=True)
def early_compaction(settings):
    """Compact logs from the third batch onward so crash and restart tests cover compacted logs."""
    with settings({"spark.odflow.logParts": "2"}):
        yield


@pytest.fixture
def deliver(spark, awkward, tmp_path):
    """Write input files, run a job with one file per micro-batch, and read its stored output."""
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    input_dir.mkdir()

    def run_job(job: str, *batches: list[dict], **options):
        start_query, read_output = JOBS[job]
        if job == "area_presence":
            start_query = partial(
                start_query, zone_list=read_table(spark, awkward, "zone_list")
            )
        for rows in batches:
            pq.write_table(
                make_arrow_table("pings", rows),
                input_dir / f"{uuid.uuid4().hex}.parquet",
            )
        pings_df = read_ping_stream(spark, str(input_dir), files_per_batch=1)
        start_query(pings_df, store_path, **options).awaitTermination()
        return read_output(spark, store_path)

    return run_job


@pytest.mark.parametrize("job", JOBS)
def test_replaying_uncommitted_batch_is_idempotent(deliver, awkward, monkeypatch, job):
    rows = generate_dirty_tables()["pings"]
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crash_after_third_batch(writer, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            assert batch_id != 2, "power cut"

        return original_foreach_batch(writer, handle_and_crash)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", crash_after_third_batch)
        deliver(job, rows[0::4], rows[1::4], rows[2::4])
    expected = run_sql(awkward, getattr(sql, f"STREAM_{job.upper()}"))
    assert_same_rows(deliver(job, rows[3::4]), expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_output(deliver, job):
    assert deliver(job).isEmpty()
    assert deliver(job, []).isEmpty()


def test_resume_rejects_different_job_or_settings(deliver):
    deliver("municipal_network")
    with pytest.raises(ValueError, match="dwell=300"):
        deliver("municipal_network", dwell=600)
    with pytest.raises(ValueError, match="municipal-network"):
        deliver("endpoint_flows")


def test_late_pings_split_reweight_and_retract_moves(deliver):
    def update_network(*rows: dict) -> list[tuple]:
        return rows_of(
            deliver("municipal_network", list(rows)), "source", "target", "w"
        )

    assert update_network(ping("d", A, "07:00"), ping("d", C, "09:00")) == [
        ("09002", "15033", 1e6)
    ]
    assert update_network(ping("d", B, "08:00"), ping("idle", A, "08:00")) == [
        ("09002", "09003", 5e5),
        ("09003", "15033", 5e5),
    ]
    assert update_network(ping("d", None, "07:30"), ping("d", None, "08:30")) == []


def test_out_of_order_ping_reassigns_device_to_another_od_pair(deliver):
    deliver("endpoint_flows", [ping("d", B, "08:00")])
    flows_df = deliver("endpoint_flows", [ping("d", A, "07:00")])
    assert rows_of(flows_df) == [(DAY, 2, "09002", "09003", 1)]


def test_late_ping_merges_two_sessions_across_midnight(deliver):
    initial_rows = [ping("d", A, "23:30"), ping("d", C, "00:30", NEXT_DAY)]
    assert deliver("device_sessions", initial_rows).count() == 2
    merged_df = deliver("device_sessions", [ping("d", B, "00:00", NEXT_DAY)])
    session_bounds = to_epoch("23:30"), to_epoch("00:30", NEXT_DAY)
    assert rows_of(merged_df) == [("d", *session_bounds, "09002", "15033", 3)]


def test_session_merge_parallelism_scales_with_row_count(deliver, settings, tmp_path):
    rows = [
        ping(f"d{device}", A, hour * 3600) for device in range(600) for hour in (1, 5)
    ]
    with settings({"spark.odflow.taskRows": "50"}):
        partition_sizes = (
            deliver("device_sessions", rows)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size["count"] for size in partition_sizes) == len(rows)
    assert max(size["count"] for size in partition_sizes) <= 100
    files = (tmp_path / "store/sessions").rglob("*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) <= 100


def test_late_ping_for_previous_day_retracts_alert(deliver):
    surge_rows = [ping(caid, A, "08:15", NEXT_DAY) for caid in "abc"]
    alerts_df = deliver("surge_alerts", [*surge_rows, ping("a", A, "08:59:59")])
    assert rows_of(alerts_df) == [("09002", to_epoch("08:00", NEXT_DAY), 3, 1)]
    assert deliver("surge_alerts", [ping("b", A, "08:00")]).isEmpty()


def test_direct_parquet_read_returns_only_current_rows(spark, deliver, tmp_path):
    next_day_rows = [ping("d", A, "07:00", NEXT_DAY), ping("d", B, "08:00", NEXT_DAY)]
    deliver(
        "municipal_network",
        [ping("d", A, "07:00"), ping("d", C, "09:00"), *next_day_rows],
    )
    deliver("municipal_network", [ping("d", None, "08:00")])
    stored_df = spark.read.parquet(str(tmp_path / "store/network"))
    assert rows_of(stored_df, "date", "source", "target") == [
        (NEXT_DAY, "09002", "09003")
    ]


def test_landing_does_not_rescan_archive(deliver, spark, tmp_path, monkeypatch):
    bad_timestamp_row = {**ping("d", A, 0), "utc_timestamp": 5}
    deliver("ping_landing", [ping("d", A, "07:00"), bad_timestamp_row])
    monkeypatch.delattr("odflow.sinks.archive.scan_days")
    landed_df = deliver(
        "ping_landing",
        [ping("d", A, "07:00"), bad_timestamp_row, ping("d", B, "09:00")],
    )
    assert rows_of(landed_df) == [(DAY, 3, 1, 5, to_epoch("09:00"))]


def test_landing_shuffles_full_rows_only_for_duplicates(deliver, spark, tmp_path):
    # The traces are synthetic, with random payloads so they do not compress.
    rng = random.Random(0)
    rows = [
        {**row, "source_info": rng.randbytes(500).hex()}
        for row in generate_local_movement_pings(50)
    ]
    with measured(spark) as metrics:
        deliver("ping_landing", rows[:3000] + rows[:40], rows[2960:] + rows[2980:3020])
    assert metrics.shuffled < 300 * len(rows)
    landed_df = spark.read.parquet(
        landing.get_landing_archive_path(str(tmp_path / "store"))
    )
    assert_same_rows(landed_df, make_df(spark, "pings", rows))


def test_landing_does_not_rescan_batch_for_indexing(deliver, spark):
    rows = generate_local_movement_pings(50)
    # Batches after the first need one extra scan to find the hours to look up.
    for batch, n_scans in ((rows[:2500], 3), (rows[2500:], 4)):
        with measured(spark) as metrics:
            deliver("ping_landing", batch * 4)
        assert metrics.rows_read < (n_scans + 1) * len(batch) * 4


def test_landing_writes_unique_and_duplicate_pings_in_one_scan(deliver, spark):
    rows = generate_local_movement_pings(50)
    with measured(spark) as metrics:
        deliver("ping_landing", rows + rows[:50])
    # Indexing and writing each scan the batch; its index entries are read to find duplicates.
    assert metrics.rows_read < 3 * len(rows)


def test_landing_deduplication_preserves_edge_case_values(deliver, spark, tmp_path):
    edge_cases = [
        ping(None, None, 0),
        ping("", "09002", 0, source_info=""),
        ping("d", A, -86_400),
    ]
    edge_cases += [
        ping("d", A, 0, latitude=float("inf")),
        ping("d", A, 0, horizontal_accuracy=5e-324),
    ]
    edge_cases += [ping("d", A, 0, dt.date(999, 2, 3))]
    deliver("ping_landing", edge_cases[:3] + edge_cases[3:] * 2)
    deliver("ping_landing", edge_cases * 2)
    archive_dir = tmp_path / "store/pings"
    assert_same_rows(
        spark.read.parquet(str(archive_dir)), make_df(spark, "pings", edge_cases)
    )
    assert {path.name for path in archive_dir.iterdir() if path.is_dir()} == {
        "year=0999",
        "year=2021",
    }


def test_landing_recovers_from_crash_between_unique_and_duplicate_writes(
    deliver, spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("power cut")

    rows = [ping("d", A, second) for second in range(6)]
    deliver("ping_landing", rows[:2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(landing, "append_pings", crash)
        deliver("ping_landing", rows[1:] + rows[4:])
    deliver("ping_landing")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "store/pings")), make_df(spark, "pings", rows)
    )


def test_landing_deduplicates_edge_case_rows_across_index_compaction(
    deliver, spark, tmp_path
):
    edge_cases = [
        ping(None, None, 0),
        ping("", None, 0),
        ping(None, A, 0),
        ping("d", None, 0),
    ]
    edge_cases += [{**ping("d", A, 0), "utc_timestamp": -5}]
    regular_rows = [ping("d", B, second) for second in range(3)]
    deliver("ping_landing", edge_cases[:3] * 2)
    deliver(
        "ping_landing",
        edge_cases + regular_rows[:1],
        [],
        regular_rows[:2] * 2,
        edge_cases * 2 + regular_rows,
    )
    landed_df = spark.read.parquet(
        landing.get_landing_archive_path(str(tmp_path / "store"))
    )
    assert_same_rows(landed_df, make_df(spark, "pings", edge_cases + regular_rows))


def test_landing_resumes_from_fingerprint_only_index(deliver, tmp_path):
    rows = [ping("d", A, second) for second in range(4)]
    deliver("ping_landing", rows[:2] * 2)
    for path in (tmp_path / "store/index").rglob("*.parquet"):
        entries = pq.ParquetFile(path).read(["hour", "row", "row_check", "batch"])
        pq.write_table(entries, path)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    deliver("ping_landing", rows[2:3], rows[3:])
    assert rows_of(deliver("ping_landing", rows)) == [
        (DAY, 4, 1, to_epoch(0), to_epoch(3))
    ]


def test_compaction_bounds_input_file_count_over_fifty_batches(
    spark, settings, tmp_path
):
    def open_log() -> BatchLog:
        def merge(entries_df):
            return entries_df.groupBy("date").sum("n").toDF("date", "n")

        return BatchLog(spark, str(tmp_path), "date date, n bigint", merge)

    days = [dt.date(1970, 1, 1), DAY]
    log = open_log()
    file_counts = []
    batch_df = create_small_df(
        spark, [(day, 1) for day in days], "date date, n bigint"
    ).coalesce(1)
    with settings({"spark.odflow.logParts": "8"}):
        for batch_id in range(50):
            log = open_log() if batch_id == 3 else log
            file_counts.append(
                len(log.read(log.append(batch_df, batch_id)).inputFiles())
            )
    assert max(file_counts[25:]) == max(file_counts[:10]) == 8 * len(days)
    assert rows_of(log.read_all().groupBy("date").sum("n")) == [
        (day, 50) for day in days
    ]
    parts = {
        path.name.removeprefix("batches=")
        for path in (tmp_path / f"date={DAY}").iterdir()
    }
    assert parts == {"0to42", *(f"{n}to{n}" for n in range(43, 50))}
    # This run must not delete the three parts written before the restart.
    assert len(list(tmp_path.glob(f"_superseded/*/date={DAY}/*"))) == 3
