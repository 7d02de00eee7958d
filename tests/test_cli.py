"""End-to-end CLI tests covering arguments, output files and exit codes."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from odflow.catalogue import all_queries
from odflow.cli import main
from odflow.functions.naming import MUNICIPAL_FILES
from odflow.sources.published import read_published
from tests.building import (
    GOLDEN_ROWS,
    LISTED_ZONES,
    B,
    make_arrow_table,
    with_delivered_at,
    ping,
    write_archive,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a temp directory with an archive and a zone list."""
    write_archive(tmp_path / "archive", GOLDEN_ROWS)
    (tmp_path / "zones.csv").write_text("\n".join(["CVEGEO", *LISTED_ZONES]))
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))), spark)


@pytest.mark.parametrize(
    ("line", "n_files", "example"),
    [
        ("endpoint-matrix -d 2021-01-15", 6, "red_municipal_mañana_2021_01_15.csv"),
        (
            "backfill -s 2021-01-14 -e 2021-01-16",
            12,
            "red_municipal_noche_2021_01_16.csv",
        ),
        (
            "window-network -d 2021-01-15 -t 06:00-10:00 -l @/zones.csv -w 300 -sf valle",
            1,
            "valle_od_cvegeo_2021_01_15_06_00_10_00.csv",
        ),
        (
            "zone-network -d 2021-01-15 -D 2021-01-16 -l @/zones.csv -w 300",
            12,
            "od_cvegeo_2021_01_16_MedioDia.csv",
        ),
        (
            "municipal-network -d 2021-01-15 -w 300",
            6,
            "od_municipio_all_2021_01_15_Tarde.csv",
        ),
        (
            "export-all -w 300 --stop-after 1",
            6,
            "od_municipio_all_2021_01_15_Tarde.csv",
        ),
    ],
)
def test_publishing_commands(run, tmp_path, capsys, line, n_files, example):
    assert run(f"{line} -db @/archive -o @/out") == 0
    file_names = [path.name for path in (tmp_path / "out").glob("*.csv")]
    assert len(file_names) == n_files
    assert example in file_names
    assert example in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ("window-network -d 2021-01-15 -t 10:00-06:00 -l @/zones.csv -w 300", 2),
        ("municipal-network -d 2021-01-16 -D 2021-01-15 -w 300", 2),
        ("municipal-network -d 2021-01-15 -w 300 --tz Mars/Olympus", 2),
        ("zone-network -d 2021-01-15 -l @/absent.csv -w 300", 2),
        ("endpoint-matrix -d 2021-02-30", 2),
        ("endpoint-matrix -d 2021-03-01", 1),
        ("remove-spikes -d 2021-03-01", 1),
        ("sample-devices -d 2021-01-15 --share 10", 2),
    ],
)
def test_failed_run_exits_nonzero_and_writes_no_output(run, tmp_path, line, status):
    assert run(f"{line} -db @/archive -o @/out") == status
    assert not list(tmp_path.glob("out/*"))


def test_load_upsert_rerun_and_import_end_to_end(spark, run, tmp_path):
    pq.write_table(make_arrow_table("pings", GOLDEN_ROWS), tmp_path / "raw")
    late_rows = [with_delivered_at(ping("seen once", B, "19:00"), 1)]
    pq.write_table(make_arrow_table("late_pings", late_rows), tmp_path / "late")
    assert run("load-pings -i @/raw -db @/loaded") == 0
    assert run("upsert-late -i @/late -db @/loaded --quarantine @/rejected") == 0
    assert run("rerun-late -i @/late -db @/loaded -o @/out -w 300") == 0
    assert run("import-published -i @/out --kind municipal -o @/table") == 0
    assert spark.read.parquet(str(tmp_path / "table")).count() == 7


# One of the day's six edges comes from pings with a null device ID, which sampling always drops.
@pytest.mark.parametrize(
    ("copy", "edges"), [("remove-spikes", 6), ("sample-devices --share 1", 5)]
)
def test_cleaned_or_sampled_archive_can_be_published(spark, run, tmp_path, copy, edges):
    assert run(f"{copy} -d 2021-01-14 -D 2021-01-16 -db @/archive -o @/copy") == 0
    assert run("municipal-network -d 2021-01-15 -w 300 -db @/copy -o @/out") == 0
    assert (
        read_published(spark, str(tmp_path / "out"), MUNICIPAL_FILES).count() == edges
    )


def test_stream_request_and_query_commands(spark, run, tmp_path, awkward, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("pings", GOLDEN_ROWS * 2), tmp_path / "inbox/first.parquet"
    )
    assert run("stream landing -i @/inbox --store @/store") == 0
    assert spark.read.parquet(str(tmp_path / "store/pings")).count() == len(GOLDEN_ROWS)
    assert run(f"serve-requests --tables {awkward} -o @/served") == 0
    assert run(f"query daily_devices --tables {awkward}") == 0
    assert run("list") == 0
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("bad_window", "2020-12-30", "zone_pagerank"))
    assert run(f"query no_such_thing --tables {awkward}") == 2


def test_long_request_queue_report_is_not_truncated(run, tmp_path, capsys):
    requests = [
        (request_id, "2021-01-15", "no window", "valle", 300)
        for request_id in range(500)
    ]
    write_tables(tmp_path, window_requests=requests, pings=GOLDEN_ROWS)
    assert run("serve-requests --tables @ -o @/served") == 0
    assert capsys.readouterr().out.count("bad_window") == 500


def test_pseudonymised_archive_produces_same_network(spark, run, tmp_path, monkeypatch):
    assert run("pseudonymise -d 2021-01-15 -db @/archive -o @/copy") == 2
    monkeypatch.setenv("ODFLOW_SECRET", "made up for the test")
    assert run("pseudonymise -d 2021-01-15 -db @/archive -o @/copy/../archive/") == 2
    assert run("pseudonymise -d 2021-01-15 -D 2021-01-16 -db @/archive -o @/copy") == 0
    assert run("pseudonymise -d 2021-01-15 -db @/archive -o @/copy") == 0
    assert spark.read.parquet(str(tmp_path / "copy")).count() == len(GOLDEN_ROWS)
    for name in ("archive", "copy"):
        assert (
            run(f"municipal-network -d 2021-01-15 -w 300 -db @/{name} -o @/of-{name}")
            == 0
        )
    for file in (tmp_path / "of-archive").iterdir():
        assert file.read_text() == (tmp_path / "of-copy" / file.name).read_text()


def test_contact_network_succeeds_for_pings_without_coordinates(run, tmp_path):
    assert (
        run("contact-network -d 2021-01-15 -db @/archive -o @/contacts --metres 50")
        == 0
    )
    assert (tmp_path / "contacts/_SUCCESS").exists()


def test_query_guide_matches_query_docstrings():
    guide = Path(__file__).parents[1].joinpath("QUERIES.md").read_text("utf-8")
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.+?) \|", guide, re.MULTILINE))
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }
