"""Tests for publishing job output, including reruns, interruptions and failures."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.functions.clock import MORNING_PEAK, date_range, parse_window
from odflow.functions.naming import MUNICIPAL_FILES, WINDOW_FILES, ZONE_FILES
from odflow.jobs import publish
from odflow.jobs.export import export_municipal_networks
from odflow.jobs.load import import_published
from odflow.jobs.requests import serve_requests
from odflow.plans.networks import municipal_band_od_network
from odflow.sinks.csv_files import write_band_csv
from odflow.sources.published import read_published
from odflow.sources.tables import with_date
from odflow.sources.zone_list import load_zone_list
from tests.building import (
    DAY,
    GOLDEN_ROWS,
    LISTED_ZONES,
    NEXT_DAY,
    A,
    B,
    C,
    U,
    make_df,
    ping,
    write_archive,
)
from tests.comparing import assert_same_rows, rows_of

HEADER = "source,target,w\n"
THIRD_DAY = dt.date(2021, 1, 17)


@pytest.fixture
def dataset(tmp_path) -> str:
    return write_archive(tmp_path / "archive", GOLDEN_ROWS)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "published networks")


@pytest.fixture
def zone_csv(tmp_path) -> str:
    path = tmp_path / "zones.csv"
    path.write_text("\n".join(["CVEGEO", *LISTED_ZONES]))
    return str(path)


def files(folder: str) -> dict[str, str]:
    paths = Path(folder).rglob("*.csv")
    return {str(path.relative_to(folder)): path.read_text("utf-8") for path in paths}


def get_file_mtimes(folder: str, day: dt.date) -> dict[str, int]:
    return {
        path.name: path.stat().st_mtime_ns
        for path in Path(folder).glob(f"*{day:%Y_%m_%d}*")
    }


def get_statuses(reports) -> list[str]:
    return [report.status for report in reports]


def test_endpoint_matrices_write_one_file_per_band_with_padded_keys(
    spark, dataset, output
):
    reports = publish.publish_endpoint_matrices(
        spark, dataset, date_range(DAY, THIRD_DAY), output
    )
    assert [(r.status, len(r.files), r.n_rows, r.n_counted) for r in reports] == [
        ("ok", 6, 43, 12),
        ("ok", 6, 1, 1),
        ("missing", 0, 0, 0),
    ]
    published = files(output)
    assert sorted(path.name for path in Path(output).iterdir()) == sorted(published)
    assert published["red_municipal_mañana_2021_01_16.csv"] == "source,target,peso\n"
    assert published["red_municipal_noche_2021_01_15.csv"].split() == [
        "source,target,peso",
        "02004,02004,1",
        "02004,09002,0",
        "09002,02004,0",
        "09002,09002,1",
    ]


def test_window_network_files(spark, dataset, output, zone_csv):
    write_archive(Path(dataset), [ping("still", A, "07:00", THIRD_DAY)])
    options = {"window": MORNING_PEAK, "zone_csv": zone_csv, "tag": " hora-pico:1 "}
    days = date_range(DAY, THIRD_DAY)
    reports = publish.publish_window_networks(spark, dataset, days, output, **options)
    assert get_statuses(reports) == ["ok", "no_devices", "ok"]
    assert files(output) == {
        "hora_pico_1_od_cvegeo_2021_01_15_06_00_10_00.csv": (
            f"{HEADER}{A},{B},500000.0\n{B},{A},250000.0\n{B},{C},500000.0\n"
        ),
        "hora_pico_1_od_cvegeo_2021_01_17_06_00_10_00.csv": HEADER,
    }


def test_window_networks_support_local_time_zone(spark, dataset, output, zone_csv):
    options = {"window": parse_window("00:00-04:00"), "tz": "America/Mexico_City"}
    [report] = publish.publish_window_networks(
        spark, dataset, [DAY], output, zone_csv=zone_csv, **options
    )
    assert (report.total_caid, report.n_rows, report.n_counted) == (4, 3, 5)


def test_zone_networks_skip_days_without_devices_in_listed_zones(
    spark, dataset, output, zone_csv
):
    write_archive(
        Path(dataset), [ping("away", U, "07:00", NEXT_DAY), ping(None, A, 5, NEXT_DAY)]
    )
    days = date_range(DAY, THIRD_DAY)
    options = {"zone_csv": zone_csv, "tag": "x"}
    reports = publish.publish_zone_networks(spark, dataset, days, output, **options)
    assert get_statuses(reports) == ["ok", "no_devices", "missing"]
    bands = ["Madrugada", "Mañana", "MedioDia", "Tarde", "Noche", "MediaNoche"]
    assert set(files(output)) == {
        f"x_od_cvegeo_2021_01_15_{band}.csv" for band in bands
    }


@pytest.mark.parametrize(("caid", "n_files"), [("only one left", 6), (None, 0)])
def test_rerun_removes_stale_edges_and_preserves_other_days(
    spark, dataset, output, caid, n_files
):
    publish.publish_municipal_networks(spark, dataset, [DAY, NEXT_DAY], output)
    assert list(files(output).values()).count(HEADER) == 3 + 6
    next_day_mtimes = get_file_mtimes(output, NEXT_DAY)
    write_archive(Path(dataset), [ping(caid, A, "07:00")])
    [report] = publish.publish_municipal_networks(spark, dataset, [DAY], output)
    assert (len(report.files), len(report.withdrawn)) == (n_files, 6 - n_files)
    assert list(files(output).values()) == [HEADER] * (6 + n_files)
    assert get_file_mtimes(output, NEXT_DAY) == next_day_mtimes
    assert read_published(spark, output, MUNICIPAL_FILES).isEmpty()


def test_export_unpublishes_only_its_own_files_for_day_without_devices(
    spark, dataset, output
):
    export_municipal_networks(spark, dataset, output)
    unrelated_file = Path(output, "theirs_od_municipio_all_2021_01_15_Tarde.csv")
    unrelated_file.write_text(HEADER)
    write_archive(Path(dataset), [ping(None, A, "07:00")])
    manifest = export_municipal_networks(spark, dataset, output)
    assert set(files(output)) == {
        unrelated_file.name,
        *(file.file_name for file in manifest.collect()),
    }
    assert len(list(Path(output).glob("_superseded/*/*.old"))) == manifest.count() == 6


def test_missing_day_partition_reports_remaining_files(
    spark, dataset, output, tmp_path
):
    for job in (publish.publish_municipal_networks, publish.publish_endpoint_matrices):
        [first_run] = job(spark, dataset, [DAY], output)
        [rerun] = job(spark, str(tmp_path / "another archive"), [DAY], output)
        assert (rerun.status, rerun.remaining) == (
            "missing",
            tuple(f.name for f in first_run.files),
        )


@pytest.mark.parametrize("published_before", [False, True])
def test_day_is_rolled_back_when_fourth_rename_fails(
    spark, dataset, output, monkeypatch, published_before
):
    if published_before:
        publish.publish_endpoint_matrices(spark, dataset, [DAY], output)
    before, original_move = files(output), Folder.move
    write_archive(Path(dataset), [ping("only one left", A, "07:00")])

    def move_or_fail(folder, name, new_name):
        if name.startswith("_staging") and "tarde" in new_name:
            raise OSError("blocked")
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    assert get_statuses(
        publish.backfill_endpoint_matrices(spark, dataset, [DAY], output)
    ) == ["failed"]
    assert files(output) == before


@pytest.mark.parametrize("failing", range(4))
def test_failed_rename_rolls_back_earlier_renames(
    spark, tmp_path, monkeypatch, failing
):
    before = {f"{name}.csv": name for name in ("a", "b", "new a", "new b")}
    for name, text in before.items():
        (tmp_path / name).write_text(text)
    folder = Folder(spark, str(tmp_path))
    original_move = Folder.move
    calls = itertools.count()

    def move_or_fail(*args):
        if next(calls) == failing:
            raise OSError("blocked")
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    moves = [("new a.csv", "a.csv"), ("new b.csv", "b.csv")]
    with pytest.raises(OSError, match="blocked"):
        folder.move_all([*folder.setting_aside(["a.csv", "b.csv"]), *moves])
    assert files(str(tmp_path)) == before


def test_failed_write_leaves_published_files_unchanged(spark, golden, output):
    network = municipal_band_od_network(golden)
    write_band_csv(network, [DAY], output, MUNICIPAL_FILES)
    before = sorted(Path(output).iterdir()), get_file_mtimes(output, DAY)
    failing_network = network.withColumn(
        "w", F.raise_error("lost the disk").cast("double")
    )
    with pytest.raises(PySparkException):
        write_band_csv(failing_network, [DAY], output, MUNICIPAL_FILES)
    assert (sorted(Path(output).iterdir()), get_file_mtimes(output, DAY)) == before
    assert_same_rows(
        read_published(spark, output, MUNICIPAL_FILES).drop("tag"), network
    )


def test_rename_never_overwrites_or_fails_silently(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.move("new", "old")
    folder._storage = SimpleNamespace(
        rename=lambda *paths: False, exists=folder._storage.exists
    )
    with pytest.raises(OSError, match="could not be renamed"):
        folder.move("new", "free")
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == ["new", "old"]


def test_tag_with_path_traversal_is_rejected(spark, dataset, output):
    with pytest.raises(ValueError, match="tag"):
        publish.publish_municipal_networks(spark, dataset, [DAY], output, tag="../up")


def test_backfill_continues_after_unreadable_day(
    spark, settings, dataset, output, tmp_path
):
    # Add a deliberately corrupt file next to a valid one in the same day partition.
    Path(dataset, "year=2021/month=01/day=15/torn.parquet").write_bytes(
        b"not Parquet at all"
    )
    days = date_range("2021-01-14", NEXT_DAY)
    with settings({"spark.sql.files.ignoreCorruptFiles": "true"}):
        reports = publish.backfill_endpoint_matrices(spark, dataset, days, output)
    assert get_statuses(reports) == ["missing", "failed", "ok"]
    assert "torn.parquet" in reports[1].error
    baseline_output = str(tmp_path / "alone")
    publish.publish_endpoint_matrices(spark, dataset, [NEXT_DAY], baseline_output)
    assert files(output) == files(baseline_output)


@pytest.mark.parametrize("column", ["caid", "cve_mun"])
def test_day_with_missing_column_is_not_published_as_empty(
    spark, dataset, output, column
):
    file = Path(dataset, "year=2021/month=01/day=16/pings.parquet")
    pq.write_table(pq.ParquetFile(file).read().drop_columns(column), file)
    with pytest.raises(ValueError, match=column):
        publish.publish_municipal_networks(spark, dataset, [DAY, NEXT_DAY], output)
    reports = publish.backfill_endpoint_matrices(
        spark, dataset, [DAY, NEXT_DAY], output
    )
    assert get_statuses(reports) == ["ok", "failed"]
    assert len(files(output)) == 6


def test_resumed_export_matches_uninterrupted_export(
    spark, dataset, output, tmp_path, monkeypatch
):
    baseline_output = str(tmp_path / "unbroken")
    manifest = export_municipal_networks(spark, dataset, baseline_output)
    original_move = Folder.move

    def move_or_interrupt(folder, name, new_name):
        if new_name.endswith("16_Tarde.csv"):
            raise KeyboardInterrupt
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        export_municipal_networks(spark, dataset, output, days_per_step=1)
    assert len(files(output)) == 6
    first_day_mtimes = get_file_mtimes(output, DAY)
    assert_same_rows(export_municipal_networks(spark, dataset, output), manifest)
    assert get_file_mtimes(output, DAY) == first_day_mtimes
    assert files(output) == files(baseline_output)


def test_export_reprocesses_only_stale_days(spark, dataset, output):
    def export_and_count_edges(**options) -> int:
        manifest = export_municipal_networks(spark, dataset, output, **options)
        return sum(file.n_edges for file in manifest.collect())

    assert export_and_count_edges() == 6
    first_day_mtimes = get_file_mtimes(output, DAY)
    write_archive(
        Path(dataset),
        [ping("d", A, "07:00", NEXT_DAY), ping("d", B, "08:00", NEXT_DAY)],
    )
    assert export_and_count_edges() == 7
    assert get_file_mtimes(output, DAY) == first_day_mtimes
    assert export_and_count_edges(dwell=86400) == 0
    assert export_and_count_edges() == 7
    assert read_published(spark, output, MUNICIPAL_FILES).count() == 7


def test_pings_arriving_mid_export_are_included_in_next_run(
    spark, dataset, output, monkeypatch
):
    def publish_then_write_late_pings(*args, **kwargs):
        reports = publish.publish_municipal_networks(*args, **kwargs)
        write_archive(
            Path(dataset), [ping("d", A, 9, NEXT_DAY), ping("d", B, 999, NEXT_DAY)]
        )
        return reports

    with monkeypatch.context() as patch:
        patch.setattr(
            "odflow.jobs.export.publish_municipal_networks",
            publish_then_write_late_pings,
        )
        export_municipal_networks(spark, dataset, output)
    export_municipal_networks(spark, dataset, output)
    assert read_published(spark, output, MUNICIPAL_FILES).count() == 7


def test_requests_read_only_requested_day_partitions(spark, dataset, output):
    # Add a deliberately corrupt file so that reading this partition would fail.
    Path(dataset, "year=2021/month=01/day=16/torn.parquet").write_bytes(
        b"not Parquet at all"
    )
    requests = make_df(
        spark, "window_requests", [(1, "2021-01-15", "06:00-10:00", "valle", 300)]
    )
    zone_list = make_df(spark, "zone_list", [(zone, "valle") for zone in LISTED_ZONES])
    result = serve_requests(
        requests, zone_list, with_date(spark.read.parquet(dataset)), output
    )
    assert result.edges.count() == 3


def test_requests_with_same_file_name_do_not_collide(spark, golden, output):
    zone_list = make_df(spark, "zone_list", [(zone, "valle") for zone in LISTED_ZONES])
    requests = [
        (1, "2021-01-15", "06:00-10:00", "valle", 300, "x"),
        (2, "2021-01-15", "06:00-10:00", "valle", 86400, "x"),
        (3, "2021-01-15", "06:00-10:00", "valle", 300, "../../up"),
        (4, "2021-01-15", "10:00-06:00", "valle", 300, "x"),
        (5, "2021-01-16", "06:00-10:00", "valle", 300, "x"),
    ]
    result = serve_requests(
        make_df(spark, "window_requests", requests), zone_list, golden, output
    )
    statuses = [status for _, status in rows_of(result.report, "request_id", "status")]
    assert statuses == ["ok", "ok", "suffix_dropped", "bad_window", "no_devices"]
    name = "od_cvegeo_2021_01_15_06_00_10_00.csv"
    expected_csv = f"{HEADER}{A},{B},500000.0\n{B},{A},250000.0\n{B},{C},500000.0\n"
    assert files(output) == {
        f"request_1/x_{name}": expected_csv,
        f"request_2/x_{name}": HEADER,
        f"request_3/{name}": expected_csv,
    }


def test_import_parses_tag_date_and_band_from_file_names(spark, tmp_path):
    folder = tmp_path / "published"
    folder.mkdir()
    for name, lines in {
        "plan vial+100%_2020_01_01_od_cvegeo_2021_01_15_Mañana.csv": "01,02,1.5\n",
        "od_cvegeo_2021_01_16_Noche.csv": "03,04,2e-3\n",
        "od_cvegeo_2021_01_16_Tarde.csv": "",
        "od_cvegeo_2021_02_30_Tarde.csv": "05,06,1\n",
        "od_cvegeo_2021_01_16_06_00_10_00.csv": "07,08,1\n",
        "notes.csv": "not,a,network\n",
    }.items():
        (folder / name).write_text(HEADER + lines)
    assert rows_of(
        import_published(spark, str(folder), ZONE_FILES, str(tmp_path / "table"))
    ) == [
        (None, NEXT_DAY, "Noche", "03", "04", 0.002),
        ("plan vial+100%_2020_01_01", DAY, "Mañana", "01", "02", 1.5),
    ]
    windows = read_published(spark, str(folder), WINDOW_FILES)
    assert rows_of(windows) == [(None, NEXT_DAY, "06:00-10:00", "07", "08", 1.0)]


def test_zone_keys_are_read_as_strings_regardless_of_other_columns(spark, tmp_path):
    path = tmp_path / "zones.csv"
    lines = [
        "CVEGEO,note",
        f'{A},"two\r\nlines, ""quoted"""',
        f"{A},again",
        ",blank",
        f" {B},",
    ]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert rows_of(load_zone_list(spark, str(path))) == [(f" {B}",), (A,)]


@pytest.mark.parametrize(
    "content", ["", "CVEGEO\n", 'CVEGEO,note\n"",x\n', f"cvegeo\n{A}\n"]
)
def test_zone_list_without_keys_is_rejected(spark, tmp_path, content):
    path = tmp_path / "zones.csv"
    path.write_text(content)
    with pytest.raises(ValueError, match="zone list"):
        load_zone_list(spark, str(path))
