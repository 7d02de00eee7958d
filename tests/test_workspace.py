"""Test that intermediate results use the shared folder and a run deletes only its own files."""

from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from odflow.workspace import (
    checkpoint,
    checkpoint_and_release,
    make_scratch_path,
    get_shared_folder,
    step_tables,
    run_with_static_plans,
)


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert make_scratch_path(spark, "trial").startswith(shared_dir)
    assert make_scratch_path(spark, "trial") != make_scratch_path(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


def test_step_tables_cleanup_deletes_only_its_own_files(spark):
    shared_dir = Path(get_shared_folder(spark))
    (shared_dir / "someone else's").write_text("kept")
    existing_paths = set(shared_dir.iterdir())
    with step_tables(spark) as materialize:
        assert materialize(spark.range(5)).count() == 5
        [scratch_dir] = set(shared_dir.iterdir()) - existing_paths
        assert list(scratch_dir.rglob("*.parquet"))
    assert set(shared_dir.iterdir()) == existing_paths


def test_static_planning_does_not_modify_caller_session(spark):
    config_keys = ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]

    def check_config_and_sum(df):
        assert [df.sparkSession.conf.get(key) for key in config_keys] == ["false", "1"]
        assert [spark.conf.get(key) for key in config_keys] == ["true", "8"]
        return df.selectExpr("sum(id) as total")

    result_df = run_with_static_plans(spark.range(5), check_config_and_sum)
    assert result_df.sparkSession is spark
    assert result_df.first().total == 10


def test_checkpointed_rows_remain_readable_after_shuffle_cleanup(spark):
    counts_df = spark.range(100).selectExpr("id % 3 as key").groupBy("key").count()
    assert sorted(checkpoint_and_release(counts_df).collect()) == [
        (0, 34),
        (1, 33),
        (2, 33),
    ]
