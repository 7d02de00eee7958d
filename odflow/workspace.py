"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from odflow.filesystem import Folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster must name one, since
    its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="odflow-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, logging it so that it can be found later."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing to %s", path)
    return path


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and truncate its lineage."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately delete its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so a job with several large
    phases would need enough disk space for all of them at once.
    """
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that truncates lineage by writing a temporary table, deleted on exit.

    Iterative self-joins need this rather than `checkpoint`. A checkpoint keeps Spark's size
    estimate, which such joins square on every iteration; a table reports its actual size.
    """
    shared_dir = Folder(spark, get_shared_folder(spark))
    with shared_dir.staging() as staging:

        def materialize(df: DataFrame) -> DataFrame:
            path = shared_dir / f"{staging}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def run_with_static_plans(
    df: DataFrame, loop_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `loop_fn(df)` with AQE disabled and shuffles sized to `df`, and checkpoint the result.

    A loop over a table of known size gains nothing from adaptive execution, which would replan a
    long chain of stages after each one. The loop runs in an isolated session and exchanges its input
    and result through Parquet tables, so the caller's configuration is never modified.
    """
    spark = df.sparkSession
    shared_dir = Folder(spark, get_shared_folder(spark))
    with shared_dir.staging() as staging:

        def copy_to_session(
            source_df: DataFrame, session: SparkSession, name: str
        ) -> DataFrame:
            source_df.write.parquet(shared_dir / f"{staging}/{name}")
            return session.read.schema(source_df.schema).parquet(
                shared_dir / f"{staging}/{name}"
            )

        loop_session = spark.newSession()
        for key, value in spark.conf.getAll.items() - loop_session.conf.getAll.items():
            loop_session.conf.set(key, value)
        df = copy_to_session(df, loop_session, "input")
        n_rows = df.count()
        n_cores = min(
            math.ceil(n_rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(
                max(1, n_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK))
            ),
            # Lets structurally identical stages reuse their compiled code.
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.constraintPropagation.enabled": "false",
        }
        for key, value in overrides.items():
            loop_session.conf.set(key, value)
        _ensure_checkpoint_dir(spark)
        return checkpoint(copy_to_session(loop_fn(checkpoint(df)), spark, "result"))
