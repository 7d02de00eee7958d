"""Start streaming queries on a folder of incoming ping files, and replay stored pings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.filesystem import Folder
from odflow.functions.clock import DAY, midnight
from odflow.sinks.archive import PING_WRITE_OPTIONS
from odflow.sources.tables import PING_SCHEMA, partition_date
from odflow.workspace import make_scratch_path


def read_ping_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in `input_dir` as a stream."""
    reader = spark.readStream.schema(PING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def _claim_store(store: Folder, job_key: str) -> None:
    """Mark `store` as owned by `job_key`, raising `ValueError` if it has a different owner."""
    markers = store.glob("job=*")
    if markers and markers != [f"job={job_key}"]:
        raise ValueError(
            f"{store.path} was started with {markers[0]}; give {job_key} a store of its own"
        )
    store.create(f"job={job_key}")


def start_foreach_batch(
    stream: DataFrame,
    store: str,
    job_key: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval. If None, the query processes the available data and stops.

    Spark retries an interrupted batch with the same rows and ID, so `process_batch` must be
    idempotent. `job_key` identifies the job and every setting that its stored tables depend on,
    because resuming with different settings would mix incompatible counts.
    """
    _claim_store(Folder(stream.sparkSession, store), job_key)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store}/checkpoint")


def replay(
    pings: DataFrame, start_query: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Run a streaming job over stored pings and return the path of its store in the workspace.

    The pings are delivered unchanged in two parts, split by event time at midday about halfway
    through their date range. The job stops after the first part and resumes from its checkpoint.
    """
    spark = pings.sparkSession
    scratch_dir = make_scratch_path(spark, "replay")
    input_dir = f"{scratch_dir}/inbox"
    store = f"{scratch_dir}/store"
    mean_day_start = pings.agg(F.avg(midnight(partition_date()))).first()[0] or 0
    before_cutoff = F.col("utc_timestamp") < int(mean_day_start // DAY * DAY + DAY // 2)
    for predicate in (before_cutoff, ~before_cutoff):
        pings.filter(predicate).write.options(**PING_WRITE_OPTIONS).parquet(
            input_dir, mode="append"
        )
        start_query(read_ping_stream(spark, input_dir), store).awaitTermination()
    return store
