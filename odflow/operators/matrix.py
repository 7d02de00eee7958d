"""Build dense matrices, including zero cells.

A slice with n municipalities has n * n cells, nearly all of them zero. Only the non-zero cells are
shuffled: the zeros are generated last, by the tasks that write or consume them. Intermediate
arrays hold one element per municipality, regardless of the number of pings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.pings import SLICE_KEYS, decode_zone_ids
from odflow.operators.skew import spread
from odflow.workspace import checkpoint

# Maximum number of tasks across which the rows of one matrix are distributed.
SOURCE_BUCKETS = 64


def observed_zones(banded: DataFrame) -> DataFrame:
    """Return the distinct zones with a ping in each slice, including those only passed through."""
    return decode_zone_ids(banded.select(*SLICE_KEYS, "zone").distinct(), ["zone"])


def sparse_rows(
    zones: DataFrame, flows: DataFrame, keys: Sequence[str] = SLICE_KEYS
) -> DataFrame:
    """Return one row per matrix row: a `source` and its non-zero `cells` as (target, peso)."""
    sources = zones.withColumnRenamed("zone", "source")
    cells = flows.select(*keys, "source", F.struct("target", "peso").alias("cell"))
    return (
        cells.unionByName(sources, allowMissingColumns=True)
        .groupBy(*keys, "source")
        .agg(F.collect_list("cell").alias("cells"))
    )


def _with_targets(sources: DataFrame) -> DataFrame:
    """Bucket the matrix rows by source hash and join each bucket to its slice's `targets` list."""
    slices = sources.groupBy(*SLICE_KEYS).agg(F.collect_list("source").alias("targets"))
    replicated_targets = slices.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_BUCKETS - 1)))
    )
    bucketed_sources = sources.withColumn(
        "lane", F.pmod(F.hash("source"), F.lit(SOURCE_BUCKETS))
    )
    keys = [*SLICE_KEYS, "lane"]
    return (
        spread(bucketed_sources, *keys)
        .join(spread(replicated_targets, *keys), keys)
        .drop("lane")
    )


def zone_pairs(zones: DataFrame) -> DataFrame:
    """Return every (source, target) pair in each slice's matrix, including the diagonal."""
    sources = _with_targets(zones.withColumnRenamed("zone", "source"))
    return sources.select(*SLICE_KEYS, "source", F.explode("targets").alias("target"))


def densify_rows(rows: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Expand `sparse_rows` to one (source, target, peso) row per element of `targets`."""
    nonzero_targets = F.col("cells.target")
    targets = F.concat(
        nonzero_targets, F.array_except("targets", nonzero_targets)
    ).alias("target")
    cells = F.arrays_zip(targets, F.col("cells.peso").alias("peso"))
    return rows.select(*keys, "source", F.inline(cells)).fillna(0, "peso")


def densify_matrix(rows: DataFrame) -> DataFrame:
    """Expand `sparse_rows` to each slice's full square matrix, using multiple tasks per slice."""
    return densify_rows(_with_targets(checkpoint(rows)))


def repartition_by_slice(
    df: DataFrame, days: Sequence[dt.date], n_bands: int
) -> DataFrame:
    """Number the slices of `days` as `slice_no` and assign whole slices to partitions round-robin.

    Unlike hash partitioning, this never puts two slices in one task while a core is idle. Slices
    are numbered band by band so that high-volume bands are spread evenly across tasks.
    """
    epoch_days = F.lit([(day - dt.date(1970, 1, 1)).days for day in days]).cast(
        "array<int>"
    )
    slice_no = F.col("band_no") * len(days) + F.array_position(
        epoch_days, F.unix_date("date")
    )
    n_partitions = min(
        max(1, len(days) * n_bands), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.withColumn("slice_no", slice_no.cast("int")).repartitionById(
        n_partitions, "slice_no"
    )


def densify_slices(partitioned_rows: DataFrame) -> DataFrame:
    """Expand sparse rows like `densify_matrix`, for input from `repartition_by_slice`.

    The cells are generated in the task that will write them.
    """
    sorted_rows = partitioned_rows.sortWithinPartitions(
        *SLICE_KEYS, "slice_no", "source"
    )
    targets = F.collect_list("source").over(Window.partitionBy(*SLICE_KEYS, "slice_no"))
    return densify_rows(sorted_rows.withColumn("targets", targets))
