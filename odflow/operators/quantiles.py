"""Exact quantiles for low-cardinality values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    weight: Column | int = 1,
) -> DataFrame:
    """Compute, per `keys`, the count `n` and each percentile p at nearest rank ceil(n * p / 100).

    Rows are first aggregated into a histogram, so a group's size is bounded by its number of
    distinct values (such as the seconds in a day), regardless of its row count. Each row is counted
    `weight` times.
    """
    histogram = df.groupBy(*keys, value.alias("_value")).agg(
        F.sum(F.lit(weight)).alias("_n")
    )
    window = Window.partitionBy(*keys).orderBy("_value")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {"_rank": F.sum("_n").over(window), "n": F.sum("_n").over(unbounded_window)}
    )
    percentile_cols = (
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("n") * percent, F.col("_value"))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *percentile_cols)
