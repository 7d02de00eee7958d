"""Device panel analysis: activity profiling, cohort retention and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.draws import uniform_draw
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.operators.pings import (
    drop_anonymous,
    located_device_tracks,
    municipal_tracks,
)
from odflow.operators.quantiles import exact_percentiles
from odflow.sinks.archive import create_archive
from odflow.sources.tables import with_date
from odflow.workspace import checkpoint


def device_activity_screen(pings: DataFrame, factor: int = 20) -> DataFrame:
    """Profile each device id and flag those too active to be a single person's handset.

    An id is `suspect` if its peak daily ping count exceeds `factor` times the median across all
    device-days. `n_conflicts` counts the timestamps at which it appears in multiple municipalities.
    """
    tracks_df = municipal_tracks(drop_anonymous(pings))
    daily_counts_df = tracks_df.groupBy("caid", "date").agg(F.count("*").alias("n"))
    activity_df = daily_counts_df.groupBy("caid").agg(
        F.sum("n").alias("n_pings"),
        F.count("*").alias("n_dates"),
        F.max("n").alias("max_daily_pings"),
    )
    located_df = with_device(located_device_tracks(pings))
    municipality_counts_df = located_df.groupBy(*DEVICE_FINGERPRINT_COLUMNS).agg(
        F.count_distinct("zone").alias("n_municipalities")
    )
    conflicts_df = (
        located_df.groupBy(*DEVICE_FINGERPRINT_COLUMNS, "utc_timestamp")
        .agg((F.min("zone") != F.max("zone")).alias("conflict"))
        .filter("conflict")
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("n_conflicts"))
    )
    # The median sorts only distinct daily counts, of which there are at most sqrt(2N) for N pings.
    median = (
        exact_percentiles(daily_counts_df, [], F.col("n"), {"median": 50})
        .select("median")
        .scalar()
    )
    return (
        with_device(activity_df)
        .join(municipality_counts_df, list(DEVICE_FINGERPRINT_COLUMNS), "left")
        .join(conflicts_df, list(DEVICE_FINGERPRINT_COLUMNS), "left")
        .fillna(0, ["n_municipalities", "n_conflicts"])
        .select(
            "caid",
            "n_pings",
            "n_dates",
            "n_municipalities",
            "n_conflicts",
            "max_daily_pings",
        )
        .withColumn("suspect", F.col("max_daily_pings") > factor * median)
    )


def panel_retention(pings: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of devices grouped by first-seen date.

    `n_active` counts devices seen on a given day, and `n_remaining` those seen on or after it. Each
    cohort has a row for every day through the last date in `pings`, even days with no activity.
    """
    device_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS)
    activity_df = checkpoint(
        with_device(drop_anonymous(pings))
        .select(*DEVICE_FINGERPRINT_COLUMNS, "date")
        .distinct()
        .withColumn("cohort_date", F.min("date").over(device_window))
        .withColumn("is_last", F.col("date") == F.max("date").over(device_window))
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("n_active"), F.count_if("is_last").alias("n_leaving"))
    )
    date_spine_df = (
        activity_df.filter("days_since = 0")
        .withColumn(
            "horizon", F.datediff(pings.agg(F.max("date")).scalar(), "cohort_date")
        )
        .select(
            "cohort_date",
            F.explode(F.sequence(F.lit(0), "horizon")).alias("days_since"),
        )
    )
    cohort_window = Window.partitionBy("cohort_date")
    return (
        date_spine_df.join(activity_df, date_spine_df.columns, "left")
        .fillna(0)
        .select(
            *date_spine_df.columns,
            F.sum("n_leaving").over(cohort_window).alias("cohort_size"),
            "n_active",
            F.sum("n_leaving")
            .over(cohort_window.orderBy(F.desc("days_since")))
            .alias("n_remaining"),
        )
    )


def sample_devices(
    pings: DataFrame, fraction: float = 0.1, seed: str = "panel"
) -> DataFrame:
    """Sample approximately `fraction` of the devices and return all their pings.

    Selection depends only on the id and the seed, so it is stable across days and reruns, and a
    smaller sample is a subset of a larger one.
    """
    return drop_anonymous(pings).filter(
        uniform_draw(F.lit(seed), F.col("caid")) < fraction
    )


def write_device_sample(
    pings: DataFrame, root: str, fraction: float = 0.1
) -> DataFrame:
    """Write `sample_devices` to a new archive and return ping and date counts per device."""
    if not 0 < fraction <= 1:
        raise ValueError("the share of devices must be above 0 and at most 1")
    create_archive(sample_devices(pings, fraction), root)
    sample_df = with_date(pings.sparkSession.read.schema(pings.schema).parquet(root))
    return sample_df.groupBy("caid").agg(
        F.count("*").alias("n_pings"), F.count_distinct("date").alias("n_dates")
    )
