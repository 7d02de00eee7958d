"""Pseudonymisation and re-identification risk metrics for device-level data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.draws import conceal_secret, keyed_digest
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.functions.keys import municipality_key
from odflow.operators.pings import drop_anonymous
from odflow.sinks.archive import replace_days
from odflow.sources.tables import DAY_COLUMNS, partition_date

SHARED_COLUMNS = ("utc_timestamp", "cve_ent", "cve_mun", "cvegeo", *DAY_COLUMNS)
# A pseudonym is a prefix that cannot occur in a hex id, followed by 128 hex-encoded bits.
PSEUDONYM_MARK, PSEUDONYM_DIGITS = "p-", 32
SMALL_ANONYMITY_SET_SIZE = 5


def pseudonymise(pings: DataFrame, secret: str) -> DataFrame:
    """Replace `caid` with a pseudonym that rotates daily, keeping only the columns networks need.

    The pseudonym depends only on `secret`, the original id and the partition date, so daily
    networks are unchanged. Null ids stay null.
    """
    digest = keyed_digest(
        conceal_secret(pings.sparkSession, secret), partition_date(), F.col("caid")
    )
    pseudonym = F.concat(
        F.lit(PSEUDONYM_MARK), F.substring(digest, 1, PSEUDONYM_DIGITS)
    )
    return pings.select(
        F.when(F.col("caid").isNotNull(), pseudonym).alias("caid"), *SHARED_COLUMNS
    )


def write_pseudonymised(pings: DataFrame, secret: str, output_path: str) -> None:
    """Pseudonymise the pings and overwrite their day partitions in the archive at `output_path`."""
    replace_days(pseudonymise(pings, secret), output_path)


def reidentification_risk(pings: DataFrame, most_places: int = 4) -> DataFrame:
    """Measure the k-anonymity of devices' top locations, per `level` and `n_places`.

    A device's signature is its top `n_places` zones or municipalities, ordered by distinct dates
    visited. Its anonymity set is all devices with exactly that signature. `n_unique` counts devices
    in sets of size one, `n_below_five` counts those in sets smaller than five, and `median_crowd`
    is the lower median set size over all `n_devices`.
    """
    levels = F.create_map(
        F.lit("zone"), F.col("cvegeo"), F.lit("municipality"), municipality_key()
    )
    visits_df = with_device(drop_anonymous(pings)).select(
        *DEVICE_FINGERPRINT_COLUMNS, "date", F.explode(levels).alias("level", "place")
    )
    grouped_visits = visits_df.dropna(subset="place").groupBy(
        *DEVICE_FINGERPRINT_COLUMNS, "level", "place"
    )
    rank_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS, "level").orderBy(
        F.desc("n_dates"), "place"
    )
    signatures_df = (
        grouped_visits.agg(F.count_distinct("date").alias("n_dates"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= most_places)
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS, "level")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "place")))["place"].alias(
                "usual"
            )
        )
        .withColumn("n_places", F.explode(F.sequence(F.lit(1), F.lit(most_places))))
    )
    keys = ["level", "n_places"]
    set_size = F.col("crowd")
    n_devices = F.col("devices")
    anonymity_sets = signatures_df.groupBy(*keys, F.slice("usual", 1, "n_places"))
    # N devices produce at most sqrt(2N) distinct set sizes, so the window below stays small.
    sets_by_size = anonymity_sets.agg(F.count("*").alias("crowd")).groupBy(
        *keys, set_size
    )
    window = Window.partitionBy(*keys)
    at_or_above_median = 2 * F.sum(n_devices).over(window.orderBy(set_size)) >= F.sum(
        n_devices
    ).over(window)
    return (
        sets_by_size.agg(F.sum(set_size).alias("devices"))
        .withColumn("past_half", at_or_above_median)
        .groupBy(*keys)
        .agg(
            F.sum(n_devices).alias("n_devices"),
            F.sum(F.when(set_size == 1, n_devices).otherwise(0)).alias("n_unique"),
            F.sum(
                F.when(set_size < SMALL_ANONYMITY_SET_SIZE, n_devices).otherwise(0)
            ).alias("n_below_five"),
            F.min(F.when(F.col("past_half"), set_size)).alias("median_crowd"),
        )
    )
