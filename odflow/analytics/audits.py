"""Data quality checks for the join keys used to build networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.keys import municipality_key, municipality_key_unpadded
from odflow.operators.pings import filter_zones
from odflow.sources.zone_list import drop_empty_zone_keys


def audit_zone_list(
    zone_list: DataFrame, census_zones: DataFrame, pings: DataFrame
) -> DataFrame:
    """Return the entry count, catalogue membership and traffic for each key in `zone_list`.

    Keys are matched exactly, so a typo silently drops data from a network. Such a key is reported
    here as missing from the catalogue, with zero pings.
    """
    entries_df = (
        drop_empty_zone_keys(zone_list)
        .groupBy("cvegeo")
        .agg(F.count("*").alias("n_entries"))
    )
    catalogue_df = census_zones.select("cvegeo", F.lit(True).alias("in_catalogue"))
    traffic_df = (
        filter_zones(pings, zone_list)
        .groupBy("cvegeo")
        .agg(
            F.count("*").alias("n_pings"),
            F.count_distinct("caid").alias("n_devices"),
            F.count_distinct("date").alias("n_dates"),
        )
    )
    audit_df = entries_df.join(catalogue_df, "cvegeo", "left").join(
        traffic_df, "cvegeo", "left"
    )
    return audit_df.fillna(0).fillna(False)


def municipality_key_crosswalk(
    pings: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return the current key, legacy unpadded key and name of each municipality in `pings`."""
    ping_counts_df = (
        pings.dropna(subset=["cve_ent", "cve_mun"])
        .groupBy("cve_ent", "cve_mun")
        .agg(F.count("*").alias("n_pings"))
        .withColumn("cve_mun_full", municipality_key())
        .withColumn("legacy_key", municipality_key_unpadded())
    )
    return ping_counts_df.join(municipalities, "cve_mun_full", "left").select(
        "cve_ent", "cve_mun", "cve_mun_full", "legacy_key", "nom_mun", "n_pings"
    )
