"""Activity centre analysis: zone catchments and hotspot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.analytics.residents import at_night
from odflow.functions.clock import explode_bands
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.functions.geo import great_circle_km
from odflow.operators.pings import assign_band, drop_anonymous, filter_zones
from odflow.operators.proximity import join_nearby
from odflow.operators.quantiles import exact_percentiles
from odflow.operators.skew import broadcast_if_small
from odflow.workspace import checkpoint


def _filter_catalogued_pings(pings: DataFrame, census_zones: DataFrame) -> DataFrame:
    return with_device(filter_zones(drop_anonymous(pings), census_zones))


def zone_catchments(pings: DataFrame, census_zones: DataFrame) -> DataFrame:
    """Return `n_visitors`, `n_home_zones` and distance from home (`p50_km`, `p90_km`) per zone.

    A device's home is the catalogued zone where it spends the most nights. It counts as a visitor
    in any other catalogued zone where it has a ping. Distances are between zone centres.
    """
    n_nights = F.count_distinct(F.when(at_night(), F.col("date"))).alias("n_nights")
    device_zones_df = (
        _filter_catalogued_pings(pings, census_zones)
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS, "cvegeo")
        .agg(n_nights)
    )
    # Each device's window has at most one row per catalogued zone, regardless of its ping count.
    home_zone = F.min(
        F.when(F.col("n_nights") > 0, F.struct(-F.col("n_nights"), "cvegeo"))
    )
    visits_df = device_zones_df.withColumn(
        "home",
        home_zone.over(Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS))["cvegeo"],
    )
    flows_df = visits_df.filter("home != cvegeo").groupBy("cvegeo", "home").count()

    centres_df = broadcast_if_small(
        census_zones.select("cvegeo", "latitude", "longitude")
    )
    home_centres_df = centres_df.toDF("home", "home_lat", "home_lon")
    enriched_df = flows_df.join(centres_df, "cvegeo").join(home_centres_df, "home")
    km = great_circle_km("latitude", "longitude", "home_lat", "home_lon")
    percentiles_df = exact_percentiles(
        enriched_df, ["cvegeo"], km, {"p50_km": 50, "p90_km": 90}, F.col("count")
    )
    totals_df = enriched_df.groupBy("cvegeo").agg(
        F.sum("count").alias("n_visitors"), F.count("*").alias("n_home_zones")
    )
    return totals_df.join(percentiles_df.drop("n"), "cvegeo")


def activity_hotspots(
    pings: DataFrame, census_zones: DataFrame, radius_km: float = 2
) -> DataFrame:
    """Compute a hotspot score for each time band and catalogued zone.

    `n_visits` counts a zone's device-days. `near_visits` sums it over the `n_near` zones with
    centres within `radius_km`, including the zone itself. `z_score` is the Getis-Ord Gi* statistic,
    or null if all zones are neighbours or all have the same visit count.
    """
    keys = ["band_no", "cvegeo"]
    banded_df = assign_band(_filter_catalogued_pings(pings, census_zones))
    counts_df = banded_df.groupBy(*keys).agg(
        F.count_distinct(*DEVICE_FINGERPRINT_COLUMNS, "date").alias("n_visits")
    )
    visits_df = checkpoint(
        census_zones.select(explode_bands(), "cvegeo")
        .join(counts_df, keys, "left")
        .fillna(0)
    )
    centres_df = census_zones.select("cvegeo", "latitude", "longitude")
    neighbourhoods_df = (
        join_nearby(centres_df, centres_df, radius_km)
        .join(visits_df.withColumnRenamed("cvegeo", "other_cvegeo"), "other_cvegeo")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_near"), F.sum("n_visits").alias("near_visits"))
    )
    # Use decimals for exact sums, so that zero variance is detected reliably.
    decimal_visits = F.col("n_visits").cast("decimal(18, 0)")
    band_stats_df = visits_df.groupBy("band_no").agg(
        F.count("*").alias("n"),
        F.sum(decimal_visits).alias("total"),
        F.sum(decimal_visits * decimal_visits).alias("squares"),
    )
    n = F.col("n")
    k = F.col("n_near")
    total = F.col("total")
    scaled_variance = (n * F.col("squares") - total * total).cast("double")
    numerator = (n * F.col("near_visits").cast("decimal(19, 0)") - k * total).cast(
        "double"
    )
    z_score = F.when(
        (k < n) & (scaled_variance > 0),
        numerator / F.sqrt(scaled_variance * k * (n - k) / (n - 1)),
    )
    # Safe to broadcast: `band_stats_df` has one row per band.
    joined_df = visits_df.join(neighbourhoods_df, keys).join(
        F.broadcast(band_stats_df), "band_no"
    )
    return joined_df.select(
        *keys, "n_visits", "n_near", "near_visits", z_score.alias("z_score")
    )
