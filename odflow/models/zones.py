"""Clustering and land-use classification of census zones from device visit patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.arrays import array_sum
from odflow.functions.clock import BANDS, is_weekend
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.operators.pings import (
    SLICE_KEYS,
    assign_band,
    drop_anonymous,
    with_band,
    zone_tracks,
)
from odflow.workspace import checkpoint

# A period is a band, or the time outside all bands, on a weekday or a weekend day.
N_PERIODS = 2 * (len(BANDS) + 1)
# Upper bound on a zone's effective visit count, since repeat visits are not independent.
MAX_EVIDENCE = 25
# Quantisation step for scaled visit counts. Its multiples sum exactly in double precision.
EVIDENCE_STEP = 2**-10


def zone_visit_profiles(pings: DataFrame) -> DataFrame:
    """Return each zone's `n_visits` (distinct devices per date and band) and `profile` by band."""
    tracks = with_device(assign_band(zone_tracks(drop_anonymous(pings))))
    band_shares = (
        F.count_if(F.col("band_no") == i + 1) / F.count("*") for i in range(len(BANDS))
    )
    return (
        tracks.select(*DEVICE_FINGERPRINT_COLUMNS, "zone", *SLICE_KEYS)
        .distinct()
        .groupBy(F.col("zone").alias("cvegeo"))
        .agg(F.count("*").alias("n_visits"), F.array(*band_shares).alias("profile"))
    )


def zone_rhythm_clusters(pings: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Group zones into `k` clusters by visit profile, using k-means weighted by visit count."""
    zones = checkpoint(
        zone_visit_profiles(pings).withColumn("features", array_to_vector("profile"))
    )
    if zones.select("profile").distinct().count() < 2:
        return zones.select("cvegeo", "n_visits", F.lit(0).alias("cluster"))
    kmeans = KMeans(
        k=k, weightCol="n_visits", predictionCol="cluster", maxIter=100, seed=seed
    )
    return kmeans.fit(zones).transform(zones).select("cvegeo", "n_visits", "cluster")


def classify_land_use(pings: DataFrame, census_zones: DataFrame) -> DataFrame:
    """Return the `predicted` and known land use of every catalogued zone with pings.

    The model is multinomial naive Bayes over a zone's visits per period. Its statistics are sums,
    so subtracting a labelled zone's visits from its class gives an exact leave-one-out prediction.
    Agreement with the known labels therefore measures accuracy without label leakage. Visit counts
    of high-traffic zones are scaled down so that no single zone dominates its class.
    """
    period = F.coalesce("band_no", F.lit(0)) * 2 + is_weekend().cast("int")
    visits = F.array(*(F.count_if(F.col("period") == p) for p in range(N_PERIODS)))
    scale = MAX_EVIDENCE / (MAX_EVIDENCE + F.col("n_visits"))
    scaled_visits = F.transform(
        "visits", lambda n: F.rint(n * scale / EVIDENCE_STEP) * EVIDENCE_STEP
    )
    zones = checkpoint(
        with_device(with_band(zone_tracks(pings)))
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS, "zone", "date", period.alias("period"))
        .count()
        .groupBy(F.col("zone").alias("cvegeo"))
        .agg(
            F.sum("count").alias("n_pings"),
            F.count("*").alias("n_visits"),
            visits.alias("visits"),
        )
        .withColumn("visits", scaled_visits)
        .join(census_zones.select("cvegeo", "land_use"), "cvegeo")
    )
    class_visits = F.array(*(F.sum(F.col("visits")[p]) for p in range(N_PERIODS)))
    class_stats = (
        zones.dropna(subset="land_use")
        .groupBy(F.col("land_use").alias("label"))
        .agg(F.count("*").alias("members"), class_visits.alias("class_visits"))
    )

    in_class = F.col("label").eqNullSafe(F.col("land_use")).cast("int")
    class_size = F.col("members") - in_class
    smoothed_counts = F.zip_with(
        "class_visits", "visits", lambda total, n: total - in_class * n + 1.0
    )
    log_terms = F.zip_with(
        "visits", "others", lambda n, class_n: n * F.ln(class_n / F.col("total"))
    )
    score = F.when(class_size > 0, F.ln(class_size) + array_sum(log_terms))
    best_label = F.max(F.when(score.isNotNull(), F.struct(score, "label")))["label"]
    return (
        zones.withColumn(
            "classes", class_stats.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select(*zones.columns, F.inline_outer("classes"))
        .withColumn("others", smoothed_counts)
        .withColumn("total", array_sum(F.col("others")))
        .groupBy("cvegeo", "n_pings", "land_use")
        .agg(best_label.alias("predicted"))
    )
