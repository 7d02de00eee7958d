"""Census zone embeddings, in which zones with similar roles in travel have similar vectors.

As with word embeddings, a zone is described by its contexts: the zones visited shortly before and
after it. Visit sequences are aggregated into a zone-context co-occurrence matrix, which is
factorised with implicit-feedback ALS. Training cost therefore scales with zones, not pings.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.arrays import array_sum
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS
from odflow.graph.edges import symmetrise_edges
from odflow.operators.pings import drop_anonymous, zone_tracks
from odflow.operators.skew import measure_skew
from odflow.operators.transitions import changes_zone, consecutive_visits
from odflow.workspace import checkpoint

ID_BUCKETS = 64
# ALS alpha: the extra weight of an observed context relative to an unobserved one.
CONFIDENCE = 20.0
REGULARISATION = 0.5


def zone_contexts(pings: DataFrame) -> DataFrame:
    """Count the devices that visit `target` within two visits of `source` on the same day.

    Counting distinct devices rather than occurrences stops one shared id from biasing the vectors.
    """
    cooccurrences = (
        consecutive_visits(zone_tracks(drop_anonymous(pings)), measure_skew(pings))
        .select(
            *DEVICE_FINGERPRINT_COLUMNS,
            "source",
            F.explode(F.array("via", "target")).alias("target"),
        )
        .filter(changes_zone())
    )
    pairs = cooccurrences.groupBy(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return symmetrise_edges(
        pairs.agg(F.count_distinct(*DEVICE_FINGERPRINT_COLUMNS).alias("n"))
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return array_sum(F.zip_with(a, b, lambda x, y: x * y))


def zone_embeddings(
    pings: DataFrame, dimensions: int = 16, iterations: int = 8, seed: int = 0
) -> DataFrame:
    """Return a unit-length `embedding` for every zone that a device enters or leaves.

    `n_contexts` is the number of distinct context zones and indicates how reliable the vector is.
    """
    contexts = checkpoint(zone_contexts(pings))
    # ALS needs integer ids. Numbering within hash buckets gives unique ids without a global sort.
    bucket = F.pmod(F.hash("cvegeo"), F.lit(ID_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("cvegeo"))
    zones = contexts.groupBy(F.col("source").alias("cvegeo")).agg(
        F.count("*").alias("n_contexts")
    )
    zones = checkpoint(zones.withColumn("id", row_number * ID_BUCKETS + bucket))
    if zones.isEmpty():
        return zones.drop("id").withColumn("embedding", F.array().cast("array<double>"))

    zone_ids = zones.drop("n_contexts")
    ratings = (
        contexts.join(zone_ids.toDF("source", "user"), "source")
        .join(zone_ids.toDF("target", "item"), "target")
        .select("user", "item", F.log1p("n").alias("rating"))
    )
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        regParam=REGULARISATION,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        seed=seed,
    ).setNumBlocks(max(2, contexts.rdd.getNumPartitions()))
    unit_vector = F.transform(
        "vector", lambda x: F.coalesce(F.try_divide(x, "length"), x)
    )
    return (
        zones.join(checkpoint(als.fit(ratings).userFactors), "id")
        .withColumn("vector", F.col("features").cast("array<double>"))
        .withColumn("length", F.sqrt(_dot("vector", "vector")))
        .select("cvegeo", "n_contexts", unit_vector.alias("embedding"))
    )


def similar_zones(embeddings: DataFrame, cvegeo: str, k: int = 10) -> DataFrame:
    """Return the `k` nearest neighbours of `cvegeo` by the cosine `similarity` of embeddings."""
    query_vector = (
        embeddings.filter(F.col("cvegeo") == cvegeo).select("embedding").scalar()
    )
    return (
        embeddings.filter(F.col("cvegeo") != cvegeo)
        .withColumn("wanted", query_vector)
        .select("cvegeo", _dot("embedding", "wanted").alias("similarity"))
        .dropna()
        .orderBy(F.desc("similarity"), "cvegeo")
        .limit(k)
    )
