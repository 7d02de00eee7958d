"""Zone lists: manually maintained CSV files that define the census zones a study covers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_HEADER = "CVEGEO"

# Spreadsheet-style CSV: quotes are doubled, fields may span lines and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def drop_empty_zone_keys(zone_list: DataFrame) -> DataFrame:
    """Drop rows whose `cvegeo` is null or empty."""
    return zone_list.filter(F.col("cvegeo") != "")


def get_distinct_zones(zone_list: DataFrame) -> DataFrame:
    """Return the distinct non-empty `cvegeo` keys."""
    return drop_empty_zone_keys(zone_list).select("cvegeo").distinct()


def index_zones(zone_list: DataFrame) -> DataFrame:
    """Assign each distinct `cvegeo` a zero-based `zone` index in key order. For small lists only."""
    entries = drop_empty_zone_keys(zone_list).coalesce(1)
    sorted_keys = F.sort_array(F.collect_set("cvegeo"))
    return entries.select(F.posexplode(sorted_keys)).toDF("zone", "cvegeo")


def get_area_zones(zone_list: DataFrame) -> DataFrame:
    """Return the distinct (`area`, `cvegeo`) pairs. Study areas may overlap."""
    return drop_empty_zone_keys(zone_list).select("area", "cvegeo").dropna().distinct()


def read_zone_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty `cvegeo` keys from a zone CSV, including duplicates.

    Keys are read as strings to preserve leading zeros. Raises `ValueError` if the file is missing,
    has no `CVEGEO` column or has no keys, since every network would otherwise be silently empty.
    """
    try:
        raw_df = spark.read.options(**CSV_DIALECT).csv(path)
    except AnalysisException as error:
        raise ValueError(
            f"the zone list {path} cannot be read: {error.getCondition()}"
        ) from error
    if ZONE_HEADER not in raw_df.columns:
        raise ValueError(f"the zone list {path} has no {ZONE_HEADER} column")
    entries = drop_empty_zone_keys(raw_df.select(F.col(ZONE_HEADER).alias("cvegeo")))
    if entries.isEmpty():
        raise ValueError(f"the zone list {path} names no zone")
    return entries


def load_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Load the distinct zones from a zone CSV."""
    return get_distinct_zones(read_zone_entries(spark, path))
