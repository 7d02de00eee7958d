"""Intermediate results for each step of the standard networks, for debugging unexpected edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions import clock, keys, naming, weights
from odflow.functions.clock import BANDS, MATRIX_BANDS, MORNING_PEAK
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS
from odflow.operators import endpoints, matrix, pings, tally, transitions
from odflow.operators.pings import SLICE_KEYS, label_bands, decode_zone_ids
from odflow.plans.networks import endpoint_rows, municipal_tally
from odflow.sources.tables import read_pings, read_table


def _select_ping_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_pings(spark, data_dir).select("date", "caid", "utc_timestamp", *columns)


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pings.municipal_tracks(read_pings(spark, data_dir))


def _read_located_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pings.municipal_tracks(pings.drop_unlocated(read_pings(spark, data_dir)))


def _read_banded_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pings.assign_band(_read_located_tracks(spark, data_dir))


def municipality_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's five-character municipality key."""
    key = keys.municipality_key().alias("cve_mun_full")
    return _select_ping_columns(spark, data_dir, "cve_ent", "cve_mun", key)


def municipality_key_unpadded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's municipality key in the format used by legacy matrix files."""
    key = keys.municipality_key_unpadded().alias("legacy_key")
    return _select_ping_columns(spark, data_dir, "cve_ent", "cve_mun", key)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ping's epoch seconds to a timestamp."""
    return _select_ping_columns(
        spark, data_dir, clock.epoch_to_timestamp("utc_timestamp").alias("ts")
    )


def project_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ping's date, device, timestamp and municipality."""
    return decode_zone_ids(_read_tracks(spark, data_dir), ["zone"])


def drop_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pings that have no municipality."""
    return decode_zone_ids(_read_located_tracks(spark, data_dir), ["zone"])


def assign_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a band to each located ping, dropping pings outside all bands."""
    return label_bands(
        decode_zone_ids(_read_banded_tracks(spark, data_dir), ["zone"]), MATRIX_BANDS
    )


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to pings between 06:00 and 10:00 on their partition date."""
    return pings.filter_time_window(
        _select_ping_columns(spark, data_dir, "cvegeo"), MORNING_PEAK
    )


def filter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to pings in listed zones."""
    zone_list = read_table(spark, data_dir, "zone_list")
    return pings.zone_tracks(pings.filter_zones(read_pings(spark, data_dir), zone_list))


def first_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first located ping per date and band."""
    return label_bands(
        endpoints.first_ping(_read_banded_tracks(spark, data_dir)), MATRIX_BANDS
    )


def last_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last located ping per date and band."""
    return label_bands(
        endpoints.last_ping(_read_banded_tracks(spark, data_dir)), MATRIX_BANDS
    )


def observed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct municipalities observed per date and band."""
    return label_bands(
        matrix.observed_zones(_read_banded_tracks(spark, data_dir)), MATRIX_BANDS
    )


def count_endpoint_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-zero cells of the endpoint matrices."""
    flows = endpoints.count_endpoint_flows(
        endpoints.hashed_device_endpoints(_read_banded_tracks(spark, data_dir))
    )
    return label_bands(flows, MATRIX_BANDS)


def zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source-target pairs in each endpoint matrix."""
    zones = matrix.observed_zones(_read_banded_tracks(spark, data_dir))
    return label_bands(matrix.zone_pairs(zones), MATRIX_BANDS)


def densify_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense endpoint matrices, filling missing cells with zero."""
    rows = endpoint_rows(read_pings(spark, data_dir))
    return label_bands(matrix.densify_matrix(rows), MATRIX_BANDS)


def next_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ping with the municipality and timestamp of its device's next ping that day."""
    return transitions.pair_with_next_ping(_read_tracks(spark, data_dir)).drop(
        *DEVICE_FINGERPRINT_COLUMNS
    )


def dwell_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dwell time in seconds to each municipal transition."""
    return transitions.with_dwell_time(next_ping(spark, data_dir))


def filter_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to transitions between two different, non-null municipalities."""
    zone_changes = transitions.pair_with_next_ping(
        _read_tracks(spark, data_dir), keep=transitions.changes_zone()
    )
    return transitions.filter_moves(
        transitions.with_dwell_time(zone_changes.drop(*DEVICE_FINGERPRINT_COLUMNS))
    )


def filter_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to municipality changes whose dwell time exceeds the threshold."""
    return transitions.filter_dwell(filter_moves(spark, data_dir))


def band_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a band to each municipal move based on its departure time."""
    return label_bands(transitions.band_by_departure(filter_dwell(spark, data_dir)))


def count_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipal moves per date, band and edge."""
    moves = transitions.band_by_departure(
        transitions.municipal_moves(read_pings(spark, data_dir))
    )
    return label_bands(transitions.count_transitions(moves, SLICE_KEYS))


def daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per date."""
    return tally.daily_devices(read_pings(spark, data_dir))


def window_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per date in listed zones between 06:00 and 10:00."""
    return tally.daily_devices(
        pings.filter_time_window(filter_zones(spark, data_dir), MORNING_PEAK)
    )


def attach_device_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each municipal edge's move count with the daily device total."""
    counts = municipal_tally(read_pings(spark, data_dir))
    return label_bands(tally.attach_device_total(counts.counts(), counts.totals()))


def per_million_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipal edge's move count, daily device total and moves per million devices."""
    weight = weights.per_million_weight(F.col("n_moves"), F.col("total_caid"))
    return attach_device_total(spark, data_dir).withColumn("w", weight)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date in the pings' range, with its year, month and day partition values."""
    return pings.date_spine(read_pings(spark, data_dir))


def skip_empty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with at least one device, for which networks are built."""
    dates = date_spine(spark, data_dir).select("date")
    return tally.skip_empty_days(dates, daily_devices(spark, data_dir))


def band_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last epoch second of each band on each partition date."""

    def build_bounds_struct(band: clock.ClockRange) -> Column:
        lo, hi = clock.band_bounds(F.col("date"), band)
        return F.struct(F.lit(band.label).alias("band"), lo.alias("lo"), hi.alias("hi"))

    dates = read_pings(spark, data_dir).select("date").distinct()
    return dates.select("date", F.inline(F.array(*map(build_bounds_struct, BANDS))))


def output_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the untagged output file names that each job can publish for each partition date."""
    products = {
        "matrix": (naming.MATRIX_FILES, MATRIX_BANDS),
        "window": (naming.WINDOW_FILES, [MORNING_PEAK]),
        "zone": (naming.ZONE_FILES, BANDS),
        "municipal": (naming.MUNICIPAL_FILES, BANDS),
    }
    product_bands = [
        F.struct(F.lit(product).alias("product"), F.lit(band.label).alias("part"))
        for product, (_, bands) in products.items()
        for band in bands
    ]
    name_exprs = [
        F.when(
            F.col("product") == product,
            naming.output_name(kind, F.col("date"), F.col("part")),
        )
        for product, (kind, _) in products.items()
    ]
    dates = read_pings(spark, data_dir).select("date").distinct()
    files = dates.select("date", F.inline(F.array(*product_bands)))
    return files.withColumn("file_name", F.coalesce(*name_exprs))
