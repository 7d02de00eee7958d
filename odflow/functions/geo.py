"""Coordinate validation and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_position() -> Column:
    """Return whether `latitude` and `longitude` are in range and not (0, 0), a failed GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points given by column names; null if either is."""

    def haversine(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    h = haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    # Floating-point rounding can push h slightly above 1 for antipodal points.
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(h), F.sqrt(F.abs(1 - h)))
