"""Grid-based spatial join of points within a short distance of each other.

Points are indexed in a 3D grid of cubic cells, which needs no special handling at the poles or the
antimeridian. A point near an upper face of its cell is replicated into the adjacent cell. Any two
nearby points share exactly one cell in which they are not both replicas along the same axis, so the
join produces no missing or duplicate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.geo import EARTH_RADIUS_KM, great_circle_km

# Cell edge length in search radii. With 8, a point is assigned to 1.3 cells on average.
CELL_SIZE_IN_RADII = 8
# 1 mm tolerance for rounding errors at cell boundaries.
MARGIN_KM = 1e-6
OTHER_PREFIX = "other_"


def _assign_grid_cells(df: DataFrame, radius_km: float, on: Sequence[str]) -> DataFrame:
    """Return one row per point and grid cell (`_cube`). `_guest` is a bitmask of replica axes."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = {
        "_x": F.cos(latitude) * F.cos(longitude),
        "_y": F.cos(latitude) * F.sin(longitude),
        "_z": F.sin(latitude),
    }
    exploded = df
    replica_mask = F.lit(0)
    cell_km = CELL_SIZE_IN_RADII * (radius_km + MARGIN_KM)
    for axis, component in unit_vector.items():
        grid_coord = component * EARTH_RADIUS_KM / cell_km
        # Displacement along an axis is bounded by the slope and curvature of the Earth's surface.
        slope = F.sqrt(1 - component * component) + radius_km / EARTH_RADIUS_KM
        buffer_km = radius_km * F.least(slope, F.lit(1.0)) + MARGIN_KM
        cell_indices = F.sequence(
            F.floor(grid_coord), F.floor(grid_coord + buffer_km / cell_km)
        )
        exploded = exploded.select(
            "*", F.posexplode(cell_indices).alias(f"{axis}_step", axis)
        )
        replica_mask = replica_mask * 2 + F.col(f"{axis}_step")
    cell_id = F.xxhash64(*on, *unit_vector)
    return exploded.select(
        *df.columns, cell_id.alias("_cube"), replica_mask.alias("_guest")
    )


def join_nearby(
    left_df: DataFrame,
    right_df: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Join rows of `left_df` and `right_df` that are within `radius_km` and share the `on` keys.

    Both inputs must have valid `latitude` and `longitude` values and matching types for `on`.
    Non-key columns of `right_df` get the prefix `other_`. `keep` filters the pairs before their
    distance is computed. Both sides are indexed identically, so a self-join shuffles only once.
    A dense cell is a skewed join key, which adaptive query execution (AQE) splits.
    """
    keep = F.lit(True) if keep is None else keep
    left = _assign_grid_cells(left_df, radius_km, on).alias("own")
    right = _assign_grid_cells(right_df, radius_km, on).alias("other")
    dedup_condition = F.col("own._guest").bitwiseAND(F.col("other._guest")) == 0
    # Rename after the join: even a different column name prevents shuffle reuse between the sides.
    columns = [
        F.col(f"{side}.`{name}`").alias(prefix + name)
        for side, prefix, df in (
            ("own", "", left_df),
            ("other", OTHER_PREFIX, right_df),
        )
        for name in df.columns
        if name not in on
    ]
    pairs = (
        left.join(right, ["_cube", *on]).filter(dedup_condition).select(*on, *columns)
    )
    distance = great_circle_km(
        "latitude", "longitude", f"{OTHER_PREFIX}latitude", f"{OTHER_PREFIX}longitude"
    )
    return pairs.filter(keep & (distance <= radius_km))
