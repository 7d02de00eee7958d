"""Assign positions to census zones with a point-in-polygon join.

Zone boundaries are indexed on a square grid. Each cell lists the zones whose bounding box
intersects it, with only the boundary edges that overlap the cell's row. Each ping is joined to its
cell and tested by ray casting: it is inside a ring if an eastward ray crosses an odd number of
edges. The join never fans out, and pings are not shuffled as long as the index is small enough to
broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.geo import has_position
from odflow.operators.skew import spread
from odflow.workspace import checkpoint

CELLS_PER_ZONE = 16
# An edge is four doubles, so a broadcast index stays under about 150 MB.
MAX_BROADCAST_EDGES = 3_000_000


def _with_bounding_boxes(zones: DataFrame) -> DataFrame:
    return zones.filter(F.size("boundary") > 2).select(
        "cvegeo",
        "boundary",
        F.array_min("boundary.lon").alias("west"),
        F.array_max("boundary.lon").alias("east"),
        F.array_min("boundary.lat").alias("south"),
        F.array_max("boundary.lat").alias("north"),
    )


def _cell_size(bboxes_df: DataFrame) -> float:
    """Return the median zone extent, or more if large zones would span too many cells."""
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    median, mean_square = bboxes_df.agg(
        F.percentile_approx(extent, 0.5), F.avg(extent**2)
    ).first()
    return max(median or 0.0, math.sqrt((mean_square or 0.0) / CELLS_PER_ZONE)) or 1.0


def _cell_index(degrees: Column | str, cell_size: float) -> Column:
    return F.floor(
        (F.col(degrees) if isinstance(degrees, str) else degrees) / cell_size
    )


def _build_grid_index(bboxes_df: DataFrame, cell_size: float) -> DataFrame:
    """Map each grid cell (`_row`, `_column`) to `_candidates`: zones with their edges in that row."""
    ring = F.col("boundary")
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring) - 1), F.slice(ring, 1, 1))

    def make_edge(a: Column, b: Column) -> Column:
        return F.struct(
            a.lon.alias("x1"), a.lat.alias("y1"), b.lon.alias("x2"), b.lat.alias("y2")
        )

    def overlaps_row(e: Column) -> Column:
        low = F.least(e.y1, e.y2)
        high = F.greatest(e.y1, e.y2)
        return F.col("_row").between(
            _cell_index(low, cell_size), _cell_index(high, cell_size)
        )

    return (
        spread(bboxes_df, "cvegeo")
        .withColumn("edges", F.zip_with(ring, next_vertices, make_edge))
        .withColumn(
            "_row",
            F.explode(
                F.sequence(
                    _cell_index("south", cell_size), _cell_index("north", cell_size)
                )
            ),
        )
        .withColumn(
            "zone", F.struct("cvegeo", F.filter("edges", overlaps_row).alias("edges"))
        )
        .withColumn(
            "_column",
            F.explode(
                F.sequence(
                    _cell_index("west", cell_size), _cell_index("east", cell_size)
                )
            ),
        )
        .groupBy("_row", "_column")
        .agg(
            F.collect_list("zone").alias("_candidates"),
            F.sum(F.size("zone.edges")).alias("_n"),
        )
    )


def assign_zones(
    points: DataFrame, zones: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Set `cvegeo` to the zone containing each point, or null if there is none.

    If several zones match, the smallest key is used. Longitude and latitude are treated as planar
    coordinates. Rings may be concave and may have either winding order.
    """
    bboxes_df = _with_bounding_boxes(zones)
    cell_size = _cell_size(bboxes_df)
    index_df = checkpoint(_build_grid_index(bboxes_df, cell_size))
    if (index_df.agg(F.sum("_n")).first()[0] or 0) <= max_broadcast_edges:
        index_df = F.broadcast(index_df)

    x, y = F.col("longitude"), F.col("latitude")

    def crosses_ray(e: Column) -> Column:
        spans_y = (e.y1 > y) != (e.y2 > y)
        return spans_y & (
            x < e.x1 + F.try_divide((y - e.y1) * (e.x2 - e.x1), e.y2 - e.y1)
        )

    containing_zones = F.filter(
        "_candidates", lambda zone: F.size(F.filter(zone.edges, crosses_ray)) % 2 == 1
    )
    return (
        points.withColumns(
            {"_row": _cell_index(y, cell_size), "_column": _cell_index(x, cell_size)}
        )
        .join(index_df, ["_row", "_column"], "left")
        .withColumn("cvegeo", F.array_min(containing_zones["cvegeo"]))
        .drop(*index_df.columns)
    )


def geotag_unlocated_pings(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Select the pings that have a position but no zone, and assign each its containing zone."""
    untagged_df = pings.filter(F.col("cvegeo").isNull() & has_position())
    return assign_zones(
        untagged_df.select("date", "caid", "utc_timestamp", "latitude", "longitude"),
        zones,
    )
