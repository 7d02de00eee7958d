"""Transformations of an edge list with `source` and `target` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of edges that one task holds in memory as a block.
BLOCK_EDGES = 250_000


def distinct_nodes(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints per `keys`, in a `node` column."""
    return edges.select(
        *keys, F.explode(F.array("source", "target")).alias("node")
    ).distinct()


def reversed_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of every edge."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, in a single scan of `edges`."""
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(
        *other_cols, F.inline(F.array(F.struct("source", "target"), reverse))
    )
