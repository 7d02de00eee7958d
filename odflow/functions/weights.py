"""Edge weights."""

from __future__ import annotations

from pyspark.sql import Column


def per_million_weight(count: Column, n_devices: Column) -> Column:
    """Return `count` per million devices, unrounded, to normalise for daily panel size."""
    return count.cast("double") * 1_000_000.0 / n_devices
