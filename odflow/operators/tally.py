"""Count moves and devices, and normalise the move counts by the device totals.

Every device has exactly one last ping in a network's scope. Counting those alongside the moves
gives the exact number of distinct devices without a second scan or shuffle of the pings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.clock import BANDS, Bands, explode_bands
from odflow.functions.fingerprints import has_device
from odflow.functions.weights import per_million_weight
from odflow.workspace import checkpoint


@dataclass(frozen=True)
class Tally:
    """Move counts and device totals in one table.

    `scope` holds the grouping keys for device totals, such as the date; `cuts` holds additional
    grouping keys for moves, such as the band. Each row has either an edge's `n_moves` or a
    scope's `total_caid`, with the other column set to 0.
    """

    rows: DataFrame
    scope: tuple[str, ...]
    cuts: tuple[str, ...] = ()

    # Both filters below reference both count columns. That keeps the two plans identical up to the
    # shuffle, so Spark reuses the exchange.
    def counts(self) -> DataFrame:
        """Return `n_moves` per `scope`, `cuts`, source and target."""
        return self.rows.filter(F.col("n_moves") > F.col("total_caid")).drop(
            "total_caid"
        )

    def totals(self) -> DataFrame:
        """Return `total_caid` for each scope with at least one device."""
        totals = self.rows.filter(F.col("total_caid") > F.col("n_moves"))
        return totals.select(*self.scope, "total_caid")

    def network(self) -> DataFrame:
        """Return edges weighted by moves per million devices (`w`), for scopes with devices."""
        edges = attach_device_total(self.counts(), self.totals(), self.scope)
        weight = per_million_weight(F.col("n_moves"), F.col("total_caid"))
        return edges.select(
            *self.scope, *self.cuts, "source", "target", weight.alias("w")
        )

    def band_summary(self, bands: Bands = BANDS) -> DataFrame:
        """Return total_caid, n_moves and n_edges per scope and band.

        Includes empty bands, but omits scopes without devices.
        """
        banded = self.rows.withColumnRenamed("band_no", "of_edge").select(
            "*", explode_bands(bands)
        )
        return (
            banded.filter(
                F.col("of_edge").isNull() | (F.col("of_edge") == F.col("band_no"))
            )
            .groupBy(*self.scope, "band_no")
            .agg(
                F.sum("total_caid").alias("total_caid"),
                F.sum("n_moves").alias("n_moves"),
                F.count("of_edge").alias("n_edges"),
            )
            .filter(F.col("total_caid") > 0)
        )

    def computed(self) -> Tally:
        """Return a checkpointed copy for reuse across Spark jobs."""
        return replace(self, rows=checkpoint(self.rows))


def tally(
    transitions: DataFrame,
    scope: Sequence[str],
    move_condition: Column,
    is_last_in_scope: Column,
    extra_keys: Sequence[str] = (),
) -> Tally:
    """Count transitions matching `move_condition` as moves, and `is_last_in_scope` as devices."""
    is_edge = ~is_last_in_scope
    edge_cols = [
        F.when(is_edge, F.col(c)).alias(c) for c in (*extra_keys, "source", "target")
    ]
    counts = (
        transitions.filter(
            F.when(is_last_in_scope, has_device()).otherwise(move_condition)
        )
        .select(*scope, *edge_cols, is_edge.alias("is_edge"))
        .groupBy(*scope, *extra_keys, "source", "target")
        .agg(
            F.count_if("is_edge").alias("n_moves"),
            F.count_if(~F.col("is_edge")).alias("total_caid"),
        )
    )
    # Filter nulls here: a join on the scope would infer these filters for only some consumers.
    for name in scope:
        counts = counts.filter(F.col(name).isNotNull())
    return Tally(counts, tuple(scope), tuple(extra_keys))


def daily_devices(pings: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Compute the exact distinct device count, `total_caid`, when move counts are not needed."""
    return pings.groupBy(*keys).agg(F.count_distinct("caid").alias("total_caid"))


def _nonzero_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("total_caid") > 0)


def skip_empty_days(dates: DataFrame, totals: DataFrame) -> DataFrame:
    """Keep the dates with at least one device."""
    return dates.join(_nonzero_totals(totals), "date", "left_semi")


def attach_device_total(
    counts: DataFrame, totals: DataFrame, scope: Sequence[str] = ("date",)
) -> DataFrame:
    """Join each edge to its scope's `total_caid`, dropping the scopes without devices."""
    totals = _nonzero_totals(totals)
    # Daily totals always fit in a broadcast. Finer scopes rely on Spark's runtime size check.
    return counts.join(
        F.broadcast(totals) if list(scope) == ["date"] else totals, list(scope)
    )
