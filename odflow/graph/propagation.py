"""Iterative minimum-value propagation over a graph."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.skew import broadcast_if_small
from odflow.workspace import checkpoint


def relax_until_converged(
    initial: DataFrame,
    keys: Sequence[str],
    value_col: str,
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `step` from `initial` until convergence and return the minimum `value_col` per key.

    `step` maps rows of keys and value to candidate values for their neighbours. It receives only
    the rows that improved in the previous iteration, so iterations get cheaper as values converge.
    """
    candidates, current = initial, None
    while True:
        rows = candidates.select(*keys, value_col, F.lit(None).alias("_before"))
        if current is not None:
            rows = rows.union(current.select(*keys, value_col, value_col))
        best = F.min(value_col)
        previous = F.min("_before")
        improved = previous.isNull() if current is None else ~best.eqNullSafe(previous)
        state = checkpoint(
            rows.groupBy(*keys).agg(best.alias(value_col), improved.alias("_improved"))
        )
        current = state.drop("_improved")
        frontier = state.filter("_improved").drop("_improved")
        frontier_size = frontier.count()
        if frontier_size == 0:
            return current
        candidates = step(broadcast_if_small(frontier, frontier_size))
