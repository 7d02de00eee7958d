"""Iterative proportional fitting (IPF) of device flow matrices to census populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.workspace import checkpoint, run_with_static_plans

CHECKPOINT_INTERVAL = 5


def balance_matrices(
    flows: DataFrame, municipalities: DataFrame, n_iterations: int = 20
) -> DataFrame:
    """Add `balanced` to `flows` (band_no, source, target, peso), per band.

    A pass scales every source's cells to sum to its population, then every target's. Cells with
    an end of unknown or zero population are dropped. A window below is one row or column of a
    matrix, with at most one cell per municipality.
    """
    populations = municipalities.filter("population > 0").select(
        "cve_mun_full", "population"
    )
    for endpoint in ("source", "target"):
        flows = flows.join(
            populations.toDF(endpoint, f"{endpoint}_population"), endpoint
        )
    scaling_exprs = [
        F.col("balanced")
        * (
            F.col(f"{endpoint}_population")
            / F.sum("balanced").over(Window.partitionBy("band_no", endpoint))
        )
        for endpoint in ("source", "target")
    ]

    def fit(cells: DataFrame) -> DataFrame:
        for iteration in range(1, n_iterations + 1):
            for scaling_expr in scaling_exprs:
                cells = cells.withColumn("balanced", scaling_expr)
            if iteration % CHECKPOINT_INTERVAL == 0:
                cells = checkpoint(cells)
        return cells.select("band_no", "source", "target", "peso", "balanced")

    return run_with_static_plans(
        flows.withColumn("balanced", F.col("peso").cast("double")), fit
    )
