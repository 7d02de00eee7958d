"""Extract the dominant flow patterns from endpoint matrices by singular value decomposition.

The matrices are stacked with one row per slice and one column per pair of distinct municipalities.
The result has few rows and very many columns, so the dot products between slices are aggregated on
the executors and only the small Gram matrix is decomposed on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.gram import column_products
from odflow.operators.pings import SLICE_KEYS
from odflow.operators.transitions import changes_zone
from odflow.sources.tables import create_small_df
from odflow.workspace import checkpoint

# Nearly two years at six bands per day. Larger inputs use the iterative solver.
MAX_DENSE_SLICES = 4000
# Singular values below this fraction of the largest are treated as rounding error.
ZERO_TOLERANCE = 1e-6
# Convergence threshold for the residuals, relative to the largest squared singular value.
RESIDUAL_TOLERANCE = 1e-11
# Extra vectors per iteration, to speed up convergence when singular values are close together.
OVERSAMPLING_VECTORS = 9


@dataclass(frozen=True)
class Decomposition:
    """SVD result: each component's activity per slice (`loadings`) and edge weights (`patterns`)."""

    loadings: DataFrame
    patterns: DataFrame


def decompose_matrices(
    flows: DataFrame, k: int = 3, dense_slices: int = MAX_DENSE_SLICES
) -> Decomposition:
    """Return the top `k` SVD components of the endpoint `flows`.

    Signs are normalised so that each component's largest-magnitude loading is positive.
    """
    cells = checkpoint(flows.filter(changes_zone()))
    slice_index = F.row_number().over(Window.orderBy(*SLICE_KEYS)) - 1
    # Small enough to broadcast: six rows per day.
    slices = F.broadcast(
        checkpoint(
            cells.select(*SLICE_KEYS).distinct().withColumn("slice", slice_index)
        )
    )
    cells = cells.join(slices, list(SLICE_KEYS))
    n = slices.count()
    solver = _svd_by_gram_matrix if n <= dense_slices else _svd_by_lanczos
    singular_values, vectors = solver(cells, n, min(k, n))

    rows = []
    for component, (value, vector) in enumerate(
        zip(singular_values.tolist(), vectors.T), start=1
    ):
        if value > ZERO_TOLERANCE * singular_values[0]:
            sign_normalised = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (i, component, value, x) for i, x in enumerate(sign_normalised.tolist())
            ]
    schema = "slice int, component int, singular_value double, loading double"
    loadings = create_small_df(flows.sparkSession, rows, schema)
    weight = F.sum(F.col("peso") * F.col("loading") / F.col("singular_value")).alias(
        "weight"
    )
    return Decomposition(
        loadings=slices.join(loadings, "slice").drop("slice"),
        patterns=cells.join(loadings, "slice")
        .groupBy("component", "source", "target")
        .agg(weight),
    )


def _svd_by_gram_matrix(
    cells: DataFrame, n: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    products = column_products(
        cells, ["source", "target"], "slice", F.col("peso")
    ).toArrow()
    gram_matrix = np.zeros((n, n))
    gram_matrix[products["a"].to_numpy(), products["b"].to_numpy()] = products[
        "dot"
    ].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="U")
    return np.sqrt(eigenvalues.clip(0))[::-1][:k], eigenvectors[:, ::-1][:, :k]


def _svd_by_lanczos(cells: DataFrame, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute a truncated SVD by block Lanczos, collecting only vectors of one value per slice."""
    basis, gram_basis = np.zeros((n, 0)), np.zeros((n, 0))
    block = np.random.default_rng(0).normal(size=(n, k + OVERSAMPLING_VECTORS))
    while True:
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis, block = np.hstack([basis, block]), _multiply_by_gram_matrix(cells, block)
        gram_basis = np.hstack([gram_basis, block])
        eigvals, eigvecs = (
            part[..., ::-1][..., :k] for part in np.linalg.eigh(basis.T @ gram_basis)
        )
        residual = np.abs(gram_basis @ eigvecs - basis @ eigvecs * eigvals).max()
        if basis.shape[1] == n or residual <= RESIDUAL_TOLERANCE * eigvals[0]:
            return np.sqrt(eigvals.clip(0)), basis @ eigvecs


def _multiply_by_gram_matrix(cells: DataFrame, block: np.ndarray) -> np.ndarray:
    """Multiply the slices' Gram matrix by `block` without materialising the Gram matrix."""
    vector_columns = [f"x{i}" for i in range(block.shape[1])]
    table = pa.table([np.arange(len(block)), *block.T], ["slice", *vector_columns])
    sums = [F.sum(F.col("peso") * F.col(name)).alias(name) for name in vector_columns]
    by_slice = cells.join(
        F.broadcast(cells.sparkSession.createDataFrame(table)), "slice"
    )
    by_edge = cells.join(
        by_slice.groupBy("source", "target").agg(*sums), ["source", "target"]
    )
    product = by_edge.groupBy("slice").agg(*sums).toArrow().sort_by("slice")
    return np.column_stack([product[name].to_numpy() for name in vector_columns])
