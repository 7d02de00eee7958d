"""Shared classifier utilities: training data sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.documents import select_id_and_text
from odflow.workspace import checkpoint

MAX_NEWTON_STEPS = 100
MAX_SWEEPS = 50
TOLERANCE = 1e-4


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% evaluation holdout. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and the binary `label` for at most `max_rows` labelled documents.

    Documents are sampled by id hash, so the sample does not depend on partitioning or row order.
    Labels that are null, not 0 or 1, missing an id or conflicting are ignored. If an id has
    multiple texts, the lexicographically smallest is used.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")
    )
    valid_labels = (
        typed_labels.filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sample = (
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .drop("highest")
    )
    labelled_docs = select_id_and_text(docs).join(
        F.broadcast(checkpoint(sample)), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def logistic(margin: Column) -> Column:
    """Convert a column of log-odds to probabilities."""
    return 1 / (1 + F.exp(-margin))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert an array of log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margin / 2))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, *, lasso: float = 0.0, ridge: float = 0.0
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus L1 and L2 penalties.

    Each Newton step is solved by coordinate descent, so the L1 penalty yields exact zeros. One
    pseudo-observation per class (weight 0.5, all-zero features) keeps the intercept finite for
    any input.
    """
    table = np.ascontiguousarray(
        np.column_stack([features, labels.astype(features.dtype)])
    )
    row_bytes = table.view(f"V{table.shape[1] * table.itemsize}").ravel()
    _, unique_indices, counts = np.unique(
        row_bytes, return_index=True, return_counts=True
    )
    design = np.ones((len(unique_indices) + 2, table.shape[1]))
    design[:-2, 1:], design[-2:, 1:] = features[unique_indices], 0
    targets, counts = np.append(labels[unique_indices], [0, 1]), np.append(
        counts, [0.5, 0.5]
    )
    penalty_mask = np.arange(design.shape[1]) > 0

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        penalty = (
            lasso * np.abs(weights[1:]).sum() + ridge / 2 * np.square(weights[1:]).sum()
        )
        return counts @ (np.logaddexp(0, margins) - targets * margins) + penalty

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = (
            design.T @ (counts * (probs - targets)) + ridge * penalty_mask * weights
        )
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        hessian += np.diag(ridge * penalty_mask + 1e-9)
        step = _newton_step(weights, gradient, hessian, lasso * penalty_mask)
        while (
            compute_loss(weights + step) > compute_loss(weights)
            and np.abs(step).max() > TOLERANCE
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    new_weights = weights.copy()
    new_gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        prev_weights = new_weights.copy()
        for j, curvature in enumerate(hessian.diagonal()):
            linear_term = curvature * new_weights[j] - new_gradient[j]
            soft_thresholded = (
                max(linear_term - lasso[j], 0) + min(linear_term + lasso[j], 0)
            ) / curvature
            if soft_thresholded != new_weights[j]:
                new_gradient += (soft_thresholded - new_weights[j]) * hessian[j]
                new_weights[j] = soft_thresholded
        if np.abs(new_weights - prev_weights).max() <= TOLERANCE / 10:
            break
    return new_weights - weights
