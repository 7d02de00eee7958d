"""PageRank of a weighted, directed network.

With P the moves' transition matrix, the scores are the solution of x = 1 + damping * Pᵀx, normalised
to sum to 1. Normalising also accounts for dangling nodes (zones with no outgoing moves), so a step
is just one join and one sum. Steps run in batches, one query plan each, and after every batch the
iterates are combined by reduced rank extrapolation, which roughly halves the number of steps.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.graph.edges import distinct_nodes
from odflow.workspace import checkpoint, run_with_static_plans

STEPS_PER_BATCH = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of every `node` in `edges` (source, target, n_moves).

    Each score is within a relative error of about `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transition_prob = F.col("n_moves") / F.sum("n_moves").over(
        Window.partitionBy("source")
    )
    edges = checkpoint(
        edges.select("source", "target", (damping * transition_prob).alias("share"))
    )
    # A self-loop with a null share preserves each node's previous iterates through the join.
    links = edges.union(distinct_nodes(edges).select("node", "node", F.lit(None)))
    return run_with_static_plans(links, lambda df: _iterate(df, damping, tolerance))


def _iterate(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    scores = (
        links.filter("share is null").select("source", F.lit(1.0)).toDF("node", "x0")
    )
    if links.isEmpty():
        return scores.toDF("node", "score")
    last_iterate = F.col(f"x{STEPS_PER_BATCH}")
    min_delta = math.inf
    while True:
        for step in range(STEPS_PER_BATCH):
            scores = _step(links, scores, step)
        scores = checkpoint(scores)
        gram_matrix, l1_delta, max_rel_delta, score_sum = _compute_convergence_stats(
            scores
        )
        if max_rel_delta <= tolerance:
            return scores.select("node", (last_iterate / score_sum).alias("score"))
        # Fall back to plain iteration, which always converges, if extrapolation has not helped.
        estimate = (
            _extrapolate(gram_matrix)
            if l1_delta < damping * min_delta
            else last_iterate
        )
        min_delta = min(min_delta, l1_delta)
        scores = scores.select("node", estimate.alias("x0"))


def _step(links: DataFrame, scores: DataFrame, step: int) -> DataFrame:
    """Add the next iterate to `scores`, which holds the previous ones in columns x0 to x<step>."""
    previous_exprs = [
        f"sum(if(share is null, x{i}, 0)) as x{i}" for i in range(step + 1)
    ]
    next_expr = f"1 + sum(coalesce(share, 0) * x{step}) as x{step + 1}"
    return (
        links.join(scores.hint("shuffle_hash"), F.col("source") == F.col("node"))
        .groupBy(F.col("target").alias("node"))
        .agg(*map(F.expr, [*previous_exprs, next_expr]))
    )


def _step_delta_expr(step: int) -> str:
    return f"(x{step + 1} - x{step})"


def _compute_convergence_stats(
    scores: DataFrame,
) -> tuple[np.ndarray, float, float, float]:
    """Compute convergence statistics for a batch.

    Returns the Gram matrix of the step deltas, the L1 norm and maximum relative size of the last
    delta, and the sum of the final scores.
    """
    last_step = STEPS_PER_BATCH - 1
    upper_indices = np.triu_indices(STEPS_PER_BATCH)
    *dot_products, l1_delta, max_rel_delta, score_sum = scores.selectExpr(
        *(
            f"sum({_step_delta_expr(i)} * {_step_delta_expr(j)})"
            for i, j in zip(*upper_indices)
        ),
        f"sum(abs{_step_delta_expr(last_step)})",
        f"max(abs{_step_delta_expr(last_step)} / greatest(x{last_step + 1}, 1))",
        f"sum(x{last_step + 1})",
    ).first()
    gram_matrix = np.zeros((STEPS_PER_BATCH, STEPS_PER_BATCH))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = dot_products
    return gram_matrix, l1_delta, max_rel_delta, score_sum


def _extrapolate(gram_matrix: np.ndarray) -> Column:
    """Return the weighted mean of a batch's iterates that minimises the residual."""
    regularised = gram_matrix + 1e-13 * np.diag(np.diag(gram_matrix))
    weights = np.linalg.solve(regularised, np.ones(STEPS_PER_BATCH))
    cumulative_weights = np.cumsum(weights / weights.sum())[:-1].tolist()
    estimate = F.col(f"x{STEPS_PER_BATCH}")
    for step, weight in enumerate(cumulative_weights, start=1):
        estimate -= weight * F.expr(_step_delta_expr(step))
    return estimate
