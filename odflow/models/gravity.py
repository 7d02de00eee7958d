"""Gravity model of moves as a function of source population, target population and distance."""

from __future__ import annotations

import itertools
import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.geo import great_circle_km
from odflow.operators.matrix import densify_rows, sparse_rows
from odflow.operators.skew import broadcast_if_small, spread
from odflow.operators.transitions import count_transitions
from odflow.sources.tables import create_small_df
from odflow.workspace import checkpoint

log = logging.getLogger(__name__)

TERMS = ("intercept", "source_population", "target_population", "distance")
MAX_ITERATIONS = 60
TOLERANCE = 1e-7


def gravity_observations(moves: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the move count `y` and features x0 to x3 for each pair of inhabited municipalities.

    Pairs with no moves are included, because dropping them would understate the effect of
    distance. The row count is quadratic in the catalogue size and independent of the ping count.
    """
    zones = municipalities.filter("population > 0").select(
        F.col("cve_mun_full").alias("zone"), F.ln("population"), "latitude", "longitude"
    )
    flows = count_transitions(moves).withColumnRenamed("n_moves", "peso")
    rows = spread(sparse_rows(zones.select("zone"), flows, keys=[]), "source")
    all_targets = zones.agg(F.collect_list("zone")).scalar()
    cells = densify_rows(rows.withColumn("targets", all_targets), keys=[])
    zones = broadcast_if_small(zones)
    for side in ("source", "target"):
        cells = cells.join(
            zones.toDF(side, f"{side}_mass", f"{side}_lat", f"{side}_lon"), side
        )
    distance_km = great_circle_km(
        "source_lat", "source_lon", "target_lat", "target_lon"
    )
    features = [F.lit(1.0), "source_mass", "target_mass", F.ln(distance_km)]
    return (
        cells.filter(distance_km > 0)
        .select("peso", *features)
        .toDF("y", "x0", "x1", "x2", "x3")
    )


def gravity_model(
    moves: DataFrame, municipalities: DataFrame, most_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the Poisson maximum-likelihood `estimate` of each `term`.

    Expected moves are exp(a) * source population^b * target population^c * km^d. The estimates are
    null if there are no moves or there is no unique fit. They are NaN, and a warning is logged, if
    the solver has not converged after `most_passes` iterations.
    """
    observations = checkpoint(gravity_observations(moves, municipalities))
    n_pairs, n_moves = observations.agg(F.count("*"), F.sum("y")).first()
    coefs = _fit_poisson(observations, most_passes) if n_moves else None
    estimates = [None] * len(TERMS) if coefs is None else coefs.tolist()
    rows = [(term, estimate, n_pairs) for term, estimate in zip(TERMS, estimates)]
    return create_small_df(
        moves.sparkSession, rows, "term string, estimate double, n_pairs bigint"
    )


def _fit_poisson(observations: DataFrame, most_passes: int) -> np.ndarray | None:
    """Fit a Poisson regression by Newton's method, with one aggregation per iteration.

    Any step that lowers the likelihood is halved. MLlib's solver takes only full steps and
    diverges when a few flows are far larger than the rest.
    """
    coefs, _ = _weighted_fit(
        observations.withColumn("eta", F.expr("ln(y + 0.1)")), "mu * eta"
    )
    if coefs is None:
        return None
    best_coefs, best_log_likelihood = coefs, -np.inf
    for _ in range(most_passes):
        eta = sum(coef * F.col(f"x{i}") for i, coef in enumerate(coefs.tolist()))
        step, log_likelihood = _weighted_fit(
            observations.withColumn("eta", eta), "y - mu"
        )
        if not log_likelihood >= best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            coefs = (best_coefs + coefs) / 2
        elif step is None:
            return None
        elif np.abs(step).max() < TOLERANCE:
            return coefs + step
        else:
            best_coefs, best_log_likelihood, coefs = coefs, log_likelihood, coefs + step
    log.warning("the gravity model has not converged after %d passes", most_passes)
    return np.full(len(TERMS), np.nan)


def _weighted_fit(
    observations: DataFrame, response: str
) -> tuple[np.ndarray | None, float]:
    """Solve (X^T mu X) b = X^T response, where mu = exp(eta).

    Return b (None if the system is non-finite or ill-conditioned) and the log-likelihood at eta.
    """
    term_indices = range(len(TERMS))
    sums = observations.withColumn("mu", F.exp("eta")).selectExpr(
        "sum(y * eta - mu)",
        *(f"sum(({response}) * x{i})" for i in term_indices),
        *(
            f"sum(mu * x{i} * x{j})"
            for i, j in itertools.product(term_indices, term_indices)
        ),
    )
    log_likelihood, moments, gram = np.split(
        np.array(sums.first(), float), [1, 1 + len(TERMS)]
    )
    gram = gram.reshape(len(TERMS), -1)
    is_solvable = np.isfinite(gram).all() and np.linalg.cond(gram) < 1e13
    return np.linalg.solve(gram, moments) if is_solvable else None, log_likelihood[0]
