"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: each path from a root is a conjunction of threshold
conditions. Lasso logistic regression selects a sparse subset, which is compiled into a single Spark
expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from odflow.llm.training import sigmoid, fit_logistic, logistic

LEARNING_RATE = 0.3
# Fraction of rows and features sampled for each tree, to decorrelate the trees.
SUBSAMPLE_RATE = 0.6
MIN_LEAF_ROWS = 3
MIN_SPLIT_GAIN = 1.0


class Condition(NamedTuple):
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a Spark column or a NumPy array."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 is the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the statistic columns."""
        margin = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                operator.and_, (cond.holds(F.col(cond.statistic)) for cond in rule)
            )
            margin += F.when(matches, weight).otherwise(0.0)
        return logistic(margin)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    statistics: Statistics,
    labels: np.ndarray,
    *,
    n_trees: int,
    depth: int,
    lasso: float,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. It has no rules if no split has enough gain."""
    candidates: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(_tree_paths(statistics, labels, n_trees, depth), key=len):
        mask = _rule_mask(statistics, rule)
        # Deduplicate rules that split the rows identically, keeping the shortest.
        candidates.setdefault((mask ^ mask[0]).tobytes(), (rule, mask))
    features = np.zeros((len(labels), len(candidates)), bool)
    for column, (_, mask) in enumerate(candidates.values()):
        features[:, column] = mask
    intercept, weights = fit_logistic(features, labels, lasso=lasso)
    weighted = zip(candidates.values(), weights.tolist())
    return RuleEnsemble(
        intercept, {rule: weight for (rule, _), weight in weighted if weight}
    )


def _rule_mask(statistics: Statistics, rule: Rule) -> np.ndarray:
    return reduce(
        operator.and_, (cond.holds(statistics[cond.statistic]) for cond in rule)
    )


def _tree_paths(
    statistics: Statistics, labels: np.ndarray, n_trees: int, depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    margins = np.full(
        len(labels), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_names = rng.permutation(list(statistics))[
            : round(SUBSAMPLE_RATE * len(statistics))
        ].tolist()
        nodes = [((), rng.random(len(labels)) < SUBSAMPLE_RATE)]
        while nodes:
            path, row_mask = nodes.pop()
            gain, threshold, name = 0.0, 0.0, ""
            for candidate in sampled_names if len(path) < depth else ():
                order = sort_orders[candidate][row_mask[sort_orders[candidate]]]
                values = statistics[candidate][order]
                split = _best_split(values, residuals[order], hessians[order])
                gain, threshold, name = max(
                    (gain, threshold, name), (*split, candidate)
                )
            if gain >= MIN_SPLIT_GAIN:
                for above in (False, True):
                    condition = Condition(name, above, threshold)
                    nodes.append(
                        (
                            (*path, condition),
                            row_mask & condition.holds(statistics[name]),
                        )
                    )
                    yield *path, condition
            elif path:
                leaf_value = residuals[row_mask].sum() / (hessians[row_mask].sum() + 1)
                margins[_rule_mask(statistics, path)] += LEARNING_RATE * leaf_value


def _best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of the best split of the sorted `values`."""
    splits = np.arange(MIN_LEAF_ROWS, len(values) - MIN_LEAF_ROWS + 1)
    splits = splits[values[splits - 1] < values[splits]]
    if len(splits) == 0:
        return 0.0, 0.0
    grad, hess = residuals.sum(), hessians.sum()
    left_grad = residuals.cumsum()[splits - 1]
    left_hess = hessians.cumsum()[splits - 1]
    scores = left_grad**2 / (left_hess + 1) + (grad - left_grad) ** 2 / (
        hess - left_hess + 1
    )
    best = splits[scores.argmax()]
    return float(scores.max() - grad**2 / (hess + 1)), float(
        values[best - 1 : best + 1].mean()
    )
