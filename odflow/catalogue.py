"""Registry of built-in queries. Each takes a SparkSession and a table directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "odflow.jobs.queries",
    "odflow.plans.queries",
    "odflow.plans.steps",
    "odflow.analytics.queries",
    "odflow.graph.queries",
    "odflow.models.queries",
    "odflow.streaming.queries",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
