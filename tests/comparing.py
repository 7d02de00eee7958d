"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from odflow.catalogue import Query

TABLES = (
    "pings",
    "late_pings",
    "zone_list",
    "window_requests",
    "census_zones",
    "municipalities",
)


def get_reference_sql(query: Query) -> str | None:
    """Return the SQL named after `query` in its package's `sql` module, or None if undefined."""
    package = query.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), query.__name__.upper(), None
    )


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(str(Path(tables_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(conn.sql(sql).arrow())


def run_sql_to_pandas(tables_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(tables_dir, sql).to_pandas()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual_table = _sort_rows(actual)
    expected_table = _sort_rows(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name], expected_table[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual_table[name].equals(expected_table[name]):
            diff_idx = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_table[name], expected_table[name])
                )
                if a != b
            )
            assert (
                actual_table.slice(diff_idx, 1).to_pylist()
                == expected_table.slice(diff_idx, 1).to_pylist()
            )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
