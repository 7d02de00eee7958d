"""Builders of test input. Every text here is made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.sources.tables import create_small_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tú", "vaß", "or", "pe", "zin", "ul", "ño", "shi"]
# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "text_hash",
        "found",
        "node",
        "group",
        "hub",
        "score",
        "label",
        "fold",
        "line",
        "position",
    ),
    *(
        "word",
        "ids",
        "row",
        "count",
        "start",
        "rank",
        "place",
        "fingerprints",
        "n_words",
        "docs",
    ),
)
# Null or blank texts, duplicate rows, and IDs that are null, non-unique or at the int64 limits.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (None, None),
    (None, "a text that has no id at all"),
    (9004, "the very same row twice over"),
    (9004, "the very same row twice over"),
    (9004, "another text under that id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "\x00 😀 the greatest id"),
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("theirs")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with `doc_id`, `text` and the `CLASHING_NAMES` columns."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df.repartition(3))


def read_sample_rows(tables_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a sample table as row tuples."""
    columns = pq.read_table(f"{tables_dir}/{table_name}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns)))


def frozen(value):
    """Make `value` hashable by converting rows and lists to tuples and bytearrays to bytes."""
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(frozen, rows.collect() if isinstance(rows, DataFrame) else rows))


def fetch_sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).fetchall()
