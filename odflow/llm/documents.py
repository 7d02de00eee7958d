"""Helpers for reading `doc_id` and `text` from a document table and joining on document keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.operators.skew import broadcast_if_small

# The key includes the text hash to distinguish rows that share an id.
DOC_KEYS = ("doc_id", "text_hash")


def whole_text(text: Column | str = "text") -> Column:
    """Return the text with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the text sanitized by `whole_text`."""
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))


def select_keys_and_text(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEYS` and the text sanitized by `whole_text`."""
    return select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def join_by_doc_keys(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique on `DOC_KEYS`. The id comparison is null-safe."""
    renamed = results.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = F.expr("doc_id <=> found_id and text_hash = found_hash")
    return df.join(renamed, join_condition, "left").drop("found_id", "found_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with the materialized `excluded` on `DOC_KEYS`, preserving all columns."""
    excluded_keys = broadcast_if_small(excluded.select(*DOC_KEYS)).alias("unwanted")
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("unwanted.doc_id"))
    same_text = F.xxhash64(whole_text("docs.text")) == F.col("unwanted.text_hash")
    return docs.alias("docs").join(excluded_keys, same_id & same_text, "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class CorpusSize:
    """Total text size in bytes, and whether `doc_id` uniquely identifies each row."""

    n_bytes: int
    has_unique_ids: bool


def measure_corpus(docs: DataFrame) -> CorpusSize:
    """Compute corpus statistics in a single scan, for sizing downstream stages."""
    n_bytes, n_rows, n_ids = docs.agg(
        F.sum(F.octet_length("text")), F.count("*"), F.count_distinct("doc_id")
    ).first()
    return CorpusSize(n_bytes or 0, n_rows == n_ids)
