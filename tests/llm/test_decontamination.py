"""Tests comparing containment search with exact containment. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re
import weakref

import duckdb
import pytest

from odflow.llm import decontamination, queries, sql
from odflow.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from odflow.sources.tables import create_small_df
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    fetch_sql_rows,
    with_clashing_columns,
    generate_words,
)


def benchmark(spark, rows: list[tuple]):
    return with_clashing_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 10_000], ids=["one block", "several blocks"]
)
def test_finds_complete_truncated_and_split_items_of_all_sizes(spark, block_bytes):
    rng = random.Random(1)
    items = [
        generate_words(rng, n) for n in (5, 6, 8, 12, 20, 21, 36, 37, 70, 300, 1100) * 2
    ]
    texts = []
    for item in items * 6:
        prefix = item[: round(len(item) * rng.uniform(0.7, 1.05))]
        midpoint = len(item) // 2
        fragments = rng.choice([[prefix], [prefix[midpoint:], prefix[: midpoint + 4]]])
        formatted = (
            rng.choice([" ", ", ", "\n— "]).join(fragment).title()
            for fragment in fragments
        )
        texts.append(
            " ".join(
                f"{generate_text(rng, rng.choice([0, 9, 900]))} {fragment}"
                for fragment in formatted
            )
        )
    texts.append(f"{generate_text(rng, 200_000)} {' '.join(items[3])}")
    benchmark_shingles = [shingles(" ".join(item)) for item in items]
    containment_scores = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
    ]
    assert {0.75, 1.0} <= {score for *_, score in containment_scores}
    assert any(0.7 < score < 0.75 for *_, score in containment_scores)
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    docs = documents(spark, list(enumerate(texts)))
    matches = find_benchmark_items(docs, benchmark_df, block_bytes=block_bytes).drop(
        "text_hash"
    )
    assert to_multiset(matches) == to_multiset(
        [row for row in containment_scores if row[2] >= 0.75]
    )


def test_holds_one_index_block_in_memory_at_a_time(spark, monkeypatch):
    live_indexes = weakref.WeakSet()
    init_calls = []
    original_init = decontamination.ItemIndex.__init__

    def spy_init(index, block, *args):
        init_calls.append((len(live_indexes), "text" in block.column_names))
        live_indexes.add(index)
        original_init(index, block, *args)

    monkeypatch.setattr(decontamination.ItemIndex, "__init__", spy_init)
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 30)) for n in range(20)]
    matches = find_benchmark_items(
        documents(spark, rows), benchmark(spark, rows), block_bytes=4000
    )
    assert to_multiset(matches.drop("text_hash")) == to_multiset(
        [(n, n, 1) for n, _ in rows]
    )
    assert len(init_calls) > 1
    assert set(init_calls) == {(0, False)}


def test_handles_edge_case_documents_and_items(spark):
    question = "which of these rivers is the longest"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, "too short"),
        (4, "the"),
    ]
    leaked_rows = [
        (9004, f"Quiz: {question}?"),
        (None, question),
        (7, "Too short."),
        (7, "Too short."),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + leaked_rows)
    benchmark_df = benchmark(spark, items)
    flagged = [
        (9004, True, 1, [1, 4]),
        (None, True, 1, [1, 4]),
        (7, True, 1, []),
        (7, True, 1, []),
    ]
    flagged += [(doc_id, True, 1, [4]) for doc_id in (9004, 9004, -(2**63), 2**63 - 1)]
    clean_rows = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if "the" not in (text or "").split()
    ]
    unflagged = [(doc_id, False, 0, []) for doc_id, _ in clean_rows]
    assert to_multiset(flag_contaminated(docs, benchmark_df)) == to_multiset(
        flagged + unflagged
    )
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        documents(spark, clean_rows)
    )


def test_finds_short_items_in_longer_documents(spark):
    rng = random.Random(3)
    vocabulary = ["ka", "lo", "kalo"]
    items = list(
        enumerate(" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 3, 4, 5) * 3)
    )
    rows = [(n, " ".join(rng.choices(vocabulary, k=n % 30))) for n in range(90)]
    matched_ids = [
        [n for n, item in items if f" {item} " in f" {text} "] for _, text in rows
    ]
    expected = to_multiset(
        [(n, bool(ids), float(bool(ids)), ids) for n, ids in enumerate(matched_ids)]
    )
    docs = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    assert to_multiset(flag_contaminated(docs, benchmark_df)) == expected
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        conn.register("benchmark", benchmark_df.toArrow())
        assert (
            to_multiset(conn.sql(sql.CONTAINED_BENCHMARK_ITEMS).fetchall()) == expected
        )


def test_handles_empty_documents_or_benchmark_table(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert to_multiset(drop_contaminated(docs, benchmark(spark, []))) == to_multiset(
        docs
    )
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_sample_documents_match_reference_sql(spark, tables):
    expected = fetch_sql_rows(tables, sql.CONTAINED_BENCHMARK_ITEMS)
    assert any(contaminated for _, contaminated, *_ in expected)
    assert to_multiset(queries.benchmark_decontamination(spark, tables)) == to_multiset(
        expected
    )
