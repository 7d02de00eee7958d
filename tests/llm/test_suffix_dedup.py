"""Test passage deduplication against a brute-force window scan, and suffix sorting against Python's sort."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odflow.llm import queries
from odflow.llm.bucket_pointers import repeated_suffixes
from odflow.llm.suffix_dedup import remove_repeated_passages
from odflow.llm.texts import Texts
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (data[i : i + size], doc_id) for i in range(len(data) - size + 1)
        )
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if doc_id is not None and min_id_by_window[data[i : i + size]] < doc_id:
                removal_mask[i : i + size] = b"x" * size
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        cleaned_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, cleaned_bytes))
    return results


def make_overlapping_corpus() -> list[tuple]:
    """Build texts from overlapping excerpts, about a third of them identical, plus edge cases."""
    rng = random.Random(1)
    source = generate_text(rng, 400)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([5, 45, 49, 50, 51, 200])
        ] + generate_text(rng, 3)

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 6))) for _ in range(80)
    ]
    texts += [source[:300]] * 40 + [
        "ab" * 400,
        "ba" * 30,
        "a" * 49,
        "a" * 50,
        "a" * 3000,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, source),
        *[(3, source[500:900])] * 2,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=40), max_size=5), st.integers(1, 23))
def test_refined_buckets_match_builtin_sort(strings, depth):
    texts = Texts.of(pa.array(strings, pa.string()))
    suffixes, pointers = repeated_suffixes(texts, depth)
    actual = ["".join(strings)[start : start + depth] for start in suffixes]
    window_counts = Counter(
        s[i : i + depth] for s in strings for i in range(len(s) - depth + 1)
    )
    assert actual == sorted(
        window for window in window_counts.elements() if window_counts[window] > 1
    )
    assert len(set(zip(actual, pointers))) == len(set(actual)) == len(set(pointers))


@pytest.mark.parametrize(
    ("size", "options"),
    [
        (50, {}),
        (50, {"hot_segments": 3, "shard_bytes": 500, "passes": 3}),
        (3, {"passes": 1}),
    ],
    ids=["defaults", "hot anchors and many shards", "tiny windows"],
)
def test_overlapping_texts_and_edge_cases_match_brute_force(spark, size, options):
    rows = make_overlapping_corpus()
    result_df = remove_repeated_passages(documents(spark, rows), size, **options)
    assert to_multiset(result_df) == to_multiset(brute_force(rows, size))


def test_ignores_matches_spanning_document_boundaries_or_within_one_document(spark):
    rows = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "wxyz wxyz"), (5, "-bcdewxyz-")]
    result_df = remove_repeated_passages(documents(spark, rows).coalesce(1), 4).filter(
        "size(spans) > 0"
    )
    assert to_multiset(result_df) == to_multiset([(5, 10, [(1, 9)], b"--")])


def test_searches_long_text_without_truncation(spark):
    long_text = generate_text(random.Random(2), 400_000)
    rows = [(1, long_text[-70:]), (2, long_text), (3, long_text[1_000_000:1_000_100])]
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        brute_force(rows, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, tables):
    assert to_multiset(queries.suffix_array_dedup(spark, tables)) == to_multiset(
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(cleaned_bytes),
                len(spans),
                hashlib.sha256(cleaned_bytes).hexdigest(),
            )
            for doc_id, n_bytes, spans, cleaned_bytes in brute_force(
                read_sample_rows(tables), 50
            )
        ]
    )
