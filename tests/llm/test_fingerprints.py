"""Tests for locally consistent parsing, batch-independent fingerprints and Jaccard estimates."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odflow.llm.fingerprints import (
    add_fingerprints,
    fingerprint_texts,
    estimate_jaccard,
    parse,
)
from odflow.llm.texts import Texts
from odflow.sources.tables import create_small_df
from tests.llm.building import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def make_texts(strings: list[str]) -> Texts:
    return Texts.of(pa.array(strings, pa.string()))


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_parse_preserves_interior_phrases_at_any_offset(offset):
    rng = random.Random(offset)
    passage = (
        generate_text(rng, 2000) + "a" * 500 + "ab" * 500 + generate_text(rng, 2000)
    )
    embedded = generate_text(rng, offset)[:offset] + passage + generate_text(rng, 50)
    level_sizes = [len(passage.encode())]
    for (phrases, *_), (embedded_phrases, *_) in zip(
        parse(make_texts([passage])), parse(make_texts([embedded]))
    ):
        assert (
            Counter(phrases.tolist()) - Counter(embedded_phrases.tolist())
        ).total() <= 8
        assert len(phrases) <= level_sizes[-1] / 2
        level_sizes.append(len(phrases))
    assert len(level_sizes) > 8


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é", max_size=30), max_size=8))
def test_fingerprints_are_unique_per_text_and_independent_of_batch(strings):
    batch_fingerprints = fingerprint_texts(make_texts(strings))
    assert batch_fingerprints == [
        fingerprint_texts(make_texts([text]))[0] for text in strings
    ]
    assert len(set(batch_fingerprints)) == len(set(strings))


def test_jaccard_estimate_reflects_text_overlap(spark):
    rng = random.Random(1)
    a, b, c, d = (generate_text(rng, 300) for _ in range(4))
    pairs = [(a, a), (None, ""), (a + b + c, c + a + b), (a + b + c, a + b + d)]
    pairs += [(a, a.upper()), (a, "")]
    fingerprints = add_fingerprints(
        create_small_df(spark, pairs, "x string, y string"), {"x": "x", "y": "y"}
    )
    similarities = [
        row[0] for row in fingerprints.select(estimate_jaccard("x", "y")).collect()
    ]
    assert similarities[:2] == [1, 1]
    assert similarities[2:] == pytest.approx([1, 0.55, 0, 0], abs=0.15)


def test_preserves_columns_for_edge_case_and_very_long_rows(spark):
    long_text = generate_text(random.Random(2), 200_000)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{long_text}!"), (2, f"{long_text}?")]
    )
    rows = add_fingerprints(docs).collect()
    assert to_multiset([row[:-1] for row in rows]) == to_multiset(docs)
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert add_fingerprints(documents(spark, [])).collect() == []
