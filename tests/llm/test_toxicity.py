"""Test maximal segment search against brute force, and the toxicity classifier on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odflow.llm import queries
from odflow.llm.segments import maximal_segments
from odflow.llm.toxicity import EDGE_WORDS, drop_toxic, fit_toxicity, score_toxicity
from odflow.sources.tables import read_table, create_small_df
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    generate_words,
)

# Made-up insults.
INSULTS = ["grobnik", "snarfel", "wazzock"]
LABELS_SCHEMA = "doc_id long, toxic int"


def find_max_scoring_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, and recurse on both sides."""
    spans = combinations(range(len(scores) + 1), 2)
    score, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if score <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, score)
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    segments = maximal_segments(np.array(scores, float))
    assert [
        (segment.first, segment.last, segment.score) for segment in segments
    ] == find_max_scoring_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        words = generate_words(rng, 60) + rng.choices(INSULTS, k=3 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    rows = [(n, make_text(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (9004, 0),
        (1, 1),
        (123456, 1),
    ]
    labels_df = create_small_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return fit_toxicity(documents(spark, rows + EDGE_CASE_ROWS), labels_df)


def test_finds_exact_character_offsets_of_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    passages = [
        "Grobnik, tú SNARFEL ka wazzock ño grobnik",
        "wazzocks snarfel grobnik snarfel",
    ]
    text = f"{generate_text(rng, 150_000)} «{passages[0]}» {generate_text(rng, 150_000)} {passages[1]}"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.9


def test_same_passage_is_less_significant_in_longer_text(spark, model):
    rows = [
        (n, f"{generate_text(random.Random(3), n - 3)} grobnik snarfel wazzock")
        for n in (20, 2000)
    ]
    short_doc, long_doc = sorted(
        score_toxicity(documents(spark, rows), model).collect()
    )
    length_ratio = (2000 + EDGE_WORDS) / (20 + EDGE_WORDS)
    assert long_doc.passages[0].e_value == pytest.approx(
        length_ratio * short_doc.passages[0].e_value
    )
    assert short_doc.score > long_doc.score > 0.5


def test_keeps_edge_cases_and_drops_only_toxic_rows_for_duplicate_ids(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (9004, "grobnik snarfel"), (None, "wazzock grobnik")]
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9001, 0), (9004, 0)], 1 / 6)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores == pytest.approx([score] * len(EDGE_CASE_ROWS), abs=1e-3)


def test_accuracy_on_held_out_documents(spark, large_tables):
    labels_df = read_table(spark, large_tables, "labels")
    held_out_df = (
        queries.toxicity(spark, large_tables)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    confusion_matrix = to_multiset(held_out_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
