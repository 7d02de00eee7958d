"""Test the PartEnum signature guarantee and compare the Jaccard join with an all-pairs baseline."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from odflow.llm import queries, sql
from odflow.llm.arrays import sizes_to_offsets
from odflow.llm.jaccard_join import drop_near_duplicates, similarity_groups
from odflow.llm.part_enum import PartEnum
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    fetch_sql_rows,
    generate_words,
)


@pytest.mark.parametrize(
    "threshold", [*map(Fraction, ["3/4", "1/2", "9/10", "1"])], ids=str
)
@pytest.mark.parametrize(("parts", "omitted"), [(3, 1), (1, 0), (4, 2)])
def test_pairs_at_threshold_share_prefix_signature(threshold, parts, omitted):
    rng, scheme, sets = (
        np.random.default_rng(1),
        PartEnum(threshold, parts, omitted),
        [],
    )
    for overlap in [*range(1, 120), 400, 3000] * 4:
        union = rng.integers(0, 2**64, int(overlap / threshold), np.uint64)
        offset = rng.choice([0, rng.integers(len(union) - overlap + 1)])
        sets += [union[: overlap + offset], union[offset:]]
    signatures = scheme.signatures(
        np.concatenate(sets), sizes_to_offsets(np.array([*map(len, sets)]))
    )
    _, inverse, counts = np.unique(
        signatures.value, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(counts[inverse] > 1)
    random_ranks = rng.integers(0, 1000, len(counts))[inverse]
    prefix_idx = shared_idx[
        scheme.prefixes(
            *(column[shared_idx] for column in (*signatures[:3], random_ranks))
        )
    ]
    prefixes = [
        set(signatures.value[prefix_idx][signatures.row[prefix_idx] == row])
        for row in range(len(sets))
    ]
    assert all(left & right for left, right in zip(prefixes[::2], prefixes[1::2]))


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingle_set), group_id)
        for row, shingle_set, group_id in zip(rows, sets, min_ids)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build variants around the threshold, a similarity chain, duplicates, boilerplate and edge cases."""
    rng = random.Random(2)
    base_words = generate_words(rng, 100)
    chain_words = generate_words(rng, 400)
    boilerplate = generate_text(rng, 30)

    def make_variant() -> str:
        edits = dict(
            zip(rng.sample(range(100), rng.randint(1, 4)), generate_words(rng, 4))
        )
        return " ".join(edits.get(i, word) for i, word in enumerate(base_words))

    texts = [make_variant() for _ in range(120)] + [
        " ".join(base_words[:n]) for n in range(1, 30)
    ]
    texts += [" ".join(chain_words[i : i + 74]) for i in range(0, 320, 10)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(2, 40))}" for _ in range(50)
    ]
    texts += ["One two", "ONE\ttwo\n", "one\xa0two", "Él", "él"] + [
        generate_text(rng, 20)
    ] * 100
    return [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[-1]),
    ]


@pytest.mark.parametrize(
    ("threshold", "options"),
    [
        (0.75, {}),
        (0.75, {"hot_documents": 20, "shard_bytes": 9000, "block_shingles": 9000}),
        (0.5, {}),
    ],
    ids=["defaults", "hot signatures and small blocks", "lower threshold"],
)
def test_groups_match_brute_force(spark, threshold, options):
    rows = make_near_duplicate_corpus()
    groups_df = similarity_groups(documents(spark, rows), threshold, **options)
    assert to_multiset(groups_df.drop("text_hash", "is_first")) == to_multiset(
        brute_force(rows, threshold)
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    sets = [shingles(text) for _, text in rows]

    def count_neighbors(shingle_set: set) -> int:
        return (
            sum(
                4 * len(shingle_set & other) >= 3 * len(shingle_set | other)
                for other in sets
            )
            - 1
            if shingle_set
            else 0
        )

    expected = [
        (doc_id, count_neighbors(shingle_set))
        for (doc_id, _), shingle_set in zip(rows, sets)
    ]
    groups_df = similarity_groups(
        documents(spark, rows), count_links=True, block_shingles=9000
    )
    assert to_multiset(groups_df.select("doc_id", "n_links")) == to_multiset(expected)


def test_compares_long_texts_in_full_and_keeps_one_document_per_group(spark):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (generate_text(rng, 60_000) for _ in range(3))
    expected = [
        (1, f"{prefix} {suffix}"),
        (3, f"{prefix} {other_suffix}"),
        *dict.fromkeys(EDGE_CASE_ROWS),
    ]
    docs_df = documents(
        spark, [*expected, *EDGE_CASE_ROWS, (2, f"{prefix[40_000:]} {suffix}")]
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        documents(spark, expected)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert (
        similarity_groups(documents(spark, []), count_links=count_links).collect() == []
    )


def test_sample_documents_match_reference_sql(spark, tables):
    expected = fetch_sql_rows(tables, sql.JACCARD_COMPONENTS)
    assert to_multiset(queries.ngram_jaccard_join(spark, tables)) == to_multiset(
        expected
    )
