"""Test token counting, encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from odflow.llm import queries
from odflow.llm.bpe_codec import decode, encode
from odflow.llm.merging import MergeTable
from odflow.llm.token_counts import count_tokens
from odflow.llm.vocabulary import WordVocabulary
from odflow.sources.tables import create_small_df
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)

# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "It's we'LL 'Sam' don't!!'s 1234 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "ΟΔΟΣ İstanbul ǅ é ́a Å 한국어 한 中文",
    "a\xa0b c\x85d\x1ce​f g\x0bh\x00i ﻿ 👩‍👩‍👧",
    "a" * 1001 + " " + "ab" * 300 + " " + "!" * 77,
    " leading and trailing ",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary() -> WordVocabulary:
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 60_000),
                generate_text(rng, 3000).replace(" ", ""),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text(max_size=8) | st.text("aes' \n!1", max_size=20)).map("".join))
def test_per_word_encoding_matches_full_text_encoding(library, vocabulary, text):
    words = pc.ascii_split_whitespace(pa.array([text])).flatten()
    assert vocabulary.encode(words).flatten().to_pylist() == encode_text(library, text)


def test_counts_tokens_in_edge_cases_and_long_texts(spark, library, vocabulary, rows):
    expected = [
        (n, len((text or "").encode()), len(encode_text(library, text)))
        for n, text in rows
    ]
    assert to_multiset(count_tokens(documents(spark, rows), vocabulary)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "common_words", [0, 200, 10**6], ids=["all rare", "mixed", "all common"]
)
def test_round_trips_edge_cases_and_long_texts(
    spark, library, vocabulary, rows, common_words
):
    encoded_df = encode(documents(spark, rows), vocabulary, common_words=common_words)
    expected_encoded = [(doc_id, encode_text(library, text)) for doc_id, text in rows]
    expected_decoded = [
        (*row, library.decode(row[1], skip_special_tokens=False))
        for row in expected_encoded
    ]
    assert to_multiset(decode(encoded_df, vocabulary)) == to_multiset(expected_decoded)


def test_decoding_skips_null_and_unknown_ids_and_keeps_other_columns(spark, vocabulary):
    id_lists = [None, [], [None, 0, 10**6, 49407, -1]]
    schema = "row string, ids array<int>, id string"
    encoded_df = create_small_df(spark, [("x", ids, "y") for ids in id_lists], schema)
    expected = [
        ("x", ids, "y", text)
        for ids, text in zip(id_lists, ["", "", "! <|endoftext|>"])
    ]
    assert to_multiset(decode(encoded_df, vocabulary)) == to_multiset(expected)


def test_invalid_utf8_is_read_as_replacement_character(spark, library, vocabulary):
    # Deliberately corrupt: a lone continuation byte between two letters.
    docs_df = spark.sql("select 1L as doc_id, cast(x'618062' as string) as text")
    assert to_multiset(encode(docs_df, vocabulary)) == to_multiset(
        [(1, encode_text(library, "a�b"))]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_rejects_incompatible_vocabularies():
    with pytest.raises(ValueError):
        WordVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(
            left=np.array([2, 0]), right=np.array([0, 1]), merged=np.array([3, 2])
        )


def test_sample_documents_match_reference_tokenizer(spark, library, tables):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_counts, expected_digests = [], []
    for doc_id, text in read_sample_rows(tables):
        ids = encode_text(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_digests.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert to_multiset(queries.token_counts(spark, tables)) == to_multiset(
        expected_counts
    )
    assert to_multiset(queries.bpe_round_trip(spark, tables)) == to_multiset(
        expected_digests
    )
