"""Test the corpus pipeline on synthetic documents covering each filtering and cleaning rule."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from odflow.llm.bpe_codec import encode
from odflow.llm.queries import load_default_vocabulary
from odflow.sources.tables import read_table
from odflow.workspace import checkpoint
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_clashing_columns,
)

RNG = random.Random(1)
QUESTION = generate_text(RNG, 20)
ARTICLE = generate_text(RNG, 200)
NOTICE = f"{generate_text(RNG, 9)}\n{generate_text(RNG, 9)}"
CLEAN_DOCS = [(n, generate_text(RNG, 50)) for n in range(100, 300)]
CLEAN_DOCS += [(1, ARTICLE), (2, NOTICE), *dict.fromkeys(EDGE_CASE_ROWS)]
# The last two words are made-up insults.
TOXIC_DOCS = [(n, f"{generate_text(RNG, 50)} grobnik snarfel") for n in range(300, 340)]
TRIMMED_DOC = (10, f"Its own líne\n{NOTICE}")
DROPPED_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "line_dedup": [(11, f"{NOTICE}\n")],
    "ngram_jaccard_join": [
        (12, f"{ARTICLE} and more"),
        (9004, "the very same row twice over"),
    ],
    "benchmark_decontamination": [(13, f"{generate_text(RNG, 60_000)} {QUESTION}")],
}


def write_tables(output_dir, rows: list[tuple]) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    metadata = {name: pa.nulls(len(rows), pa.string()) for name in ("lang", "source")}
    n_chars = pa.array([text and len(text) or None for _, text in rows], "int64")
    tables = {
        "documents": {"doc_id": ids, "text": texts, **metadata, "n_chars": n_chars},
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([int(row in TOXIC_DOCS) for row in rows], "int32"),
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        TRIMMED_DOC,
        *(row for dropped in DROPPED_DOCS_BY_STAGE.values() for row in dropped),
    ]
    tables_dir = write_tables(tmp_path, rows)
    docs_df = with_clashing_columns(read_table(spark, tables_dir, "documents"))
    unchanged_rows = to_multiset(docs_df.filter("doc_id is null or doc_id != 10"))
    expected_dtypes = docs_df.dtypes
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = checkpoint(stage(spark, docs_df, tables_dir))
        rows = list(
            (to_multiset(rows) - to_multiset(DROPPED_DOCS_BY_STAGE[name])).elements()
        )
        assert docs_df.dtypes == expected_dtypes
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            [row[:1] for row in rows]
        ), name
    [trimmed_row] = to_multiset(docs_df) - unchanged_rows
    assert trimmed_row[:5] == (10, "Its own líne", None, None, 12)
    tokenized_rows = tokenize(spark, docs_df, tables_dir).collect()
    assert to_multiset([row[:1] for row in tokenized_rows]) == to_multiset(
        [row[:1] for row in rows]
    )
    assert {row.decoded for row in tokenized_rows if row.doc_id == -(2**63)} == {
        "the</w> least</w> id</w>"
    }


def test_keeps_single_line_passage_only_in_first_document(spark, tmp_path):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    unique_lines = {
        n: (generate_text(rng, 80), generate_text(rng, 80)) for n in (1, 2, 3)
    }
    rows = [
        (n, f"{first_line}\n{passage}\n{last_line}")
        for n, (first_line, last_line) in unique_lines.items()
    ]
    deduped_df = documents(
        spark,
        [rows[0], (2, "\n".join(unique_lines[2])), (3, "\n".join(unique_lines[3]))],
    )
    expected_df = encode(deduped_df, load_default_vocabulary())
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    assert to_multiset(result_df.select("doc_id", "ids")) == to_multiset(
        expected_df.select("doc_id", "ids")
    )


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS[:20]], ids=["no documents", "only clean ones"]
)
def test_pipeline_keeps_clean_documents(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    assert result_df.columns == ["doc_id", "ids", "decoded", "n_tokens"]
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        [row[:1] for row in rows]
    )
