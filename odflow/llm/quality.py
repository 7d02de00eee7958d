"""Document quality scoring with a small, interpretable rule ensemble over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from odflow.llm.arrays import (
    group_start_mask,
    distinct_per_row,
    row_start_mask,
    row_sums,
)
from odflow.llm.documents import select_id_and_text
from odflow.llm.rules import RuleEnsemble, fit_rules
from odflow.llm.texts import DIGIT, LOWER, PUNCTUATION, SYMBOL, UPPER, Texts, map_chunks
from odflow.llm.training import labelled_texts

CHARACTER_SHARES = {
    "lower_case_share": LOWER,
    "upper_case_share": UPPER,
    "digit_share": DIGIT,
    "punctuation_share": PUNCTUATION,
    "symbol_share": SYMBOL,
}
STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    *CHARACTER_SHARES,
    "non_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "unfinished_line_share",
)
SENTENCE_ENDS = np.frombuffer(b".?!\"'", np.uint8)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 30_000,
    n_trees: int = 40,
    depth: int = 3,
    lasso: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_rows` labelled documents. Print it to inspect the rules.

    Only the statistics of those rows, not their text, are collected to the driver. See
    `labelled_texts` for how invalid labels are handled. Without usable labels the model scores
    every document 0.5.
    """
    stats_df = _with_statistics(
        labelled_texts(docs, labels, label_col, max_rows), "doc_id long, label int"
    )
    sample = stats_df.toArrow().sort_by("doc_id")
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    targets = sample["label"].to_numpy()
    return fit_rules(statistics, targets, n_trees=n_trees, depth=depth, lasso=lasso)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id`, the `STATISTICS` and `score` (the probability of label 1) for each row.

    Scores depend only on the text, not the id. Empty input returns no rows.
    """
    return text_statistics(docs).withColumn("score", model.probability())


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the full-text `STATISTICS` for each row; all 0 for null or empty text."""
    return _with_statistics(select_id_and_text(docs), "doc_id long")


def _with_statistics(df: DataFrame, passthrough_schema: str) -> DataFrame:
    def featurize(chunk: pa.RecordBatch) -> list:
        statistics = _compute_statistics(Texts.of(chunk["text"]))
        return [
            *chunk.drop_columns("text").columns,
            *(statistics[name] for name in STATISTICS),
        ]

    return map_chunks(
        df,
        featurize,
        ", ".join([passthrough_schema, *(f"{name} double" for name in STATISTICS)]),
    )


def _compute_statistics(texts: Texts) -> dict[str, np.ndarray]:
    def share(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return row_sums(flags, offsets) / np.maximum(np.diff(offsets), 1)

    def repeated_share(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n_duplicates = np.diff(offsets) - np.diff(distinct_per_row(values, offsets)[1])
        return n_duplicates / np.maximum(np.diff(offsets), 1)

    char_classes = texts.kinds()
    words = texts.spaced_words()
    lines = texts.runs(texts.data != ord("\n"))
    word_hashes = texts.hashes(words.starts, words.ends)
    n_words = np.diff(words.offsets)
    repeats_previous_word = ~group_start_mask(word_hashes) & ~row_start_mask(
        words.offsets
    )
    lacks_end_punctuation = ~np.isin(texts.data[lines.ends - 1], SENTENCE_ENDS)
    line_hashes = texts.hashes(lines.starts, lines.ends)
    return {
        "n_words": n_words.astype(float),
        "word_length": row_sums(words.ends - words.starts, words.offsets)
        / np.maximum(n_words, 1),
        "words_per_line": n_words / np.maximum(np.diff(lines.offsets), 1),
        **{
            name: share(char_classes == char_class, texts.offsets)
            for name, char_class in CHARACTER_SHARES.items()
        },
        "non_word_share": share(char_classes[words.starts] > UPPER, words.offsets),
        "stutter_share": share(repeats_previous_word, words.offsets),
        "repeated_word_share": repeated_share(word_hashes, words.offsets),
        "repeated_trigram_share": repeated_share(*texts.shingles(words, 3)),
        "repeated_line_share": repeated_share(line_hashes, lines.offsets),
        "unfinished_line_share": share(lacks_end_punctuation, lines.offsets),
    }
