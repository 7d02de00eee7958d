"""Toxic passage detection for documents of any length.

1. Each word is scored by its log-odds of occurring in a toxic versus a clean document, under a
   Dirichlet prior. Words that do not indicate toxicity share a slightly negative background score.
2. A linear scan finds all maximal-scoring segments of a document (see `segments`).
3. Segment scores follow an extreme-value distribution (Karlin and Altschul, 1990): `n` clean words
   contain about `rate * n * exp(-decay * s)` segments scoring at least `s`. Segments that are
   unlikely in clean text of the same length are reported as passages, and their combined
   significance determines the document score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrays import (
    group_start_mask,
    distinct_per_row,
    parent_indices,
    row_start_mask,
    row_sums,
)
from odflow.llm.documents import select_keys_and_text, exclude_documents
from odflow.llm.segments import maximal_segments
from odflow.llm.texts import Spans, Texts, to_list_array, map_chunks
from odflow.llm.training import sigmoid, fit_logistic, labelled_texts
from odflow.workspace import checkpoint, checkpoint_and_release

# Words too rare to score fall back to the score of their prefix, stored as `stem*`.
STEM_CHARS = 5
STEM_MARKER = "*"
# Pseudocount added to each term's document counts, split in proportion to the class totals.
PRIOR_COUNT = 2.0
# A term must meet both thresholds to enter the lexicon: a log-likelihood ratio against chance
# (reached by about 1 in 100,000 unrelated terms) and a minimum log-odds.
MIN_SUPPORT = 9.0
MIN_LOG_ODDS = 2.3
# A segment is a passage if its E-value (expected count in equally long clean text) is below this.
MAX_E_VALUE = 0.1
# Edge correction: the distribution only holds for long texts. Adding this to every word count keeps
# a single borderline word in a very short text from appearing highly significant.
EDGE_WORDS = 200
N_FOLDS = 5
CHUNK_BYTES = 1 << 20

SCORED_SCHEMA = (
    "doc_id long, text_hash long, score double, "
    "passages array<struct<start:long,end:long,log_odds:double,e_value:double>>"
)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. `codes` indexes the lowercased `terms`."""

    spans: Spans
    codes: np.ndarray
    terms: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> Words:
        """Split texts into alphanumeric words and dictionary-encode them."""
        spans = texts.bare_words()
        raw_words = texts.strings(spans).dictionary_encode()
        lowercased = pc.utf8_lower(
            raw_words.dictionary.cast(pa.string())
        ).dictionary_encode()
        return cls(
            spans,
            lowercased.indices.take(raw_words.indices).to_numpy(),
            lowercased.dictionary,
        )

    def stems(self) -> pa.Array:
        """Return the stem of each term."""
        prefixes = pc.utf8_slice_codeunits(self.terms, 0, STEM_CHARS)
        return pc.binary_join_element_wise(prefixes, STEM_MARKER, "")


class Segments(NamedTuple):
    """Maximal-scoring segments, each with a row index, first and last word index, and score."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words and stems that indicate toxicity, and a background score for other words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def segments(self, words: Words) -> Segments:
        """Return the maximal-scoring segments of each text."""
        lexicon_indices = pc.coalesce(
            *(pc.index_in(x, self.terms) for x in (words.terms, words.stems()))
        )
        term_scores = (
            pa.array(self.log_odds)
            .take(lexicon_indices)
            .fill_null(self.background)
            .to_numpy()
        )
        offsets = words.spans.offsets
        # Consecutive repeats of a word add no evidence, so they score zero.
        scores = np.where(
            group_start_mask(words.codes) | row_start_mask(offsets),
            term_scores[words.codes],
            0,
        )
        records = [
            (
                row,
                offsets[row] + segment.first,
                offsets[row] + segment.last,
                segment.score,
            )
            for row in np.flatnonzero(row_sums(scores > 0, offsets))
            for segment in maximal_segments(scores[offsets[row] : offsets[row + 1]])
        ]
        *index_columns, segment_scores = np.array(records, float).reshape(-1, 4).T
        return Segments(
            *(column.astype(np.int64) for column in index_columns), segment_scores
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in clean text: segments per word and tail decay rate."""

    rate: float
    decay: float

    def log_expected(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the log expected count of segments scoring at least `scores` in `n_words` clean words."""
        return np.log(self.rate * (n_words + EDGE_WORDS)) - self.decay * scores

    def evidence(
        self, row_indices: np.ndarray, scores: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return each text's total segment margin above the significance threshold, log-scaled."""
        margins = np.log(MAX_E_VALUE) - self.log_expected(scores, n_words[row_indices])
        return np.log1p(np.bincount(row_indices, np.maximum(margins, 0), len(n_words)))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null score distribution, and a logistic calibration from evidence to score."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `text_hash`, toxicity probability `score` and significant `passages` per row.

    Each passage has a character range (`end` exclusive), its `log_odds` and an `e_value`: the
    expected number of such passages in clean text of the same length. Rows are scored independently
    from their text, without a shuffle. Null and empty texts have no passages and get the baseline
    score. Empty input returns no rows.
    """

    def score_chunk(chunk: pa.RecordBatch) -> list:
        texts = Texts.of(chunk["text"])
        words = Words.of(texts)
        segments = model.lexicon.segments(words)
        n_words = np.diff(words.spans.offsets)
        evidence = model.law.evidence(segments.row, segments.score, n_words)
        e_values = np.exp(model.law.log_expected(segments.score, n_words[segments.row]))
        is_significant = e_values < MAX_E_VALUE
        row_indices, first, last, log_odds = (
            column[is_significant] for column in segments
        )
        starts = _byte_to_char_offsets(texts, row_indices, words.spans.starts[first])
        ends = _byte_to_char_offsets(texts, row_indices, words.spans.ends[last])
        passages = pa.StructArray.from_arrays(
            [starts, ends, log_odds, e_values[is_significant]],
            ["start", "end", "log_odds", "e_value"],
        )
        return [
            chunk["doc_id"],
            chunk["text_hash"],
            sigmoid(model.intercept + model.slope * evidence),
            to_list_array(
                np.searchsorted(row_indices, np.arange(len(chunk) + 1)), passages
            ),
        ]

    return map_chunks(
        select_keys_and_text(docs), score_chunk, SCORED_SCHEMA, chunk_bytes=CHUNK_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    toxic_docs = score_toxicity(docs, model).filter(F.col("score") >= threshold)
    return exclude_documents(docs, checkpoint(toxic_docs.drop("passages")))


def _byte_to_char_offsets(
    texts: Texts, row_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert batch-level byte offsets to character offsets within each text."""
    continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
    text_starts = texts.offsets[row_indices]
    return (
        byte_offsets
        - text_starts
        - (
            continuation_offsets.searchsorted(byte_offsets)
            - continuation_offsets.searchsorted(text_starts)
        )
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model with at most `max_terms` terms on at most `max_rows` labelled documents.

    The null distribution and calibration are cross-fitted: each document is scored with a lexicon
    built from the other folds to avoid target leakage. See `labelled_texts` for how invalid labels
    are handled. With no valid labels, the model scores every document 0.5.
    """
    sample = labelled_texts(docs, labels, label, max_rows)
    # Deduplicate texts; otherwise every word in a heavily duplicated toxic text would look toxic.
    train_df = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    train_df = checkpoint_and_release(
        train_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)))
    )
    counts = _count_terms(train_df, max_terms)
    out_of_fold = _scan_out_of_fold(
        train_df, [counts.lexicon(without_fold=fold) for fold in range(N_FOLDS)]
    )
    targets = out_of_fold["label"].to_numpy()
    n_words = out_of_fold["n_words"].to_numpy()
    row_indices = parent_indices(pc.list_value_length(out_of_fold["scores"]).to_numpy())
    scores = pc.list_flatten(out_of_fold["scores"]).to_numpy()

    # Add one pseudo-observation at the theoretical mean to keep the estimates finite.
    clean_scores = np.append(scores[targets[row_indices] == 0], 1.0)
    null_distribution = ExtremeValueLaw(
        len(clean_scores) / (n_words[targets == 0].sum() + 1), 1 / clean_scores.mean()
    )
    evidence = null_distribution.evidence(row_indices, scores, n_words)
    intercept, (slope,) = fit_logistic(evidence[:, None], targets, ridge=0.01)
    return ToxicityModel(counts.lexicon(), null_distribution, intercept, slope)


@dataclass(frozen=True)
class TermCounts:
    """Document frequencies by term, fold and label, with totals over all words by fold and label."""

    terms: pa.Array
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Build a lexicon of the terms that indicate toxicity, optionally holding out one fold."""
        fold_mask = np.arange(N_FOLDS) != without_fold
        n_clean, n_toxic = self.counts[:, fold_mask].sum(axis=1).T
        total_clean, total_toxic = self.totals[fold_mask].sum(axis=0) + 1
        toxic_rate = total_toxic / (total_toxic + total_clean)
        log_odds = np.log(
            (n_toxic / toxic_rate + PRIOR_COUNT)
            / (n_clean / (1 - toxic_rate) + PRIOR_COUNT)
        )
        n_docs = np.maximum(n_clean + n_toxic, 1)
        log_likelihood_ratio = sum(
            count * np.log(np.maximum(count, 1) / (n_docs * expected_rate))
            for count, expected_rate in (
                (n_toxic, toxic_rate),
                (n_clean, 1 - toxic_rate),
            )
        )
        is_selected = (log_likelihood_ratio >= MIN_SUPPORT) & (log_odds >= MIN_LOG_ODDS)
        is_selected_word = is_selected & ~pc.ends_with(
            self.terms, STEM_MARKER
        ).to_numpy(zero_copy_only=False)
        background_ratio = (1 - n_toxic[is_selected_word].sum() / total_toxic) / (
            1 - n_clean[is_selected_word].sum() / total_clean
        )
        return Lexicon(
            self.terms.filter(is_selected),
            log_odds[is_selected],
            float(np.log(background_ratio)),
        )


def _count_terms(train_df: DataFrame, max_terms: int) -> TermCounts:
    count_cols = [
        f"{name}_{fold}" for fold in range(N_FOLDS) for name in ("clean", "toxic")
    ]

    def count_chunk(chunk: pa.RecordBatch) -> list:
        words = Words.of(Texts.of(chunk["text"]))
        stems = words.stems().dictionary_encode()
        col_indices = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()

        def count_documents(codes: np.ndarray, n_terms: int) -> np.ndarray:
            distinct_codes, offsets = distinct_per_row(codes, words.spans.offsets)
            flat_indices = (
                np.repeat(col_indices * n_terms, np.diff(offsets)) + distinct_codes
            )
            return np.bincount(
                flat_indices, minlength=len(count_cols) * n_terms
            ).reshape(len(count_cols), n_terms)

        word_counts = count_documents(words.codes, len(words.terms))
        stem_counts = count_documents(
            stems.indices.to_numpy()[words.codes], len(stems.dictionary)
        )
        # The empty string is a sentinel term for the totals row.
        terms = pa.concat_arrays([pa.array([""]), words.terms, stems.dictionary])
        return [
            terms,
            *np.hstack(
                [word_counts.sum(axis=1, keepdims=True), word_counts, stem_counts]
            ),
        ]

    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    partial_counts = map_chunks(
        train_df, count_chunk, schema, chunk_bytes=4 * CHUNK_BYTES
    )
    counts = checkpoint(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )
    totals_row = counts.filter("term = ''").select(count_cols).first() or [0] * len(
        count_cols
    )
    totals = np.reshape(totals_row, (N_FOLDS, 2))
    n_toxic = sum(map(F.col, count_cols[1::2]))
    n_docs = sum(map(F.col, count_cols))
    toxic_rate = float((totals[:, 1].sum() + 1) / (totals.sum() + 2))
    scaled_residual = (n_toxic - toxic_rate * n_docs) / F.sqrt(n_docs)
    candidates = counts.filter((F.col("term") != "") & (n_toxic > 1)).orderBy(
        scaled_residual.desc(), "term"
    )
    table = candidates.limit(max_terms).toArrow()
    count_matrix = np.column_stack([table[name].to_numpy() for name in count_cols])
    return TermCounts(
        table["term"].combine_chunks(), count_matrix.reshape(-1, N_FOLDS, 2), totals
    )


def _scan_out_of_fold(train_df: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Return the `label`, `n_words` and out-of-fold segment `scores` for each training row."""

    def score_chunk(chunk: pa.RecordBatch) -> list:
        parts = []
        for fold, lexicon in enumerate(lexicons):
            fold_rows = chunk.filter(pc.equal(chunk["fold"], fold))
            words = Words.of(Texts.of(fold_rows["text"]))
            segments = lexicon.segments(words)
            scores = to_list_array(
                np.searchsorted(segments.row, np.arange(len(fold_rows) + 1)),
                segments.score,
            )
            n_words = pa.array(np.diff(words.spans.offsets))
            parts.append([fold_rows["doc_id"], fold_rows["label"], n_words, scores])
        return [pa.concat_arrays(column) for column in zip(*parts)]

    schema = "doc_id long, label int, n_words long, scores array<double>"
    return (
        map_chunks(train_df, score_chunk, schema, chunk_bytes=4 * CHUNK_BYTES)
        .toArrow()
        .sort_by("doc_id")
    )
