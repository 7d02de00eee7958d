"""Document fingerprints based on locally consistent parsing.

A text's bytes are grouped into phrases, which are grouped recursively up to a single root. Each
phrase is identified by a hash of its children. Phrase boundaries come from deterministic coin
tossing (Cole and Vishkin, 1986), which depends only on a few neighbours. Identical passages thus
parse the same way at any position, except for a few phrases per level at their boundaries.

A fingerprint is the root hash, a colon, and a MinHash sketch of the phrase hashes, in hex.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrays import (
    group_start_mask,
    group_starts_and_sizes,
    mix64,
    concat_ranges,
    row_start_mask,
    iter_batch_ranges,
)
from odflow.llm.documents import unique_column_name, whole_text
from odflow.llm.texts import Texts

# Four rounds reduce 64-bit hashes to six labels, so every phrase has fewer than 16 children.
COIN_TOSS_ROUNDS = 4
POSITION_MULTIPLIERS = mix64(np.arange(256, 272)) | 1
BYTE_HASHES = mix64(np.arange(256))

SKETCH_BINS = 64
ROOT_DIGITS, BIN_DIGITS = 16, 4
EMPTY_BIN = np.iinfo(np.uint64).max
BATCH_BYTES = 1 << 18


def add_fingerprints(
    df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add fingerprint columns.

    `columns` maps input to output column names and defaults to `{"text": "fingerprint"}`.

    A fingerprint depends only on the full text, with null treated as empty. All rows and columns
    are preserved, except that an output column overwrites an existing column of the same name.
    """
    columns = columns or {"text": "fingerprint"}

    @F.arrow_udf("array<string>")
    def fingerprint_udf(*texts: pa.Array) -> pa.Array:
        row_bytes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
        )
        batches = [pa.array([], pa.string())]
        for start, end in iter_batch_ranges(row_bytes, BATCH_BYTES):
            encoded = pa.concat_arrays(
                [column[start:end] for column in texts]
            ).dictionary_encode()
            indices_by_row = (
                encoded.indices.to_numpy().reshape(len(texts), -1).T.ravel()
            )
            batches.append(
                pa.array(fingerprint_texts(Texts.of(encoded.dictionary))).take(
                    indices_by_row
                )
            )
        offsets = np.arange(len(row_bytes) + 1, dtype=np.int32) * len(texts)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(batches))

    temp_col = unique_column_name(df, "fingerprints")
    df = df.withColumn(temp_col, fingerprint_udf(*map(whole_text, columns)))
    output_columns = {
        name: F.col(temp_col)[i] for i, name in enumerate(columns.values())
    }
    return df.withColumns(output_columns).drop(temp_col)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Identical texts score 1, including two empty texts.
    """

    def extract_bins(fingerprint: Column | str) -> Column:
        sketch = F.substring(fingerprint, ROOT_DIGITS + 2, SKETCH_BINS * BIN_DIGITS)
        return F.regexp_extract_all(sketch, F.lit("." * BIN_DIGITS), 0)

    def compare_bins(left_bin: Column, right_bin: Column) -> Column:
        return F.when(left_bin != right_bin, "differs").when(
            left_bin != "0" * BIN_DIGITS, "agrees"
        )

    def match_ratio(comparisons: Column) -> Column:
        n_matches = F.size(F.array_remove(comparisons, "differs"))
        return F.coalesce(F.try_divide(n_matches, F.size(comparisons)), F.lit(1.0))

    comparisons = F.array_compact(
        F.zip_with(extract_bins(left), extract_bins(right), compare_bins)
    )
    # Wrap in a single-element array so the comparison is evaluated once despite being used twice.
    return F.transform(F.array(comparisons), match_ratio)[0]


def fingerprint_texts(texts: Texts) -> list[str]:
    """Compute the fingerprint of each text."""
    roots = np.zeros(len(texts.offsets) - 1, np.uint64)
    min_hashes = np.full(len(roots) * SKETCH_BINS, EMPTY_BIN)
    for level, (hashes, rows, counts) in enumerate(parse(texts)):
        roots[rows] = hashes[np.cumsum(counts) - 1]
        bins = np.repeat(rows * SKETCH_BINS, counts) + (hashes % SKETCH_BINS).view(
            np.int64
        )
        # The shortest phrases are common to all texts in a language, so they only fill empty bins.
        np.minimum.at(min_hashes, bins, hashes >> 8 | np.uint64(level == 0) << 62)
    short_hashes = np.where(min_hashes == EMPTY_BIN, 0, min_hashes % 0xFFFF + 1).astype(
        ">u2"
    )
    sketches = short_hashes.reshape(-1, SKETCH_BINS)
    return [
        f"{root:016x}:{sketch.tobytes().hex()}" for root, sketch in zip(roots, sketches)
    ]


def parse(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's phrase hashes, the rows that reach it, and their phrase counts."""
    hashes = BYTE_HASHES.take(texts.data)
    is_row_start = row_start_mask(texts.offsets)
    rows = np.flatnonzero(np.diff(texts.offsets))
    while len(rows):
        hashes, is_row_start = _collapse_runs(hashes, is_row_start)
        starts, sizes = group_starts_and_sizes(_phrase_starts(hashes, is_row_start))
        hashes = mix64(
            np.add.reduceat(
                hashes * POSITION_MULTIPLIERS.take(concat_ranges(0, sizes)), starts
            )
        )
        is_row_start = is_row_start[starts]
        _, counts = group_starts_and_sizes(is_row_start)
        yield hashes, rows, counts
        is_active = np.repeat(counts > 1, counts)
        hashes = hashes[is_active]
        is_row_start = is_row_start[is_active]
        rows = rows[counts > 1]


def _collapse_runs(
    hashes: np.ndarray, is_row_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of equal hashes into one, as coin tossing requires neighbours to differ."""
    starts, sizes = group_starts_and_sizes(group_start_mask(hashes) | is_row_start)
    hashes = hashes[starts]
    runs = np.flatnonzero(sizes > 1)
    hashes[runs] = mix64(hashes[runs] + sizes[runs].astype(np.uint64))
    return hashes, is_row_start[starts]


def _phrase_starts(hashes: np.ndarray, is_row_start: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts: each text's start and local maxima of coin-toss labels."""
    labels = hashes
    for _ in range(COIN_TOSS_ROUNDS):
        # Relabel with the index and value of the lowest bit that differs from the left neighbour.
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[is_row_start] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Skip peaks in the second or last position, which would create a single-child phrase.
    return is_row_start | is_peak & ~np.roll(is_row_start, 1) & ~np.roll(
        is_row_start, -1
    )
