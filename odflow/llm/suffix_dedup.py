"""Exact substring deduplication across documents using a sharded suffix array.

A *window* is the first `min_bytes` bytes of a suffix, and its *anchor* is its minimizer: the q-gram
with the smallest hash. Equal windows have equal anchors, so each anchor's suffixes can be sorted
independently of the rest of the corpus. Adjacent windows usually share an anchor and are shuffled
together as one *segment* of text. Spark partitions the segments by anchor, and each task sorts its
suffixes by bucket-pointer refinement. Hashes are only used for partitioning; matching is byte-exact.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrays import (
    GOLDEN_GAMMA,
    HashLookup,
    group_start_mask,
    group_starts_and_sizes,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    row_start_mask,
    row_sums,
    iter_batch_ranges,
    true_runs,
)
from odflow.llm.bucket_pointers import repeated_suffixes
from odflow.llm.documents import DOC_KEYS, join_by_doc_keys, measure_corpus
from odflow.llm.shards import KeyedRecords, Records, Shards, find_hot_keys
from odflow.llm.texts import LOW_BYTE_MASKS, Texts, to_list_array, map_chunks
from odflow.workspace import checkpoint_and_release

# Anchor length relative to the window. Shorter anchors repeat by chance; longer ones add segments.
ANCHOR_LENGTH_RATIO = 0.4
# Number of anchor hash bits to keep, enough to distinguish nearly all anchors within a shard.
ANCHOR_TAG_BITS = 24
# Bytes hashed or sorted per batch, sized to roughly fit the CPU cache.
BATCH_BYTES = 1 << 16
SPAN_COLUMNS = ("start", "end")
SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


class Segments(NamedTuple):
    """A columnar batch of document segments. Known duplicates are shuffled with empty `content`."""

    anchor: np.ndarray
    doc_id: np.ndarray
    text_hash: np.ndarray
    start: np.ndarray
    repeated_bytes: np.ndarray
    content: pa.Array

    def take(self, indices: np.ndarray) -> Segments:
        """Return the segments at the given indices."""
        return Segments(*(column.take(indices) for column in self))

    def sizes(self) -> np.ndarray:
        """Return the content length of each segment in bytes."""
        return np.diff(Texts.of(self.content).offsets)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    passes: int = 2,
    shard_bytes: int = 6 << 20,
    hot_segments: int = 10_000,
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns `doc_id`, `n_bytes`, the removed byte `spans` and the `kept` bytes for each row.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs in a document
    with a smaller id. Matching uses the original input, and spans are maximal, sorted and
    end-exclusive. A span boundary may split a multi-byte character, so `kept` is binary.

    Nothing is removed from null or short texts. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Empty input returns no rows.

    Anchors are processed in `passes` scans, which divides the peak shuffle size (about twice the
    text size) by that factor. Each task receives the segments for about `shard_bytes` of text. To
    limit skew, an anchor with more than `hot_segments` segments is split into individual windows
    and distributed across all tasks. These three parameters do not affect the result.
    """
    if min_bytes < 1 or passes < 1:
        raise ValueError("min_bytes and passes must be at least 1")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    corpus_stats = measure_corpus(docs)
    docs = docs.withColumn(
        "text_hash",
        F.lit(0).cast("long") if corpus_stats.has_unique_ids else F.xxhash64("text"),
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    hot_anchors = HashLookup(
        find_hot_keys(
            docs_with_id,
            lambda chunk: _anchored_ranges(Texts.of(chunk["text"]), min_bytes)[0],
            hot_segments,
        )
    )
    shards = Shards.for_size(corpus_stats.n_bytes // passes, shard_bytes)

    def run_pass(pass_index: int) -> DataFrame:
        def build_records(chunk: pa.RecordBatch) -> KeyedRecords:
            return _to_keyed_records(
                _extract_segments(chunk, min_bytes, pass_index, passes),
                min_bytes,
                hot_anchors,
            )

        def find_spans(records: Records) -> list:
            return _repeated_spans(records, min_bytes)

        spans = shards.apply(
            shards.deal(docs_with_id, build_records), find_spans, SPAN_SCHEMA
        ).groupBy(*DOC_KEYS)
        return checkpoint_and_release(
            spans.agg(*(F.collect_list(name).alias(name) for name in SPAN_COLUMNS))
        )

    spans_by_doc = reduce(DataFrame.union, map(run_pass, range(passes))).groupBy(
        *DOC_KEYS
    )
    spans = spans_by_doc.agg(
        *(
            F.sort_array(F.flatten(F.collect_list(name))).alias(name)
            for name in SPAN_COLUMNS
        )
    )
    return map_chunks(join_by_doc_keys(docs, spans), _remove_spans, RESULT_SCHEMA)


def _window_minimizers(packed_bytes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum q-gram hash of each full window in `packed_bytes`."""
    q = max(1, int(ANCHOR_LENGTH_RATIO * window))
    packed_bytes = packed_bytes & LOW_BYTE_MASKS[min(q, 8)]
    hashes = np.zeros(len(packed_bytes) - q + 1, np.uint64)
    for shift in [*range(0, q - 8, 8), max(q - 8, 0)]:
        hashes ^= packed_bytes[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
    n_covered, n_qgrams = 1, window - q + 1
    while n_covered < n_qgrams:
        step = min(n_covered, n_qgrams - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _anchored_ranges(
    texts: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and end of each maximal run of windows that share an anchor."""
    packed_bytes = texts.cells()
    anchors = np.zeros(len(texts.data), np.uint64)
    for start in range(0, len(packed_bytes) - window + 1, BATCH_BYTES):
        minimizers = _window_minimizers(
            packed_bytes[start : start + BATCH_BYTES + window - 1], window
        )
        anchors[start : start + len(minimizers)] = minimizers
    starts, n_windows = group_starts_and_sizes(
        group_start_mask(anchors) | row_start_mask(texts.offsets)
    )
    text_ends = np.repeat(
        texts.offsets[1:], np.diff(np.searchsorted(starts, texts.offsets))
    )
    ends = np.minimum(starts + n_windows + window - 1, text_ends)
    has_full_window = ends - starts >= window
    return (
        anchors[starts[has_full_window]],
        starts[has_full_window],
        ends[has_full_window],
    )


def _substrings(texts: Texts, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for first, last in iter_batch_ranges(sizes, BATCH_BYTES):
        byte_indices = concat_ranges(starts[first:last], sizes[first:last])
        data[offsets[first] : offsets[last]] = texts.data.take(byte_indices)
    return Texts(data, offsets).to_arrow()


def _extract_segments(
    chunk: pa.RecordBatch, window: int, pass_index: int, passes: int
) -> Segments:
    """Extract the segments in `chunk` whose anchors are assigned to the given pass."""
    texts = Texts.of(chunk["text"])
    ranges = _anchored_ranges(texts, window)
    anchors, starts, ends = (
        column[ranges[0] % passes == pass_index] for column in ranges
    )
    row_indices = parent_indices(np.diff(np.searchsorted(starts, texts.offsets)))
    return Segments(
        anchors,
        chunk["doc_id"].to_numpy()[row_indices],
        chunk["text_hash"].to_numpy()[row_indices],
        starts - texts.offsets[row_indices],
        np.zeros(len(row_indices), np.int64),
        _substrings(texts, starts, ends - starts),
    )


def _to_keyed_records(
    segments: Segments, window: int, hot_anchors: HashLookup
) -> KeyedRecords:
    segments, duplicates = _deduplicate_segments(segments)
    hot_indices, _ = hot_anchors.matches(segments.anchor)
    cold_segments = segments.take(
        np.delete(np.arange(len(segments.anchor)), hot_indices)
    )
    parts = [
        cold_segments,
        duplicates,
        *_deduplicate_segments(_split_into_windows(segments.take(hot_indices), window)),
    ]
    *numeric_columns, contents = zip(*parts)
    anchors, *fields = map(np.concatenate, numeric_columns)
    tags = mix64(~anchors) >> (64 - ANCHOR_TAG_BITS)
    return anchors, Records([tags, *fields], pa.concat_arrays(contents))


def _deduplicate_segments(segments: Segments) -> tuple[Segments, Segments]:
    """Deduplicate locally, returning each content's earliest-document segments and later duplicates."""
    content_ids = segments.content.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, segments.doc_id)
    is_duplicate = segments.doc_id > min_doc_ids[content_ids]
    duplicates = segments.take(np.flatnonzero(is_duplicate))
    duplicate_markers = duplicates._replace(
        anchor=mix64(duplicates.doc_id),
        repeated_bytes=duplicates.sizes(),
        content=pa.repeat(pa.scalar(b"", pa.large_binary()), len(duplicates.doc_id)),
    )
    return segments.take(np.flatnonzero(~is_duplicate)), duplicate_markers


def _split_into_windows(segments: Segments, window: int) -> Segments:
    """Explode segments into one segment per window, using the full window hash as the anchor."""
    texts = Texts.of(segments.content)
    counts = segments.sizes() - window + 1
    segment_indices = parent_indices(counts)
    starts = concat_ranges(texts.offsets[:-1], counts)
    return Segments(
        texts.hashes(starts, starts + window),
        segments.doc_id[segment_indices],
        segments.text_hash[segment_indices],
        concat_ranges(segments.start, counts),
        segments.repeated_bytes[segment_indices],
        _substrings(texts, starts, np.full(len(starts), window)),
    )


def _repeated_spans(records: Records, window: int) -> list[np.ndarray]:
    """Return a shard's byte ranges that also occur in an earlier document, as `SPAN_SCHEMA`."""
    segments = Segments(*records.fields, records.payload)
    known_duplicates = segments.take(np.flatnonzero(segments.repeated_bytes))
    indices = np.flatnonzero(segments.repeated_bytes == 0)
    indices = indices[np.argsort(segments.anchor[indices])]
    distinct, new_duplicates = _deduplicate_segments(
        segments.take(indices[_find_repeated_anchors(segments.anchor[indices])])
    )
    spans = [
        (
            duplicates.doc_id,
            duplicates.text_hash,
            duplicates.start,
            duplicates.start + duplicates.repeated_bytes,
        )
        for duplicates in (known_duplicates, new_duplicates)
    ]
    candidates = distinct.take(_find_repeated_anchors(distinct.anchor))
    group_offsets = sizes_to_offsets(
        group_starts_and_sizes(group_start_mask(candidates.anchor))[1]
    )
    for first, last in iter_batch_ranges(
        row_sums(candidates.sizes(), group_offsets), BATCH_BYTES
    ):
        spans.append(
            _find_duplicate_windows(
                candidates.take(np.arange(group_offsets[first], group_offsets[last])),
                window,
            )
        )
    return [np.concatenate(column) for column in zip(*spans)]


def _find_repeated_anchors(anchors: np.ndarray) -> np.ndarray:
    """Return the indices of repeated values in sorted `anchors`. A unique anchor cannot match."""
    _, counts = group_starts_and_sizes(group_start_mask(anchors))
    return np.flatnonzero(np.repeat(counts > 1, counts))


def _find_duplicate_windows(segments: Segments, window: int) -> tuple:
    texts = Texts.of(segments.content)
    suffixes, pointers = repeated_suffixes(texts, window)
    byte_to_segment = parent_indices(np.diff(texts.offsets))
    doc_ids = segments.doc_id[byte_to_segment[suffixes]]
    group_starts, group_sizes = group_starts_and_sizes(group_start_mask(pointers))
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[suffixes] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    starts, ends = true_runs(is_duplicate, texts.offsets)
    segment_indices = byte_to_segment[starts]
    shift = segments.start[segment_indices] - texts.offsets[segment_indices]
    starts = starts + shift
    ends = ends + shift + window - 1
    return (
        segments.doc_id[segment_indices],
        segments.text_hash[segment_indices],
        starts,
        ends,
    )


def _remove_spans(chunk: pa.RecordBatch) -> list:
    """Merge each document's overlapping spans and remove them, returning `RESULT_SCHEMA` columns."""
    texts = Texts.of(chunk["text"])
    row_indices = parent_indices(chunk["start"].value_lengths().fill_null(0).to_numpy())
    starts, ends = (chunk[name].flatten().to_numpy() for name in SPAN_COLUMNS)
    # Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    is_span_start = group_start_mask(row_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    group_starts, group_sizes = group_starts_and_sizes(is_span_start)
    row_indices = row_indices[group_starts]
    starts = starts[group_starts]
    ends = ends[group_starts + group_sizes - 1]
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(texts.offsets[row_indices] + starts, ends - starts)] = False
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        chunk["doc_id"],
        np.diff(texts.offsets),
        to_list_array(np.searchsorted(row_indices, np.arange(len(chunk) + 1)), spans),
        Texts(
            texts.data[keep_mask], sizes_to_offsets(row_sums(keep_mask, texts.offsets))
        ).to_arrow(),
    ]
