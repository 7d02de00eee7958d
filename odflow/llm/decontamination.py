"""Detect benchmark items in documents that may be thousands of times longer.

Plain MinHash fails here because an item and a long document that contains it have a tiny Jaccard
similarity. Following LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each
partition converts the containment threshold into its own Jaccard bound. Documents are sketched in
windows of the partition's size, so the bound is independent of document length. An item that
shares a min-hash with any window is then verified exactly against the full document.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrays import (
    HashLookup,
    group_start_mask,
    distinct_per_row,
    group_starts_and_sizes,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)
from odflow.llm.documents import (
    DOC_KEYS,
    join_by_doc_keys,
    select_keys_and_text,
    whole_text,
    exclude_documents,
)
from odflow.llm.texts import Spans, Texts, to_list_array, map_chunks
from odflow.workspace import checkpoint, step_tables

# Partitions hold items with up to 16, 32, 64, ... distinct shingles, or with exactly one.
MIN_PARTITION_SIZE = 16
SKETCH_SCHEMA = "item_id long, width long, partition long, shingles array<long>, min_hashes array<long>"
MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"


class Partition(NamedTuple):
    """Items with up to `size` shingles of `width` words, with one lookup per hash function."""

    width: int
    size: int
    items: np.ndarray
    lookups: list[HashLookup]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    *,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id` and `containment` for each document-item match.

    Containment is the fraction of an item's distinct shingles found anywhere in the document, and
    must be at least `threshold`. Words are lowercased runs of letters and digits. Reported values
    are exact, and the false negative probability per match is at most `miss_chance`.

    Texts without words match nothing. An item with fewer than `shingle_words` words matches any
    document that contains those words consecutively. Items are deduplicated, duplicate documents
    each produce their own rows, and null ids are preserved. If either input is empty, so is the
    result.

    Executors compute a table of item shingles and min-hashes, which is broadcast one block of about
    `block_bytes` at a time. The corpus is scanned once per block and never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), whole_text().alias("text")
    ).distinct()
    sketch_fn = partial(
        _sketch_items, threshold=threshold, width=shingle_words, miss_chance=miss_chance
    )
    with step_tables(docs.sparkSession) as materialize:
        sketches = materialize(map_chunks(items, sketch_fn, SKETCH_SCHEMA))
        n_hashes = (
            sketches.agg(F.sum(F.size("shingles") + F.size("min_hashes"))).first()[0]
            or 0
        )
        n_blocks = 8 * n_hashes // block_bytes + 1

        def search_block(block_id: int) -> DataFrame:
            in_block = (
                F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_blocks)) == block_id
            )
            index = ItemIndex(sketches.filter(in_block).toArrow(), threshold)
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
            matches = map_chunks(
                select_keys_and_text(docs),
                lambda chunk: broadcast_index.value.matches(chunk),
                MATCH_SCHEMA,
            )
            try:
                return materialize(matches)
            finally:
                broadcast_index.destroy()

        return checkpoint(reduce(DataFrame.union, map(search_block, range(n_blocks))))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and maximum `containment` per row.

    Uncontaminated rows have no items and containment 0. See `find_benchmark_items` for `options`.
    """
    matches_by_doc = find_benchmark_items(docs, benchmark, **options).groupBy(*DOC_KEYS)
    summary = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_by_doc_keys(select_keys_and_text(docs).drop("text"), summary).select(
        "doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by `find_benchmark_items`, preserving all columns."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, **options))


def _tokenize_words(column: pa.Array) -> tuple[Texts, Spans]:
    texts = Texts.of(pc.utf8_lower(column))
    return texts, texts.bare_words()


def _sketch_items(
    chunk: pa.RecordBatch, threshold: float, width: int, miss_chance: float
) -> list:
    """Compute MinHash sketches as `SKETCH_SCHEMA` columns, skipping items without words."""
    texts, words = _tokenize_words(chunk["text"])
    shingles, offsets = distinct_per_row(*texts.shingles(words, width))
    widths = np.minimum(np.diff(words.offsets), width)
    for short_width in set(widths.tolist()) - {0, width}:
        short_shingles, short_offsets = texts.shingles(words, short_width)
        short_items = np.flatnonzero(widths == short_width)
        shingles[offsets[short_items]] = short_shingles[short_offsets[short_items]]
    items = np.flatnonzero(widths)
    sizes = np.diff(offsets)[items]
    partition_sizes = np.maximum(
        1 << np.ceil(np.log2(sizes)).astype(np.int64), MIN_PARTITION_SIZE
    )
    # A shared shingle is the min-hash of both its item and its window with probability at least
    # 1 / (item size + window size). These probabilities add up whichever windows hold the shingles.
    collision_prob = threshold * sizes / (sizes + partition_sizes)
    hash_counts = np.ceil(math.log(miss_chance) / np.log1p(-collision_prob)).astype(
        np.int64
    )
    # Single-shingle items are checked against every document shingle, so they cannot be missed.
    partition_sizes[sizes == 1] = hash_counts[sizes == 1] = 1
    hash_offsets = sizes_to_offsets(hash_counts)
    min_hashes = np.empty(hash_counts.sum(), np.uint64)
    for i, multiplier in enumerate(_minhash_multipliers(hash_counts.max(initial=0))):
        active = np.flatnonzero(hash_counts > i)
        min_hashes[hash_offsets[active] + i] = np.minimum.reduceat(
            shingles * multiplier, offsets[items]
        )[active]
    hash_columns = to_list_array(
        sizes_to_offsets(sizes), shingles.view(np.int64)
    ), to_list_array(hash_offsets, min_hashes.view(np.int64))
    return [chunk["item_id"].take(items), widths[items], partition_sizes, *hash_columns]


def _ragged_hashes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy().view(np.uint64), sizes_to_offsets(
        rows.value_lengths().to_numpy()
    )


class ItemIndex:
    """LSH index for one block of items, with their shingles and min-hashes by size partition."""

    def __init__(self, sketches: pa.Table, threshold: float) -> None:
        self._threshold = threshold
        self._item_ids = sketches["item_id"].combine_chunks()
        self._shingles, self._offsets = _ragged_hashes(sketches["shingles"])
        self._sizes = np.diff(self._offsets)
        min_hashes, hash_offsets = _ragged_hashes(sketches["min_hashes"])
        hash_counts = np.diff(hash_offsets)
        widths = sketches["width"].to_numpy()
        partition_sizes = sketches["partition"].to_numpy()
        # Sort so that the items using any given hash function form a prefix of their partition.
        order = np.argsort(-hash_counts, kind="stable")
        self._partitions = []
        for width, size in sorted(set(zip(widths.tolist(), partition_sizes.tolist()))):
            items = order[(widths[order] == width) & (partition_sizes[order] == size)]
            keys = (
                min_hashes[hash_offsets[items[hash_counts[items] > i]] + i]
                for i in range(hash_counts[items[0]])
            )
            self._partitions.append(
                Partition(width, size, items, list(map(HashLookup, keys)))
            )

    def matches(self, chunk: pa.RecordBatch) -> list:
        """Return the item matches for a batch of documents as `MATCH_SCHEMA` columns."""
        texts, words = _tokenize_words(chunk["text"])
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for width in {partition.width for partition in self._partitions}:
            results.append(self._contained(width, *texts.shingles(words, width)))
        rows, items, containment = map(np.concatenate, zip(*results))
        return [
            *chunk.select(DOC_KEYS).take(rows).columns,
            self._item_ids.take(items),
            containment,
        ]

    def _contained(
        self, width: int, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return the row, item and containment of each verified match at shingle size `width`."""
        rows, items = self._candidates(width, shingles, offsets)
        overlaps = np.zeros(len(rows), np.int64)
        for start, count in zip(*group_starts_and_sizes(group_start_mask(rows))):
            row = rows[start]
            candidates = items[start : start + count]
            item_shingles = self._shingles[
                concat_ranges(self._offsets[candidates], self._sizes[candidates])
            ]
            in_doc = np.isin(item_shingles, shingles[offsets[row] : offsets[row + 1]])
            overlaps[start : start + count] = row_sums(
                in_doc, sizes_to_offsets(self._sizes[candidates])
            )
        containment = overlaps / self._sizes[items]
        is_match = containment >= self._threshold
        return rows[is_match], items[is_match], containment[is_match]

    def _candidates(
        self, width: int, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return the distinct (row, item) pairs that share a min-hash, sorted by row."""
        pairs = [np.zeros(0, np.int64)]
        for _, size, items, lookups in (
            p for p in self._partitions if p.width == width
        ):
            n_windows = -(-np.diff(offsets) // size)
            window_rows = parent_indices(n_windows)
            starts = offsets[window_rows] + size * concat_ranges(0, n_windows)
            for multiplier, lookup in zip(_minhash_multipliers(len(lookups)), lookups):
                window_idx, item_idx = lookup.matches(
                    np.minimum.reduceat(shingles * multiplier, starts)
                )
                pairs.append(window_rows[window_idx] << 32 | items[item_idx])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each a different pseudorandom permutation of well-mixed hashes."""
    return mix64(np.arange(count)) | 1
