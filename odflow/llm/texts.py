"""Vectorised byte, word and shingle operations on batches of text within a Spark task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    iter_batch_ranges,
    true_runs,
)

# Approximate bytes of text processed per chunk, which bounds task memory.
CHUNK_BYTES = 1 << 19

# Character classes. Caseless letters and combining marks are treated as lowercase.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE = range(6)
SENTENCE_PUNCTUATION = ".,;:'\"()-?"
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in SENTENCE_PUNCTUATION else SYMBOL


BYTE_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(256)], np.uint8
)


class Spans(NamedTuple):
    """Sorted byte ranges, with offsets marking where each text's ranges begin."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts stored as a ragged array of UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return a view of the texts as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def cells(self) -> np.ndarray:
        """Return the eight bytes starting at each position, packed as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def kinds(self) -> np.ndarray:
        """Return the class of the character that each byte belongs to. Requires valid UTF-8."""
        char_classes = BYTE_CLASSES.take(self.data)
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_codes = np.unique(code_points)
        class_lookup = np.array(
            [_classify_character(chr(code)) for code in unique_codes], np.uint8
        )
        char_classes[non_ascii_indices] = class_lookup[
            np.searchsorted(unique_codes, code_points)
        ][np.cumsum(non_ascii_bytes >= 0xC0) - 1]
        return char_classes

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes in each text where `mask` is true."""
        starts, ends = true_runs(mask, self.offsets)
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def spaced_words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def bare_words(self) -> Spans:
        """Return the spans of alphanumeric words."""
        return self.runs(self.kinds() <= DIGIT)

    def strings(self, spans: Spans) -> pa.Array:
        """Return the text of each span."""
        boundaries = np.append(
            np.column_stack([spans.starts, spans.ends]), len(self.data)
        )
        with_gaps = Texts(self.data, boundaries).to_arrow()
        return with_gaps.take(np.arange(0, len(with_gaps), 2)).view(pa.large_string())

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
        packed_bytes, sizes = self.cells(), ends - starts
        hashes = mix64(
            packed_bytes[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_indices = np.flatnonzero(sizes > 8)
        counts = (sizes[long_indices] - 1) // 8
        range_indices = np.repeat(long_indices, counts)
        block_offsets = 8 * concat_ranges(1, counts)
        tail_blocks = (
            packed_bytes[starts[range_indices] + block_offsets]
            & LOW_BYTE_MASKS[np.minimum(sizes[range_indices] - block_offsets, 8)]
        )
        block_hashes = mix64(mix64(tail_blocks) + block_offsets.astype(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            block_hashes, sizes_to_offsets(counts)[:-1]
        )
        return mix64(hashes)

    def shingles(self, words: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles, in order, as a ragged array.

        A text with fewer words yields a single shingle of all its words, or none if it has no words.
        """
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padded_offsets = words.offsets + width * np.arange(len(words.offsets))
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = self.hashes(
            words.starts, words.ends
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        return mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), sizes_to_offsets(counts)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().fill_null(0).to_numpy()
            * column.type.value_type.byte_width
        )
    return pc.binary_length(column).to_numpy()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    *,
    by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to `df` in chunks. `func` must return the columns of `schema`.

    Each chunk contains whole rows totalling about `chunk_bytes` in the `by` column, which must
    hold text or numeric lists.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_batch_ranges(_sizes(batch[by]), chunk_bytes):
                yield pa.record_batch(
                    list(func(batch[start:end])), schema=output_schema
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)
