"""Join-based corpus encoding and decoding that encodes each distinct word exactly once.

Texts are split into words, and Spark builds a table mapping each distinct word to its token ids.
The most frequent words, which are also the hot keys, are broadcast and joined map-side. Only the
remaining occurrences go through a shuffle join, and their ids are merged back by position. Decoding
joins the ids with the vocabulary's fixed-size piece table, which is also broadcast.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrays import HashLookup, sizes_to_offsets, row_sums
from odflow.llm.documents import (
    DOC_KEYS,
    join_by_doc_keys,
    select_id_and_text,
    select_keys_and_text,
)
from odflow.llm.texts import Texts, to_list_array, map_chunks
from odflow.llm.vocabulary import WordVocabulary
from odflow.workspace import checkpoint_and_release

# Longer words are never broadcast, so the number of words bounds the size of a broadcast.
MAX_COMMON_WORD_LENGTH = 32
# Chunk sizes, in bytes of text, for word counting and word lookup respectively.
COUNTED_BYTES, LOOKED_UP_BYTES = 4 << 20, 1 << 20
# Number of common words hashed per batch.
WORDS_PER_BATCH = 1 << 16


def encode(
    docs: DataFrame,
    vocabulary: WordVocabulary,
    *,
    decoded: bool = False,
    common_words: int = 10**6,
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, without adding BOS/EOS tokens.

    Null, empty and blank texts produce no ids. Special-token strings in the text are encoded as
    those tokens. Each row gets the ids of its own text, even if its `doc_id` is null or duplicated.
    Empty input returns no rows. `decoded=True` adds the output of `decode` within the same tasks.
    `common_words` caps the number of broadcast words and does not affect the result.
    """
    docs, words = select_keys_and_text(docs), checkpoint_and_release(count_words(docs))
    is_common = _is_common(words, common_words)
    common = _CommonWords(
        build_word_table(words.filter(is_common), vocabulary).toArrow()
    )
    rare_words = build_word_table(words.filter(~is_common), vocabulary)
    rare_by_doc = (
        _find_rare_occurrences(docs, common).join(rare_words, "word").groupBy(*DOC_KEYS)
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_tokens = rare_by_doc.agg(
        F.flatten(ordered_ids).alias("rare_ids"),
        F.transform(ordered_ids, F.size).alias("rare_sizes"),
    )
    joined = join_by_doc_keys(
        _pack_word_indices(docs, common), checkpoint_and_release(rare_tokens)
    )
    pieces = vocabulary.pieces

    def build_output(chunk: pa.RecordBatch) -> list:
        ids = _assemble_token_ids(chunk, common)
        return (
            [chunk["doc_id"], ids, _decode_ids(ids, pieces)]
            if decoded
            else [chunk["doc_id"], ids]
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_chunks(joined, build_output, schema, by="outline")


def decode(df: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Add a `decoded` column containing the space-separated pieces for `ids`.

    Special tokens are decoded to their strings. Null and unknown ids are skipped, and a null or
    empty list decodes to an empty string. An existing `decoded` column is replaced.
    """
    df, pieces = df.drop("decoded"), vocabulary.pieces

    def decode_chunk(chunk: pa.RecordBatch) -> list:
        return [*chunk.columns, _decode_ids(chunk["ids"], pieces)]

    return map_chunks(
        df, decode_chunk, f"{df.schema.toDDL()}, decoded string", by="ids"
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count`."""

    def count_chunk(chunk: pa.RecordBatch) -> list:
        words, _ = _split_words(chunk["text"])
        return [words.dictionary, np.bincount(words.indices)]

    partial_counts = map_chunks(
        select_id_and_text(docs),
        count_chunk,
        "word string, n long",
        chunk_bytes=COUNTED_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("count"))


def build_word_table(words: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Add each word's token `ids` to a table of `word` and `count`."""

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        return [*chunk.columns, vocabulary.encode(chunk["word"])]

    return map_chunks(
        words, encode_chunk, "word string, count long, ids array<int>", by="word"
    )


class _CommonWords:
    """The broadcast part of the word table, sorted by descending frequency and compressed."""

    def __init__(self, table: pa.Table) -> None:
        sink = pa.BufferOutputStream()
        sorted_table = table.sort_by([("count", "descending"), ("word", "ascending")])
        pq.write_table(sorted_table.drop_columns("count"), sink, compression="zstd")
        self._packed = sink.getvalue().to_pybytes()

    def _column(self, name: str) -> pa.Array:
        table = pq.ParquetFile(pa.BufferReader(self._packed)).read(
            [name], use_threads=False
        )
        return table[name].combine_chunks()

    @cached_property
    def ids(self) -> pa.Array:
        """The token ids of each word, in table order."""
        return self._column("ids")

    @cached_property
    def _index(self) -> tuple[pa.Array, HashLookup]:
        words = self._column("word")
        batches = (
            words[i : i + WORDS_PER_BATCH]
            for i in range(0, len(words) + 1, WORDS_PER_BATCH)
        )
        lookup = HashLookup(np.concatenate(list(map(_hash_words, batches))))
        pa.default_memory_pool().release_unused()
        return words, lookup

    def rows_of(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each word's row index in the table, or -1 for rare words."""
        table_words, lookup = self._index
        probe_indices, rows = lookup.matches(_hash_words(words.dictionary))
        is_match = np.asarray(
            pc.equal(words.dictionary.take(probe_indices), table_words.take(rows))
        )
        row_indices = np.full(len(words.dictionary), -1, np.int32)
        row_indices[probe_indices[is_match]] = rows[is_match]
        return row_indices[words.indices.to_numpy()]


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def _split_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts and return the dictionary-encoded words with per-text offsets."""
    texts = Texts.of(column)
    spans = texts.spaced_words()
    return texts.strings(spans).dictionary_encode(), spans.offsets


def _is_common(words: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most `limit` short words, using a frequency threshold."""
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_LENGTH
    freq_bin = F.floor(8 * F.log2("count"))
    histogram = words.filter(is_short).groupBy(freq_bin).count().collect()
    for threshold, n_words in sorted(histogram, reverse=True):
        limit -= n_words
        if limit < 0:
            return is_short & (freq_bin > threshold)
    return is_short


def _find_rare_occurrences(docs: DataFrame, common: _CommonWords) -> DataFrame:
    """Return each occurrence of a rare `word` with its document keys and `position`."""

    def extract_rare_words(chunk: pa.RecordBatch) -> list:
        words, offsets = _split_words(chunk["text"])
        rare_indices = np.flatnonzero(common.rows_of(words) < 0)
        rows = np.searchsorted(offsets, rare_indices, "right") - 1
        doc_keys = chunk.select(DOC_KEYS).take(rows)
        return [
            *doc_keys.columns,
            rare_indices - offsets[rows],
            words.take(rare_indices).dictionary_decode(),
        ]

    schema = "doc_id long, text_hash long, position int, word string"
    return map_chunks(docs, extract_rare_words, schema, chunk_bytes=LOOKED_UP_BYTES)


def _pack_word_indices(docs: DataFrame, common: _CommonWords) -> DataFrame:
    """Encode each text as `n_words` common-word indices, compressed to about a third its size."""

    def pack_chunk(chunk: pa.RecordBatch) -> list:
        codec, (words, offsets) = pa.Codec("zstd", 1), _split_words(chunk["text"])
        byte_planes = (common.rows_of(words) + 1).view(np.uint8).reshape(-1, 4).T.copy()
        compressed = [
            codec.compress(byte_planes[:, start:end].ravel(), asbytes=True)
            for start, end in pairwise(offsets)
        ]
        return [*chunk.select(DOC_KEYS).columns, np.diff(offsets), compressed]

    schema = "doc_id long, text_hash long, n_words long, outline binary"
    return map_chunks(docs, pack_chunk, schema, chunk_bytes=LOOKED_UP_BYTES)


def _assemble_token_ids(chunk: pa.RecordBatch, common: _CommonWords) -> pa.Array:
    """Merge the token ids of each document's common and rare words in their original order."""
    codec = pa.Codec("zstd")
    n_words = chunk["n_words"].to_numpy()
    byte_planes = [
        np.frombuffer(
            codec.decompress(compressed.as_buffer(), 4 * size), np.uint8
        ).reshape(4, size)
        for compressed, size in zip(chunk["outline"], n_words)
    ]
    rows = np.hstack(byte_planes).T.copy().view(np.int32).ravel() - 1
    is_rare = rows < 0
    common_ids = common.ids.take(rows[rows >= 0])
    sizes = _interleave(
        is_rare, chunk["rare_sizes"].flatten(), common_ids.value_lengths()
    )
    ids = _interleave(
        np.repeat(is_rare, sizes), chunk["rare_ids"].flatten(), common_ids.flatten()
    )
    return to_list_array(sizes_to_offsets(sizes)[sizes_to_offsets(n_words)], ids)


def _interleave(
    is_rare: np.ndarray, rare_values: pa.Array, common_values: pa.Array
) -> np.ndarray:
    values = np.empty(len(is_rare), np.int32)
    values[is_rare], values[~is_rare] = rare_values, common_values
    return values


def _decode_ids(ids: pa.Array, pieces: pa.RecordBatch) -> pa.Array:
    """Look up token ids in the piece table and concatenate each list's pieces with spaces."""
    matches = pc.index_in(ids.flatten(), pieces["id"])
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    match_offsets = sizes_to_offsets(row_sums(np.asarray(matches.is_valid()), offsets))
    return pc.binary_join(
        to_list_array(match_offsets, pieces["piece"].take(matches.drop_null())), " "
    )
