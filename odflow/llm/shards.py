"""Sharded grouping for records that far outnumber documents, such as one record per word.

Shuffling such records as individual Spark rows would be dominated by per-row overhead. Instead,
each task packs the records for a shard into one compressed row (a bundle), and Spark groups the
bundles. The shard count scales with the input, so that a shard always fits in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrays import (
    group_start_mask,
    group_starts_and_sizes,
    mix64,
    sizes_to_offsets,
)
from odflow.llm.texts import Texts, arrow_schema, map_chunks

BUNDLE_SCHEMA = (
    "address long, n_records long, widths binary, fields binary, payload binary"
)
# Bytes of text bundled per chunk. Bundles compress well only when they contain many records.
BUNDLED_TEXT_BYTES = 1 << 21

# Expected number of sampled records for a key right at the hot-key threshold.
HOT_KEY_SAMPLE_HITS = 50
# Any key outside the top MAX_HOT_KEYS accounts for at most 1 / MAX_HOT_KEYS of the records.
MAX_HOT_KEYS = 500_000


class Records(NamedTuple):
    """Columnar records: one integer array per field, plus an optional binary payload per record."""

    fields: Sequence[np.ndarray]
    payload: pa.Array | None = None


# A (keys, records) pair with one key per record. Records with equal keys go to the same shard.
KeyedRecords = tuple[np.ndarray, Records]


@dataclass(frozen=True)
class Shards:
    """Hash partitioning of records into `count` shards.

    A task emits at most `fan_out` bundles at a time. If there are more shards than that, records
    are shuffled in stages: first to ranges of shards, then rebundled for narrower ranges. This
    keeps bundles large at any scale.
    """

    count: int
    fan_out: int = 512

    @classmethod
    def for_size(cls, total: int, per_shard: int) -> Shards:
        """Create enough shards to hold `total` at about `per_shard` each."""
        return cls(total // per_shard + 1)

    def deal(
        self, docs: DataFrame, func: Callable[[pa.RecordBatch], KeyedRecords]
    ) -> DataFrame:
        """Apply `func` to each chunk of documents and bundle the resulting records by shard."""
        return map_chunks(
            docs,
            lambda chunk: self.bundle(*func(chunk)),
            BUNDLE_SCHEMA,
            chunk_bytes=BUNDLED_TEXT_BYTES,
        )

    def bundle(self, keys: np.ndarray, records: Records) -> list:
        """Hash-partition the records by key and pack them into `BUNDLE_SCHEMA` columns."""
        shard_ids = (mix64(keys) % self.count).astype(np.int64)
        return _pack_bundles(shard_ids, records, self._range_within(self.count))

    def apply(
        self, bundles: DataFrame, func: Callable[[Records], Sequence], schema: str
    ) -> DataFrame:
        """Apply `func` to each shard's records. It must return the columns of `schema`."""
        width = self._range_within(self.count)
        while width > 1:
            next_width = self._range_within(width)
            bundles = self._per_group(
                bundles, width, _make_bundler(next_width), BUNDLE_SCHEMA
            )
            width = next_width
        return self._per_group(bundles, 1, lambda _, records: func(records), schema)

    def _range_within(self, n_shards: int) -> int:
        """Return the shards per address needed to cover `n_shards` within the `fan_out` limit."""
        return -(-n_shards // self.fan_out)

    def _per_group(
        self, bundles: DataFrame, width: int, func: Callable, schema: str
    ) -> DataFrame:
        output_schema = arrow_schema(schema)

        def process_group(group: pa.Table) -> pa.Table:
            return pa.table(list(func(*_unpack_bundles(group))), schema=output_schema)

        # An address covering `width` shards is salted into `width` groups. The salt comes from the
        # source partition id, so a retried task sends every record to the same group.
        salted = bundles.withColumn("salt", F.spark_partition_id() % width)
        return salted.groupBy("address", "salt").applyInArrow(process_group, schema)


def _make_bundler(width: int) -> Callable[[np.ndarray, Records], list]:
    return lambda shard_ids, records: _pack_bundles(shard_ids, records, width)


def _pack_bundles(shard_ids: np.ndarray, records: Records, width: int) -> list:
    codec = pa.Codec("zstd", 2)
    address = shard_ids // width
    order = np.argsort(
        address.astype(np.min_scalar_type(address.max(initial=0))), kind="stable"
    )
    starts, sizes = group_starts_and_sizes(group_start_mask(address[order]))
    columns = [
        shard_ids[order],
        *(field[order].astype(np.int64) for field in records.fields),
    ]
    payloads = [None] * len(starts)
    if records.payload is not None:
        data, offsets = Texts.of(records.payload.take(order))
        columns.append(np.diff(offsets))
        byte_ranges = zip(offsets[starts], offsets[starts + sizes])
        payloads = [
            codec.compress(data[start:end], asbytes=True) for start, end in byte_ranges
        ]
    # Store each field at its minimum byte width, split into byte planes by significance.
    max_values = (int(column.view(np.uint64).max(initial=0)) for column in columns)
    widths = bytes((value.bit_length() + 7) // 8 for value in max_values)
    planes = np.empty((sum(widths), len(order)), np.uint8)
    for plane, (field, byte_idx) in zip(planes, _byte_plane_layout(widths)):
        plane[:] = columns[field].view(np.uint8)[byte_idx::8]
    packed = [
        codec.compress(planes[:, start : start + size].ravel(), asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    return [address[order[starts]], sizes, [widths] * len(starts), packed, payloads]


def _byte_plane_layout(widths: bytes) -> list[tuple[int, int]]:
    return [
        (field, byte_idx)
        for field, width in enumerate(widths)
        for byte_idx in range(width)
    ]


def _unpack_bundles(bundles: pa.Table) -> tuple[np.ndarray, Records]:
    codec = pa.Codec("zstd")
    layouts = bundles["widths"].to_pylist()
    offsets = sizes_to_offsets(bundles["n_records"].to_numpy())
    columns = np.zeros((len(layouts[0]), offsets[-1]), np.int64)
    column_bytes = columns.view(np.uint8).reshape(len(columns), -1, 8)
    for packed, widths, start, end in zip(
        bundles["fields"], layouts, offsets, offsets[1:]
    ):
        planes = codec.decompress(packed.as_buffer(), sum(widths) * (end - start))
        planes = np.frombuffer(planes, np.uint8).reshape(sum(widths), end - start)
        for plane, (field, byte_idx) in zip(planes, _byte_plane_layout(widths)):
            column_bytes[field, start:end, byte_idx] = plane
    if bundles["payload"].null_count:
        return columns[0], Records(columns[1:])
    payload_offsets = sizes_to_offsets(columns[-1])
    data = np.empty(payload_offsets[-1], np.uint8)
    for packed, start, end in zip(
        bundles["payload"], payload_offsets[offsets], payload_offsets[offsets[1:]]
    ):
        data[start:end] = np.frombuffer(
            codec.decompress(packed.as_buffer(), end - start), np.uint8
        )
    return columns[0], Records(columns[1:-1], Texts(data, payload_offsets).to_arrow())


def find_hot_keys(
    docs: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray], min_records: int
) -> np.ndarray:
    """Return up to `MAX_HOT_KEYS` keys with about `min_records` or more records, by frequency.

    The most frequent key comes first. Counts are estimated from a sample of the documents, which is
    sufficient because hot keys affect only how records are partitioned, never the result.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / min_records)

    def count_keys(chunk: pa.RecordBatch) -> tuple:
        return np.unique(key_func(chunk).view(np.int64), return_counts=True)

    counts = map_chunks(docs.sample(fraction, seed=0), count_keys, "key long, n long")
    totals = counts.groupBy("key").agg(F.sum("n").alias("n"))
    hot_keys = totals.filter(F.col("n") >= min_records * fraction).orderBy(
        F.desc("n"), "key"
    )
    return hot_keys.limit(MAX_HOT_KEYS).toArrow()["key"].to_numpy().view(np.uint64)
