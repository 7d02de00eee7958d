"""A generalized suffix array with longest common prefixes (LCP), using joins, sorts and windows.

Each input row has a `sequence` id, a zero-based `position` and an orderable `symbol`. Suffixes do
not cross sequence boundaries.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.workspace import checkpoint

SUFFIX = ("sequence", "position")
_ENTRY = ("index", *SUFFIX, "lcp", "next_lcp", "match")
# Consecutive suffix array entries scanned per block, and blocks merged in each subsequent round.
BLOCK_ENTRIES = 1 << 16
MERGED_BLOCKS = 256
# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
ROW_NUMBER_BITS = 33

CheckpointFn = Callable[[DataFrame], DataFrame]


def build_suffix_array(symbols: DataFrame, store: CheckpointFn) -> DataFrame:
    """Return each `SUFFIX` with its `index` in sorted order and its `lcp` with the previous suffix.

    Equal suffixes are ordered by sequence. `store` truncates lineage, and its checkpoints must
    outlive the result.
    """
    ranked = _rank_by_prefix_doubling(symbols, store)
    entries = _with_row_index(ranked, F.element_at("ranks", -1), *SUFFIX)
    return _with_lcp(entries, store)


def longest_earlier_matches(entries: DataFrame, n_entries: int) -> DataFrame:
    """Return each `SUFFIX` with `match`, the length of its longest prefix that also starts earlier.

    This is the longest previous factor: the depth of the deepest LCP interval in which the suffix
    is not the earliest. Tasks scan the intervals within blocks of the suffix array. Only the
    earliest members of intervals still open at a block boundary carry over to the next round, which
    merges neighbouring blocks.
    """
    # The LCP with the next entry is unknown across a block boundary, so it starts unbounded.
    rows = entries.withColumns({"next_lcp": F.lit(sys.maxsize), "match": F.lit(0)})
    rows = rows.select([F.col(name).cast("long") for name in _ENTRY])
    schema = ", ".join([*(f"{name} long" for name in _ENTRY), "is_open boolean"])
    block_size, resolved_dfs = BLOCK_ENTRIES, []
    while True:
        blocks = rows.withColumn("block", F.floor(F.col("index") / block_size)).groupBy(
            "block"
        )
        rows = checkpoint(blocks.applyInArrow(_scan_lcp_intervals, schema))
        if block_size >= n_entries:
            return reduce(DataFrame.union, resolved_dfs, rows).select(*SUFFIX, "match")
        resolved_dfs.append(rows.filter("not is_open"))
        rows = rows.filter("is_open")
        block_size = block_size * MERGED_BLOCKS


def _scan_lcp_intervals(block: pa.Table) -> pa.Table:
    block = block.sort_by("index")
    index, sequence, position, lcp, next_lcp, match = (
        block[name].to_numpy() for name in _ENTRY
    )
    # LCP of each pair of adjacent entries, including the pairs across both block boundaries.
    adjacent_lcp = np.minimum(np.append(lcp, next_lcp[-1]), np.append(lcp[0], next_lcp))
    position_ranks = np.argsort(np.lexsort((position, sequence)))
    left, right = (
        _lcp_with_earlier(position_ranks[::step], adjacent_lcp[::step])
        for step in (1, -1)
    )
    match = np.max([match, left, right[::-1]], axis=0)
    left_edge_lcp = np.minimum.accumulate(adjacent_lcp)
    right_edge_lcp = np.minimum.accumulate(adjacent_lcp[::-1])[::-1]
    is_open = (match < np.maximum(left_edge_lcp[:-1], right_edge_lcp[1:])) | (
        position_ranks == 0
    )
    open_lcp = np.minimum.reduceat(
        adjacent_lcp, np.append(0, np.flatnonzero(is_open) + 1)
    )
    lcp, next_lcp = lcp.copy(), next_lcp.copy()
    lcp[is_open], next_lcp[is_open] = open_lcp[:-1], open_lcp[1:]
    columns = [index, sequence, position, lcp, next_lcp, match, is_open]
    return pa.table(columns, [*_ENTRY, "is_open"])


def _lcp_with_earlier(
    position_ranks: np.ndarray, adjacent_lcp: np.ndarray
) -> list[int]:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position rank."""
    # Monotonic stack of (position rank, LCP with the entry below), in increasing rank order.
    stack, result = [], []
    for rank, lcp in zip(position_ranks.tolist(), adjacent_lcp.tolist()):
        while stack and stack[-1][0] > rank:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp if stack else 0)
        stack.append((rank, lcp))
    return result


def _sequence_window():
    return Window.partitionBy("sequence").orderBy("position")


def _rank_by_prefix_doubling(symbols: DataFrame, store: CheckpointFn) -> DataFrame:
    """Compute each suffix's `ranks` by its first 1, 2, 4, ... symbols. The last rank is final."""
    remaining = F.count("*").over(Window.partitionBy("sequence")) - F.col("position")
    suffixes = symbols.select(
        *SUFFIX,
        remaining.alias("remaining"),
        F.array().cast("array<long>").alias("ranks"),
        F.col("symbol").alias("front"),
        F.lit(0).alias("back"),
    )
    prefix_length = 1
    while True:
        # Sort only distinct keys, so a prefix shared by most suffixes is one row and adds no skew.
        keys = suffixes.groupBy("front", "back").agg(
            ((F.count("*") > 1) & (F.max("remaining") > prefix_length)).alias("is_tied")
        )
        ranked_keys = keys.orderBy("front", "back").withColumn(
            "rank", F.monotonically_increasing_id()
        )
        suffixes = store(
            suffixes.join(ranked_keys, ["front", "back"]).select(
                *SUFFIX,
                "remaining",
                F.array_append("ranks", F.col("rank")).alias("ranks"),
                F.col("rank").alias("front"),
                F.lead("rank", prefix_length, -1)
                .over(_sequence_window())
                .alias("back"),
                F.col("is_tied").alias("was_tied"),
            )
        )
        if suffixes.filter("was_tied").isEmpty():
            return suffixes.select(*SUFFIX, "remaining", "ranks")
        prefix_length *= 2


def _with_row_index(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a zero-based `index` ordered by `sort_cols`. Only per-partition counts are collected."""
    rows = checkpoint(
        rows.orderBy(*sort_cols).withColumn("index", F.monotonically_increasing_id())
    )
    partition = F.shiftright("index", ROW_NUMBER_BITS).cast("int")
    counts = dict(rows.groupBy(partition).count().collect())
    sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets = F.array(*map(F.lit, accumulate(sizes, initial=0)))
    return rows.withColumn(
        "index", offsets[partition] + F.col("index") % (1 << ROW_NUMBER_BITS)
    )


def _with_lcp(entries: DataFrame, store: CheckpointFn) -> DataFrame:
    """Compute `lcp`, comparing only irreducible pairs (Kärkkäinen, Manzini and Puglisi, 2009).

    If two adjacent suffixes stay adjacent after dropping their equal first symbols, the new pair's
    LCP is one less. The remaining comparisons read O(n log n) symbols in total.
    """
    previous = entries.select(
        (F.col("index") + 1).alias("index"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in (*SUFFIX, "ranks", "remaining")
        ),
    )
    equal_ranks = F.zip_with(
        "ranks", "other_ranks", lambda rank, other_rank: rank == other_rank
    )
    levels = F.coalesce(F.array_size(F.array_remove(equal_ranks, False)), F.lit(0))
    neighbours = entries.join(previous, "index", "left").withColumn("levels", levels)
    alignment = F.struct("other_sequence", F.col("other_position") - F.col("position"))
    is_reducible = F.lag(alignment).over(_sequence_window()) == alignment
    is_reducible &= F.lag("levels").over(_sequence_window()) > 0
    # If the ranks differ at prefix length 2^levels, the LCP is less than 2^levels.
    max_lcp = F.least(
        F.expr("shiftleft(1L, levels) - 1"), "remaining", "other_remaining"
    )
    pairs = store(
        neighbours.select(
            *SUFFIX,
            "index",
            "other_sequence",
            "other_position",
            F.col("ranks")[0].alias("symbol"),
            max_lcp.alias("reach"),
            F.coalesce(is_reducible, F.lit(False)).alias("is_reducible"),
        )
    )
    with_lengths = pairs.join(_compute_irreducible_lcp(pairs), "index", "left")
    match_end = F.when(
        ~F.col("is_reducible"), F.col("position") + F.coalesce("length", "reach")
    )
    lcp = F.last(match_end, ignorenulls=True).over(_sequence_window()) - F.col(
        "position"
    )
    return with_lengths.select(*SUFFIX, "index", lcp.alias("lcp"))


def _compute_irreducible_lcp(pairs: DataFrame) -> DataFrame:
    """Return the `index` and LCP `length` of irreducible pairs with a mismatch before `reach`."""
    steps = pairs.filter("not is_reducible and reach > 1").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.col("reach") - 1))
    )
    join_keys = [
        F.struct(
            F.col(f"{side}sequence").alias("sequence"),
            (F.col(f"{side}position") + F.col("step")).alias("position"),
        )
        for side in ("", "other_")
    ]
    lookups = steps.select("index", "step", F.inline(F.array(*join_keys)))
    symbols = lookups.join(pairs.select(*SUFFIX, "symbol"), list(SUFFIX))
    differs = F.min("symbol") < F.max("symbol")
    compared = symbols.groupBy("index", "step").agg(differs.alias("differs"))
    return (
        compared.filter("differs").groupBy("index").agg(F.min("step").alias("length"))
    )
