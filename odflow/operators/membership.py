"""Find the few rows of a large table that match a key set too large to broadcast.

A Bloom filter of the keys is broadcast instead. It rules out most rows without a shuffle. Only the
possible matches need a shuffle join, which eliminates the false positives.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.operators.skew import BROADCAST_ROWS

# Each row of the Bloom filter is a block of 64-bit words. A key sets one bit in each word.
_BLOOM_WORD_COLUMNS = tuple(f"_word_{n}" for n in range(8))
# Gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 48
# Boolean column that is true for rows that pass the Bloom filter.
MAYBE_MATCH_COLUMN = "_doubtful"


def _bloom_bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a key's single-bit mask for each word of its block."""
    rehashed = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    return {
        word: F.call_function(
            "shiftleft", one, F.shiftright(rehashed, 6 * n).bitwiseAND(63)
        )
        for n, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def flag_possible_matches(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Add `MAYBE_MATCH_COLUMN` to `df`, set to false for rows that are definitely not in `keys`.

    `df` must have the columns of `keys`, with the same types. The filter is sized for `n_keys` keys
    and capped at `BROADCAST_ROWS` blocks. Exceeding its capacity only adds false positives.
    """
    max_blocks = int(df.sparkSession.conf.get(*BROADCAST_ROWS))
    key_hash = F.col("_key_hash")
    block_id = F.pmod(
        key_hash, F.lit(max(1, min(max_blocks, math.ceil(n_keys / KEYS_PER_BLOCK))))
    )
    masks = _bloom_bit_masks(key_hash)

    def assign_block(table: DataFrame) -> DataFrame:
        return table.withColumn("_key_hash", F.xxhash64(*keys.columns)).withColumn(
            "_block", block_id
        )

    # Repartition before aggregating: a hash is much smaller to shuffle than a partial block.
    blocks = assign_block(keys).repartition("_block").groupBy("_block")
    blocks = blocks.agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    maybe_match = F.coalesce(all_bits_set, F.lit(False))
    probed = assign_block(df).join(F.broadcast(blocks), "_block", "left")
    columns = [f"`{name}`" for name in df.columns]
    return probed.select(*columns, maybe_match.alias(MAYBE_MATCH_COLUMN))


def anti_join_keys(
    df: DataFrame,
    keys: DataFrame,
    n_keys: int | None = None,
    all_doubtful: bool = False,
) -> DataFrame:
    """Return the rows of `df` with no match in `keys`, a materialised table of join keys.

    The keys are counted unless `n_keys` is given. Set `all_doubtful` if every row has already
    passed the Bloom filter, to avoid rebuilding it.
    """
    n_keys = keys.count() if n_keys is None else n_keys
    if n_keys <= int(df.sparkSession.conf.get(*BROADCAST_ROWS)):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    if all_doubtful:
        return df.join(keys, keys.columns, "left_anti")
    flagged = flag_possible_matches(df, keys, n_keys)
    false_positives = flagged.filter(MAYBE_MATCH_COLUMN).join(
        keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(flagged.filter(~F.col(MAYBE_MATCH_COLUMN))).drop(
        MAYBE_MATCH_COLUMN
    )
