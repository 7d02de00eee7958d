"""Deduplicate conversation snapshots in chat logs and render them as training text.

Many services log the full conversation under a new id after every turn. Training on such a log
would repeat the early turns many times. This module uses only built-in Spark functions. To avoid
skew, conversations are split into *parts* of consecutive turn numbers, so a very long one is spread
across tasks. A typical conversation fits in one part.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_KEYS = ("conv_id", "part")
TURNS_PER_PART = 4096
# The two 64-bit halves of a 128-bit hash, for a single turn and for the prefix ending at a turn.
TURN_HASH_COLUMNS = ("turn_hash", "turn_check")
PREFIX_HASH_COLUMNS = ("prefix_hash", "prefix_check")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, role, `after_role`, text, `closing` and `after_turn`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(self._head(turn), self._body(turn), F.lit(self.after_turn))

        return F.array_join(F.transform(turns, render_turn), "")

    def trained_spans(self, turns: Column) -> Column:
        """Return the spans of trained-role text in `render` output, including closing markers."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["n_chars"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.after_turn)).alias("n_chars"), spans.alias("spans")
            )

        empty_spans = (
            F.array().cast("array<struct<start:long,end:long>>").alias("spans")
        )
        initial = F.struct(F.lit(0).cast("long").alias("n_chars"), empty_spans)
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _head(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self._defused(turn["role"]), F.lit(self.after_role)
        )

    def _body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn["text"]), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape markers in `text` by inserting a space, so they are not read as turn delimiters."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a log of `conv_id`, `turn`, `role` and `text`.

    Each output row has `conv_id`, `part`, the conversation's `n_turns` and `n_copies` (the number
    of ids with identical turns), the rendered `text`, and `trained_spans`: the character ranges
    (`end` exclusive) to train on. Turns numbered below `turns_per_part` form part 0, and so on.

    Rows with a null `conv_id` are dropped. Null text is treated as empty, a null role becomes
    "unknown", and a null `turn` sorts first. Duplicate rows are removed; distinct rows with the
    same turn number are all kept, ordered deterministically by content. Other columns are ignored,
    and empty input returns no rows.
    """
    retained = maximal_conversations(chat_log, turns_per_part)
    parts = _group_turns_into_parts(chat_log, turns_per_part, "role", "text").join(
        retained, list(PART_KEYS)
    )
    return parts.select(
        *retained.columns,
        template.render(F.col("turns")).alias("text"),
        template.trained_spans(F.col("turns")).alias("trained_spans"),
    )


def maximal_conversations(
    chat_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Find the conversations that are not a prefix of a longer one.

    Returns `conv_id`, `part`, `n_turns` and `n_copies`. Identical conversations are deduplicated,
    keeping the smallest id. Roles and texts are compared by 128-bit hash; turn numbers only
    determine ordering and part assignment. No text is shuffled.
    """
    parts = _group_turns_into_parts(chat_log, turns_per_part)
    prefixes = _prefix_hashes(parts)
    join_keys = [*PREFIX_HASH_COLUMNS, "n_turns"]
    # Aggregate both sides first so a common prefix, such as a greeting, cannot skew the join.
    by_full_hash = prefixes.filter("is_last").groupBy(*join_keys)
    deduplicated = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("not is_last").select(*join_keys).distinct()
    maximal = deduplicated.join(proper_prefixes, join_keys, "left_anti")
    return parts.join(maximal, "conv_id").select(*PART_KEYS, "n_turns", "n_copies")


def _group_turns_into_parts(
    chat_log: DataFrame, turns_per_part: int, *extra_columns: str
) -> DataFrame:
    """Collect each part's sorted, distinct `turns`: turn number, hash and `extra_columns`."""
    turns = chat_log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hashes = [
        F.xxhash64(F.lit(name), "role", "text").alias(name)
        for name in TURN_HASH_COLUMNS
    ]
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", *hashes, *extra_columns))
    )
    return turns.groupBy(*PART_KEYS).agg(sorted_turns.alias("turns"))


def _prefix_hashes(parts: DataFrame) -> DataFrame:
    """Return the rolling prefix hash, running turn count and `is_last` flag for each turn."""

    def hash_with_position(turn: Column, index: Column) -> Column:
        ordinal = F.col("turns_before") + index
        return F.struct(
            *(
                F.xxhash64(turn[field], ordinal).alias(field)
                for field in TURN_HASH_COLUMNS
            )
        )

    def xor_hashes(field: str) -> Column:
        return F.aggregate(
            f"turns.{field}", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    # These windows process one row per part, containing only part-level counts or hashes.
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = parts.select(
        *PART_KEYS,
        F.coalesce(F.sum(F.size("turns")).over(preceding), F.lit(0)).alias(
            "turns_before"
        ),
        F.lead("part").over(conv_window).isNull().alias("is_last_part"),
    )
    parts = parts.join(part_offsets, list(PART_KEYS)).withColumn(
        "turns", F.transform("turns", hash_with_position)
    )
    part_prefixes = parts.select(
        *part_offsets.columns,
        *(
            F.bit_xor(xor_hashes(field)).over(preceding).alias(f"{field}_before")
            for field in TURN_HASH_COLUMNS
        ),
    )
    parts = parts.select(*PART_KEYS, "turns").join(
        part_prefixes.fillna(0), list(PART_KEYS)
    )
    turns = parts.select(
        *part_prefixes.columns,
        F.size("turns").alias("size"),
        F.posexplode("turns").alias("place", "own"),
    )
    part_window = Window.partitionBy(*PART_KEYS).orderBy("place")
    rolling_hashes = (
        F.bit_xor(f"own.{field}")
        .over(part_window)
        .bitwiseXOR(F.col(f"{field}_before"))
        .alias(name)
        for field, name in zip(TURN_HASH_COLUMNS, PREFIX_HASH_COLUMNS)
    )
    return turns.select(
        "conv_id",
        *rolling_hashes,
        F.expr("int(turns_before + place + 1) as n_turns"),
        F.expr("is_last_part and place = size - 1 as is_last"),
    )
