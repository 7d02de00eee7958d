"""Deduplicate runs of lines using a suffix array over line hashes, keeping the first occurrence.

A unique line cannot be part of a repeated run, so only *segments* of consecutive non-unique lines
are indexed, and identical segments are indexed once. Suffixes that start with the same run form an
interval of the array, identified by longest common prefixes (LCP). The deepest interval in which a
suffix is not the earliest gives the maximal run that it duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.documents import (
    DOC_KEYS,
    select_keys_and_text,
    unique_column_name,
    whole_text,
)
from odflow.llm.suffix_array import (
    SUFFIX,
    CheckpointFn,
    longest_earlier_matches,
    build_suffix_array,
)
from odflow.operators.skew import join_summary
from odflow.workspace import checkpoint_and_release, step_tables

# Lines and segments each have a 128-bit hash, stored as two 64-bit columns.
LINE_HASH_COLUMNS = ("line_id", "line_check")
CONTENT_HASH_COLUMNS = ("content", "content_check")
SEGMENT_KEYS = (*DOC_KEYS, "stretch")
TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`, preserving all rows and columns.

    Null text stays null, and a text with all lines removed becomes empty. Adds `n_lines_removed`,
    `n_runs_removed` and `longest_run`, overwriting any existing columns with those names.
    """
    temp_col = unique_column_name(docs, "found")
    runs = find_repeated_runs(docs, min_lines, min_chars).select(
        F.struct("*").alias(temp_col)
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(f"{temp_col}.doc_id"))
    same_text = F.xxhash64(whole_text()) == F.col(f"{temp_col}.text_hash")
    spans = F.col(f"{temp_col}.runs")
    run_lengths = F.coalesce(
        F.transform(spans, lambda run: run["end"] - run["start"]), F.array()
    )
    output_columns = {
        "text": F.when(spans.isNull(), F.col("text")).otherwise(
            _remove_line_ranges(spans)
        ),
        "n_lines_removed": F.aggregate(
            run_lengths, F.lit(0), lambda total, size: total + size
        ),
        "n_runs_removed": F.size(run_lengths),
        "longest_run": F.coalesce(F.col(f"{temp_col}.longest_run"), F.lit(0)),
    }
    return (
        docs.join(runs, same_id & same_text, "left")
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _remove_line_ranges(runs: Column) -> Column:
    """Remove the given line ranges from `text`. The ranges must be in ascending order."""
    starts = F.concat(F.array(F.lit(0)), runs["end"])

    def join_remaining_lines(lines: Column) -> Column:
        ends = F.concat(runs["start"], F.array(F.size(lines)))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(parts), "\n")

    # Wrap in a single-element array so the text is split once, regardless of the number of runs.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `runs` and `longest_run` per document with duplicate lines.

    A line is a duplicate if it is in a run of at least `min_lines` lines and `min_chars` characters
    that also starts earlier, either in a document with a smaller id or in the same document. The
    first occurrence of every line is therefore kept. `runs` holds the maximal ranges of duplicate
    lines, zero-based with `end` exclusive. `longest_run` is the length in lines of the longest
    match against a single earlier location.

    By default only the character count matters, since one line may be a whole paragraph. The
    minimum preserves short lines that repeat by chance, such as headings and closing braces.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines are ignored
    when matching and removed only inside a range. Rows with the same id and text count as one
    document, other rows sharing an id are ordered by text hash, and null ids sort last. Null texts
    and empty tables have no runs.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with step_tables(docs.sparkSession) as materialize:
        lines = materialize(
            _candidate_segments(_explode_lines(docs), min_lines, min_chars)
        )
        segments = lines.filter("position = 0").groupBy(*CONTENT_HASH_COLUMNS)
        originals = segments.agg(F.min(_dedup_sort_key()).alias("earliest")).orderBy(
            "earliest"
        )
        originals = materialize(
            originals.withColumn("sequence", F.monotonically_increasing_id())
        )
        lines = lines.join(originals, list(CONTENT_HASH_COLUMNS))
        is_original = _dedup_sort_key() == F.col("earliest")
        full_matches = lines.filter(~is_original).withColumn("match", F.col("n_lines"))
        partial_matches = _find_duplicate_lines(
            materialize(lines.filter(is_original)), min_lines, min_chars, materialize
        )
        duplicates = [
            df.select(*DOC_KEYS, "line", "ordinal", "match")
            for df in (full_matches, partial_matches)
        ]
        return checkpoint_and_release(_merge(duplicates[0].union(duplicates[1])))


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), *SEGMENT_KEYS)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hash and `ordinal` among the non-blank lines."""

    def build_line_struct(raw_line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(raw_line, F.lit(TRIM_CHARS))
        hashes = [
            F.xxhash64(F.lit(seed), trimmed).alias(name)
            for seed, name in enumerate(LINE_HASH_COLUMNS)
        ]
        return F.struct(
            line_number.alias("line"), F.length(trimmed).alias("n_chars"), *hashes
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), build_line_struct),
        lambda line: line["n_chars"] > 0,
    )
    doc_lines = (
        select_keys_and_text(docs).select(*DOC_KEYS, lines.alias("lines")).distinct()
    )
    exploded = doc_lines.select(
        *DOC_KEYS, F.posexplode_outer("lines").alias("ordinal", "about")
    )
    return exploded.dropna(subset="ordinal").select(*DOC_KEYS, "ordinal", "about.*")


def _candidate_segments(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return lines in segments meeting both minimums, with `position` and `CONTENT_HASH_COLUMNS`."""
    lines = checkpoint_and_release(lines)
    repeated_hashes = lines.groupBy(*LINE_HASH_COLUMNS).count().filter("count > 1")
    doc_window = Window.partitionBy(*DOC_KEYS).orderBy("line")
    lines = join_summary(lines, repeated_hashes, *LINE_HASH_COLUMNS, how="left_semi")
    lines = lines.withColumn(
        "stretch", F.col("ordinal") - F.row_number().over(doc_window)
    )
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    lines = lines.withColumn(
        "position", F.row_number().over(segment_window.orderBy("line")) - 1
    )
    content_hashes = [
        F.bit_xor(F.xxhash64(name, "position")).over(segment_window)
        for name in LINE_HASH_COLUMNS
    ]
    totals = {
        "n_lines": F.count("*").over(segment_window),
        "all_chars": F.sum("n_chars").over(segment_window),
    }
    lines = lines.withColumns(
        {**totals, **dict(zip(CONTENT_HASH_COLUMNS, content_hashes))}
    )
    return lines.filter(
        (F.col("n_lines") >= min_lines) & (F.col("all_chars") >= min_chars)
    )


def _find_duplicate_lines(
    lines: DataFrame, min_lines: int, min_chars: int, materialize: CheckpointFn
) -> DataFrame:
    """Return lines of distinct segments that repeat an earlier run, with their `match` length."""
    suffix_array = build_suffix_array(
        lines.select(*SUFFIX, F.struct(*LINE_HASH_COLUMNS).alias("symbol")), materialize
    )
    matches = longest_earlier_matches(suffix_array, lines.count())
    position_window = Window.partitionBy("sequence").orderBy("position")
    lines = lines.withColumn(
        "chars_before", F.sum("n_chars").over(position_window) - F.col("n_chars")
    )
    # Find the shortest qualifying run starting at each line; it may not fit in the segment.
    char_window = Window.partitionBy("sequence").orderBy("chars_before")
    lines_needed = F.count("*").over(char_window.rangeBetween(0, max(min_chars, 1) - 1))
    has_min_chars = F.col("all_chars") - F.col("chars_before") >= min_chars
    min_match = F.when(
        has_min_chars, F.greatest(lines_needed, F.lit(min_lines))
    ).otherwise(F.col("n_lines") + 1)
    matched = lines.withColumn("depth", min_match).join(matches, list(SUFFIX))
    match_end = F.when(
        F.col("match") >= F.col("depth"), F.col("position") + F.col("match")
    )
    return matched.withColumn("end", F.max(match_end).over(position_window)).filter(
        "position < end"
    )


def _merge(duplicates: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEYS).orderBy("line")
    with_run_ids = duplicates.withColumn(
        "run", F.col("ordinal") - F.row_number().over(doc_window)
    )
    runs = with_run_ids.groupBy(*DOC_KEYS, "run").agg(
        F.struct(F.min("line").alias("start"), (F.max("line") + 1).alias("end")).alias(
            "span"
        ),
        F.max("match").alias("match"),
    )
    return runs.groupBy(*DOC_KEYS).agg(
        F.sort_array(F.collect_list("span")).alias("runs"),
        F.max("match").alias("longest_run"),
    )
