"""Test the suffix array against Python's sort, and line deduplication against a sequential scan."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from odflow.llm import queries, suffix_array
from odflow.llm.line_dedup import remove_repeated_lines
from odflow.sources.tables import create_small_df
from odflow.workspace import step_tables
from tests.llm.building import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)


def test_suffix_array_lcp_and_earlier_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_ENTRIES", 5)
    monkeypatch.setattr(suffix_array, "MERGED_BLOCKS", 4)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(12)]
    texts += ["a" * 21, "banana", "banana", "nana", "z"]
    rows = [
        (n, pos, symbol)
        for n, text in enumerate(texts)
        for pos, symbol in enumerate(text)
    ]
    expected, prev_suffix = [], ""
    for index, (suffix, n, pos) in enumerate(
        sorted((texts[n][pos:], n, pos) for n, pos, _ in rows)
    ):
        lcp = len(commonprefix([prev_suffix, suffix]))
        prev_suffix = suffix
        earlier_suffixes = (
            texts[m][start:] for m, start, _ in rows if (m, start) < (n, pos)
        )
        match_length = max(
            (len(commonprefix([other, suffix])) for other in earlier_suffixes),
            default=0,
        )
        expected.append((n, pos, index, lcp, match_length))
    with step_tables(spark) as store:
        symbols_df = create_small_df(
            spark, rows, "sequence long, position int, symbol string"
        )
        entries_df = suffix_array.build_suffix_array(symbols_df, store)
        matches_df = suffix_array.longest_earlier_matches(entries_df, len(rows))
        assert to_multiset(
            entries_df.join(matches_df, ["sequence", "position"])
        ) == to_multiset(expected)


def brute_force(rows: list[tuple], min_lines: int, min_chars: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        raw_lines = text.split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(raw_lines) if line.strip(" \t\r")
        ]
        lines, duplicate_idx = [
            raw_lines[line_no].strip(" \t\r") for line_no in line_numbers
        ], set()
        for start in range(len(lines)):
            runs = [
                tuple(lines[start:end])
                for end in range(start + min_lines, len(lines) + 1)
            ]
            for run in runs:
                if run in seen and len("".join(run)) >= min_chars:
                    duplicate_idx.update(range(start, start + len(run)))
            seen.update(runs)
        ends = {
            i: line_numbers[i + 1] if i + 1 in duplicate_idx else line_numbers[i] + 1
            for i in duplicate_idx
        }
        removed = {
            line_no
            for i, end in ends.items()
            for line_no in range(line_numbers[i], end)
        }
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(raw_lines) if line_no not in removed
        )
        results.append(
            (
                doc_id,
                cleaned_text,
                len(removed),
                sum(i - 1 not in duplicate_idx for i in duplicate_idx),
            )
        )
    return results


def outcome(cleaned_df) -> dict:
    return to_multiset(
        cleaned_df.select("doc_id", "text", "n_lines_removed", "n_runs_removed")
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 12), (1, 0), (4, 0), (1, 12)])
def test_texts_with_few_distinct_lines_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = ["}", "end", " end\r", "", " "]
    line_pool += ["a longer liné", "another long line", "so-so", "middling"]
    texts = [
        "\n".join(rng.choices([*line_pool, f"only in {n}"], k=rng.randint(1, 12)))
        for n in range(80)
    ]
    texts += texts[:2] * 20 + ["again\n" * 14]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    cleaned_df = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    assert outcome(cleaned_df) == to_multiset(brute_force(rows, min_lines, min_chars))


def test_removes_single_duplicate_line_that_meets_min_length(spark):
    # The paragraph and footer are synthetic; the footer is exactly 50 characters long.
    paragraph = generate_text(random.Random(1), 60)
    footer = "Subscribe to our letter for more of these stories."
    rows = [
        (1, f"one\n{paragraph}\n{footer}\nuno\n{footer[:-1]}"),
        (2, f"two\n{paragraph}\ndos"),
        (3, f"three\n{footer}\ntres\n{footer[:-1]}"),
        (4, paragraph),
    ]
    changed_rows = [
        (2, "two\ndos", 1, 1),
        (3, f"three\ntres\n{footer[:-1]}", 1, 1),
        (4, "", 1, 1),
    ]
    cleaned_df = remove_repeated_lines(documents(spark, rows))
    assert outcome(cleaned_df) == to_multiset([(*rows[0], 0, 0), *changed_rows])


def test_handles_edge_cases_and_long_texts(spark):
    notice = "This notice has three lines,\n\nand it is long enough\nto count as a run."
    long_text = "\n".join(f"line {line_no}" for line_no in range(100_000))
    rows = [(5, notice), (5, notice), (None, f"no id\n{notice}")]
    rows += [(6, f"{long_text}\n{notice}"), (6, notice)]
    cleaned_df = remove_repeated_lines(documents(spark, rows + EDGE_CASE_ROWS))
    changed_rows = [(None, "no id", 4, 1, 3), (6, long_text, 4, 1, 3), (6, "", 4, 1, 3)]
    expected = [(*row, 0, 0, 0) for row in rows[:2] + EDGE_CASE_ROWS] + changed_rows
    passthrough_values = ["theirs"] * len(CLASHING_NAMES)
    assert to_multiset(cleaned_df) == to_multiset(
        [(*row[:2], *passthrough_values, *row[2:]) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, tables):
    expected = brute_force(read_sample_rows(tables), 1, 50)
    assert outcome(queries.line_dedup(spark, tables)) == to_multiset(expected)
