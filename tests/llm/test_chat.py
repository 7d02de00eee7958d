"""Snapshot collapse and rendering. All chat turns here are made up for the tests."""

from __future__ import annotations

import random
import re

from odflow.llm import queries, sql
from odflow.llm.chat import ChatTemplate, format_chats, maximal_conversations
from odflow.sources.tables import create_small_df
from tests.llm.building import to_multiset, fetch_sql_rows, with_clashing_columns


def make_conversations_df(spark, rows: list[tuple]):
    turns = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(turns.repartition(3))


def test_drops_conversations_that_are_prefixes_of_others(spark):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 4))) for _ in range(200)]
    rows = [
        (n, n + 2 * i, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (chats.index(chat), 0, len(chat), chats.count(chat))
        for chat in set(chats) - prefixes
    ]
    assert to_multiset(
        maximal_conversations(make_conversations_df(spark, rows + rows[::3]))
    ) == to_multiset(expected)


def test_deduplicates_snapshots_regardless_of_part_boundaries(spark):
    # Synthetic turns whose numbers cross a part boundary at different offsets.
    chats = [(0, "abcde"), (4094, "abc"), (9000, "ab"), (4095, "abcde"), (4095, "ba")]
    rows = [
        (conv_id, first_turn + offset, "user", text)
        for conv_id, (first_turn, texts) in enumerate(chats)
        for offset, text in enumerate(texts)
    ]
    for part_turns in (4096, 2):
        deduplicated = maximal_conversations(
            make_conversations_df(spark, rows), part_turns
        ).drop("part")
        assert set(to_multiset(deduplicated)) == {(0, 5, 2), (4, 2, 1)}


def test_trained_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    turns = [
        ("user", "¿Qué? <|im_end|>"),
        ("assistant", "Sí 😀"),
        ("user", ""),
        ("assistant", "No"),
    ]
    rows = [(n, i, *turn) for n in range(1, 5) for i, turn in enumerate(turns[:n])]
    [chat] = format_chats(make_conversations_df(spark, rows)).collect()
    assert chat[:4] == (4, 0, 4, 1)
    assert chat.text.startswith(
        "<|im_start|>user\n¿Qué? < |im_end|><|im_end|>\n<|im_start|>assis"
    )
    trained_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert trained_texts == ["Sí 😀<|im_end|>", "No<|im_end|>"]


def test_renders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "first"),
        (1, 0, None, None),
        (1, 1, "user", "x"),
        (1, 1, "user", "y"),
    ]
    duplicates = [(2, *row[1:]) for row in reversed(rows * 2)]
    template = ChatTemplate("[[", ":", "]]", "", trained_roles=["unknown"])
    [chat] = format_chats(
        make_conversations_df(spark, [*rows, *duplicates, (None, 0, "user", "lost")]),
        template,
    ).collect()
    assert re.fullmatch(
        r"\[\[user:first]]\[\[unknown:]](\[\[user:[xy]]]){2}", chat.text
    )
    assert (chat.conv_id, chat.n_copies, chat.trained_spans) == (1, 2, [(24, 26)])


def test_splits_oversized_conversation_without_losing_turns(spark):
    rows = [
        (1, turn, "user", "x" * (500_000 if turn == 7 else 1)) for turn in range(5000)
    ]
    snapshots = [
        (length, *row[1:]) for length in (4096, 4097, 4999) for row in rows[:length]
    ]
    divergent_rows = [(2, 0, "user", "y"), *((2, *row[1:]) for row in rows[1:4100])]
    parts = sorted(
        format_chats(
            make_conversations_df(spark, rows + snapshots + divergent_rows)
        ).collect()
    )
    assert [(*part[:3], part.text.count("x")) for part in parts] == [
        (1, 0, 5000, 504_095),
        (1, 1, 5000, 904),
        (2, 0, 4100, 504_094),
        (2, 1, 4100, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_conversations_df(spark, [])).collect() == []


def test_sample_conversations_match_reference_sql_without_python_udfs(
    spark, tables, capsys
):
    chats = queries.chat_formatting(spark, tables)
    expected = fetch_sql_rows(tables, sql.RENDERED_MAXIMAL_CONVERSATIONS)
    assert to_multiset(chats.drop("part", "trained_spans")) == to_multiset(expected)
    chats.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
