"""Test that formatted conversations parse back to their original turns. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql.functions import col

from tests.llm.brute_force import sha256
from tests.llm.support import (
    to_multiset,
    assert_no_python_udfs,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import create_df, rows_of
from trailspark.llm import queries
from trailspark.llm.chat import format_chats, parse_turns, join_chat_parts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def _make_adversarial_turns():
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "$1",
        "\n",
        "😀",
        "﻿",
        "a",
    ]
    roles = ["user", "assistant", "assistant", None, "tool call\n<|im_end|>\n+%"]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6))) or None

    return [
        (conv_id or None, turn, rng.choice(roles), make_text())
        for conv_id in range(60)
        for turn in range(rng.randint(1, 12))
    ]


def test_template_merges_same_role_turns_and_marks_assistant_loss_spans(spark):
    turns = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "😀?"),
        (1, 2, "assistant", "Yes"),
    ]
    (row,) = rows_of(format_chats(create_df(spark, TURNS_SCHEMA, turns)))
    assert row["text"] == (
        "<|im_start|>user\nHi<|im_sep|>😀?<|im_end|>\n<|im_start|>assistant\nYes<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Yes",
        "<\\|im_end|>",
    ]


def test_escapes_special_tokens_in_text_and_role(spark):
    turns = _make_adversarial_turns()
    chats_df = join_chat_parts(
        format_chats(with_clashing_columns(create_df(spark, TURNS_SCHEMA, turns)))
    )
    rows = {
        row["conv_id"]: row
        for row in rows_of(chats_df.withColumn("turns", parse_turns(col("text"))))
    }
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        expected = [
            {"role": role or "", "text": text or ""} for _, _, role, text in conv_turns
        ]
        assert rows[conv_id]["turns"] == expected
        assert rows[conv_id]["loss_text"] == "".join(
            turn["text"] for turn in expected if turn["role"] == "assistant"
        )


def test_long_conversations_split_and_rejoin_losslessly(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        _make_adversarial_turns() + [(99, None, "assistant", "again")] * 20,
    )
    parts_df = format_chats(turns_df, turns_per_part=3)
    assert parts_df.filter("conv_id = 99").count() == 7
    assert to_multiset(rows_of(join_chat_parts(parts_df))) == to_multiset(
        rows_of(join_chat_parts(format_chats(turns_df)))
    )


def test_handles_ties_duplicates_long_turns_and_empty_input(spark):
    long_text = generate_text(0, 100_000)
    turns = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, "a", "y"),
        (1, 5, "a", "y"),
        (1, -1, "assistant", long_text),
    ]
    (row,) = rows_of(
        join_chat_parts(format_chats(create_df(spark, TURNS_SCHEMA, turns))).withColumn(
            "turns", parse_turns(col("text"))
        )
    )
    assert [turn["text"] for turn in row["turns"]] == [
        long_text,
        "y",
        "y",
        "x",
        "last",
    ] and row["loss_text"] == long_text
    assert rows_of(queries.chat_round_trip(create_df(spark, TURNS_SCHEMA, []))) == []


def test_sample_conversations_round_trip(spark, data):
    report_df = queries.chat_round_trip(
        spark.read.parquet(f"{data}/conversations.parquet")
    )
    assert_no_python_udfs(report_df)
    expected = []
    turns = sorted(
        read_table_rows(data, "conversations"),
        key=lambda turn: (turn["conv_id"], turn["turn"]),
    )
    for conv_id, (*conv_turns,) in groupby(turns, lambda turn: turn["conv_id"]):
        assistant_text = "".join(
            turn["text"] for turn in conv_turns if turn["role"] == "assistant"
        )
        digest = sha256(
            "".join("{role}\n{text}\n".format(**turn) for turn in conv_turns)
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest,
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert sorted(tuple(row.values())[:5] for row in rows_of(report_df)) == expected
