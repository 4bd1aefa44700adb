"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

    <|im_start|>user
    First question<|im_sep|>and an afterthought<|im_end|>
    <|im_start|>assistant
    The answer<|im_end|>

Consecutive turns with the same role are merged into one message, delimited by a separator. To prevent content
from being parsed as a marker, `<|` is escaped by inserting a backslash between its two characters, in addition
to any already there. Roles are URL-encoded, which leaves typical role names unchanged.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.columns import (
    expand_struct,
    prefix_scan,
    text_or_empty,
    with_substrings,
)
from trailspark.llm.tables import rank_rows
from trailspark.staging import stage_table

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_chats(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `part`, `text` and `loss_spans`.

    `loss_spans` holds one code point range in `text` for each turn by one of the `loss_roles`, excluding markers.
    Conversations with more than `turns_per_part` turns are ranked across multiple tasks and split into parts.
    Concatenating their text in `part` order gives exactly the text of the unsplit conversation.

    Null text and roles become empty strings, and rows with a null `conv_id` form one conversation. Null turn numbers
    sort last, and ties are broken by role and text. Duplicate rows are kept. Other columns are ignored.
    """
    parts_df = _chunk_turns(turns_df, turns_per_part)
    rendered = bind_once(
        _build_segments(_merge_adjacent_turns(col("turns")), loss_roles),
        _render_segments,
    )
    return expand_struct(parts_df, rendered).select(
        "conv_id", "part", "text", "loss_spans"
    )


def join_chat_parts(formatted_df: DataFrame) -> DataFrame:
    """Concatenate each conversation's parts into a single row of `conv_id`, `text` and `loss_text`."""
    part = struct(
        "part", "text", loss_text(col("text"), col("loss_spans")).alias("loss_text")
    )
    grouped_df = formatted_df.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return grouped_df.select(
        "conv_id",
        *(
            array_join(f"parts.{name}", "").alias(name)
            for name in ("text", "loss_text")
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse a complete formatted conversation into the original `role` and `text` of each turn."""

    def parse_message(message: Column) -> Column:
        role = url_decode(replace(message[0], lit(START)))
        texts = split(message[1], re.escape(SEPARATOR))
        return transform(
            texts,
            lambda content: struct(role.alias("role"), unescape(content).alias("text")),
        )

    messages = array_remove(split(text, re.escape(END)), "")
    return flatten(
        transform(
            messages, lambda message: bind_once(split(message, "\n", 2), parse_message)
        )
    )


def loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text in each loss span, and concatenate it without a separator."""
    span_texts = with_substrings(
        text,
        lambda substring: transform(
            loss_spans, lambda span: unescape(substring(span["start"], span["end"]))
        ),
    )
    return array_join(span_texts, "")


def _chunk_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into bounded arrays of sorted `turns`, each with its `previous_role` and `is_last` flag."""
    normalised_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")

    def to_single_part(short_df: DataFrame) -> DataFrame:
        metadata = {
            "part": lit(0).cast("long"),
            "is_last": lit(True),
            "previous_role": lit(None).cast("string"),
        }
        return short_df.groupBy("conv_id").agg(sorted_turns).withColumns(metadata)

    turn_counts_df = normalised_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = stage_table(
        turn_counts_df.filter(col("count") > turns_per_part), "long-conversations"
    )
    if long_ids_df.isEmpty():
        return to_single_part(normalised_df)

    is_long = col("conv_id").eqNullSafe(col("long_id"))
    long_df = normalised_df.join(long_ids_df, is_long, "left_semi").withColumn(
        "row", monotonically_increasing_id()
    )
    ranked_df = rank_rows(
        stage_table(long_df, "turns"), ["conv_id"], [*_TURN_ORDER, "row"]
    )
    # Carry the role of each part's last turn forward as the next part's `previous_role`.
    chunked_df = ranked_df.selectExpr(
        "*", f"rank div {turns_per_part} AS part", "true AS is_own"
    )
    previous_roles_df = chunked_df.filter(
        f"(rank + 1) % {turns_per_part} = 0 AND rank + 1 < group_size"
    ).selectExpr("conv_id", "part + 1 AS part", "role AS previous_role")
    parts_df = (
        chunked_df.unionByName(previous_roles_df, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(when(col("is_own"), struct(*_TURN_ORDER)))).alias(
                "turns"
            ),
            expr("bool_or(rank + 1 = group_size) AS is_last"),
            F.max("previous_role").alias("previous_role"),
        )
    )
    return to_single_part(
        normalised_df.join(long_ids_df, is_long, "left_anti")
    ).unionByName(parts_df)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns in a sorted array into structs of `role` and escaped `texts`."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        new_texts = array(escape(turn["text"]))
        merged = array_append(
            F.slice(messages, 1, size(messages) - 1),
            last.withField("texts", concat(last["texts"], new_texts)),
        )
        appended = array_append(
            messages, struct(turn["role"].alias("role"), new_texts.alias("texts"))
        )
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(
        turns,
        array().cast("array<struct<role:string, texts:array<string>>>"),
        merge_turn,
    )


def _build_segments(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Build one struct per turn with its prefix (`markers`), content (`said`) and loss mask flag (`trained`)."""

    def build_message_segments(message: Column, message_index: Column) -> Column:
        header = concat(lit(START), url_encode(message["role"]), lit("\n"))
        prefix = (
            when((message_index == 0) & col("previous_role").isNull(), header)
            .when(
                (message_index == 0) & (col("previous_role") == message["role"]),
                SEPARATOR,
            )
            .otherwise(concat(lit(END), header))
        )
        return transform(
            message["texts"],
            lambda content, turn_index: struct(
                when(turn_index == 0, prefix).otherwise(SEPARATOR).alias("markers"),
                content.alias("said"),
                message["role"].isin(list(loss_roles)).alias("trained"),
            ),
        )

    return flatten(transform(messages, build_message_segments))


def _render_segments(segments: Column) -> Column:
    segment_texts = transform(
        segments, lambda segment: concat(segment["markers"], segment["said"])
    )
    lengths = transform(
        segments, lambda segment: length(segment["markers"]) + length(segment["said"])
    )

    def build_loss_span(segment: Column, end: Column) -> Column:
        return when(
            segment["trained"],
            struct((end - length(segment["said"])).alias("start"), end.alias("end")),
        )

    return struct(
        concat(
            array_join(segment_texts, ""), when(col("is_last"), END).otherwise("")
        ).alias("text"),
        array_compact(
            zip_with(segments, prefix_scan(lengths, operator.add), build_loss_span)
        ).alias("loss_spans"),
    )
