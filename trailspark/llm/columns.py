"""Spark column expressions for text and spans. All run in subquadratic time in the text length."""

from __future__ import annotations

import uuid
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    get,
    greatest,
    ifnull,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    when,
)

from trailspark.functions.expressions import bind_once


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_bytes(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. Filtering on them does not re-evaluate the struct."""
    temp_name = temp_column_name()
    with_struct = df.select("*", explode(array(struct_col)).alias(temp_name))
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def scan_pass(acc: Column, level: Column) -> Column:
        def combine_at(stride: Column) -> Column:
            return transform(
                acc,
                lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
            )

        return bind_once(F.pow(2, level).cast("int"), combine_at)

    return bind_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_pass
        ),
    )


def with_substrings(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `body(substring)`, where `substring(start, end)` gives random access to `text` by code point offset."""

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            return decode(
                concat(
                    lit(BOM_UTF32_BE),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        return body(substring)

    return bind_once(encode(text, "UTF-32"), apply_body)


def with_previous_max_end(spans: Column) -> Column:
    """Pair each `span` with `reach`, the maximum `end` of the preceding spans. Spans must be sorted by `start`."""
    return bind_once(
        spans,
        lambda bound_spans: bind_once(
            prefix_scan(bound_spans["end"], greatest),
            lambda max_ends: transform(
                bound_spans,
                lambda span, i: struct(
                    span.alias("span"),
                    ifnull(get(max_ends, i - 1), lit(0)).alias("reach"),
                ),
            ),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace code point spans, sorted by `start`. Overlapping spans are merged and use the first one's replacement."""

    def apply_replacements(substring: Callable[[Column, Column], Column]) -> Column:
        def build_segment(entry: Column) -> Column:
            span, prev_max_end = entry["span"], entry["reach"]
            return when(
                span["start"] >= prev_max_end,
                concat(substring(prev_max_end, span["start"]), replacement(span)),
            )

        suffix = substring(array_max(spans["end"]), length(text))
        return concat(
            array_join(transform(with_previous_max_end(spans), build_segment), ""),
            suffix,
        )

    return when(size(spans) == 0, text).otherwise(
        with_substrings(text, apply_replacements)
    )


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Replace non-null `text` values and update `n_chars` if that column exists."""
    result = expand_struct(
        docs, struct(when(col("text").isNotNull(), edited_text).alias("text"))
    )
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars",
        ifnull(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
