"""Convert lines to and from well-known text (WKT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from trailspark.functions.expressions import as_column
from trailspark.functions.geometry import point

DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# All quantifiers are possessive so that Java matches iteratively, avoiding a stack overflow on long input.
_POINT = rf"\s*+{DECIMAL_NUMBER}\s++{DECIMAL_NUMBER}\s*+"
_LINE = rf"\s*+\({_POINT}(?:,{_POINT})++\)\s*+"
_LINEAR_GEOMETRY = rf"(?i)\A\s*+(?:LINESTRING{_LINE}|MULTILINESTRING\s*+\({_LINE}(?:,{_LINE})*+\)\s*+)\z"
_COORDINATE_LIST = r"\(([^()]*+)\)"


def _parse_points(coordinate_list: Column) -> Column:
    def parse_pair(pair: Column) -> Column:
        trimmed = trim(pair)
        return point(
            *(substring_index(trimmed, " ", index).cast("double") for index in (1, -1))
        )

    return transform(
        split(regexp_replace(coordinate_list, r"[\t-\r]", " "), ","), parse_pair
    )


def parse_lines(text: Column | str) -> Column:
    """Parse a 2D LINESTRING or MULTILINESTRING into an array of lines, each with at least two points.

    Any other input returns null. Numbers that overflow a double are parsed as infinity.
    """
    coordinate_lists = regexp_extract_all(text, lit(_COORDINATE_LIST))
    return when(
        as_column(text).rlike(_LINEAR_GEOMETRY),
        transform(coordinate_lists, _parse_points),
    )


def line_to_wkt(line: Column | str) -> Column:
    """Serialise a line as a LINESTRING, with enough precision to round-trip every coordinate."""
    pairs = transform(
        line, lambda p: concat_ws(" ", p["x"].cast("string"), p["y"].cast("string"))
    )
    text = concat(lit("LINESTRING ("), array_join(pairs, ","), lit(")"))
    return when(size(line) == 0, "LINESTRING EMPTY").otherwise(text)


def line_from_wkt(text: Column | str) -> Column:
    """Parse trusted `line_to_wkt` output without validation, preserving empty and single-point lines."""
    return flatten(
        transform(regexp_extract_all(text, lit(_COORDINATE_LIST)), _parse_points)
    )
