"""Helpers for building Column and SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, transform


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_in(value: str, options: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether the expression `value` is in the literal `options`."""
    literals = ", ".join(map(sql_literal, options))
    return f"{value} IN ({literals})" if literals else "false"


def sql_lookup(mapping: Mapping[str, str | int], key: str) -> str:
    """Build SQL that looks up the expression `key` in a small literal map, yielding null if it is missing."""
    entries = ", ".join(
        sql_literal(item) for entry in mapping.items() for item in entry
    )
    return f"try_element_at(map({entries}), {key})"


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of on every iteration of a loop over an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like `withColumns`, but evaluate each once per row and place them last.

    Catalyst inlines a regular column's expression into every filter on it, including the null checks
    it infers from joins. That repeats the work and can make the generated method too large for the JVM
    to compile. A generator prevents this, because these filters are not pushed down through it.
    """
    replaced_columns = ", ".join(
        sql_identifier(name) for name in df.columns if name in columns
    )
    generator = inline(array(struct(*columns.values()))).alias(*columns)
    return df.select(
        expr(f"* EXCEPT ({replaced_columns})") if replaced_columns else "*", generator
    )
