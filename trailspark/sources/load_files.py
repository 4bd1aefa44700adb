"""PostgreSQL bulk load files: `<name>.sql` holds a table's DDL, and `<name>/` holds its rows in COPY text format."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from trailspark.functions.expressions import (
    sql_identifier,
    sql_literal,
    with_columns_evaluated_once,
)
from trailspark.sources.files import Files

# Well-known binary (WKB) geometry type codes, and the extended WKB flag indicating that an SRID follows.
_WKB_TYPES = {"Point": 1, "LineString": 2, "Polygon": 3}
_EWKB_SRID_FLAG = 0x20000000
_SQL_TYPES = {
    "string": "text",
    "int": "integer",
    "bigint": "bigint",
    "double": "double precision",
    "array<bigint>": "bigint[]",
}
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
_NULL = "\\N"


def write_load_files(
    rows: DataFrame, folder: str, name: str, shape: str | None = None, srid: int = 0
) -> None:
    """Write a table's COPY data and DDL. If `shape` is given, encode the `way` column as that geometry type."""
    sql_types = {column: _SQL_TYPES.get(dtype) for column, dtype in rows.dtypes}
    if shape:
        sql_types["way"] = f"geometry({shape}, {srid:d})"
        rows = rows.withColumn("way", _to_extended_wkb(col("way"), shape, srid))

    def format_field(column: str, dtype: str) -> str:
        expr = f"string({sql_identifier(column)})"
        if dtype.startswith("array"):
            expr = f"translate({expr}, '[] ', '{{}}')"
        elif dtype == "string":
            expr = _apply_replacements(expr, {"\\": "\\\\", **_ESCAPES})
        return f"ifnull({expr}, {sql_literal(_NULL)})"

    rows.selectExpr(
        f"concat_ws('\\t', {', '.join(format_field(*column) for column in rows.dtypes)})"
    ).write.text(f"{folder}/{name}")
    columns = ",\n".join(
        '    "{}" {}'.format(column.replace('"', '""'), dtype)
        for column, dtype in sql_types.items()
    )
    Files(rows.sparkSession, folder).create_text(
        f"{folder}/{name}.sql", f'CREATE TABLE "{name}" (\n{columns}\n);\n'
    )


def read_load_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by `write_load_files`, with column names from its DDL and all values as strings."""
    ddl = Files(spark, folder).read_text(f"{folder}/{name}.sql")
    columns = [
        column.replace('""', '"')
        for column in re.findall(r'^ +"(.*)" ', ddl, re.MULTILINE)
    ]
    segment_expr = _apply_replacements(
        "stretch", {escape: character for character, escape in _ESCAPES.items()}
    )
    unescape_expr = rf"array_join(transform(split(field, r'\\\\'), stretch -> {segment_expr}), '\\')"
    fields_expr = rf"transform(split(value, '\t'), field -> if(field = {sql_literal(_NULL)}, NULL, {unescape_expr}))"
    df = with_columns_evaluated_once(
        spark.read.text(f"{folder}/{name}"), fields=F.expr(fields_expr)
    )
    return df.selectExpr(
        *(
            f"fields[{index}] AS {sql_identifier(column)}"
            for index, column in enumerate(columns)
        )
    )


def _apply_replacements(expr: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        expr = f"replace({expr}, {sql_literal(old)}, {sql_literal(new)})"
    return expr


def _to_extended_wkb(line: Column, shape: str, srid: int) -> Column:
    """Encode a line as little-endian hex EWKB. Uses a UDF because Spark cannot expose the raw bytes of a double."""

    @arrow_udf("binary")
    def encode_ewkb(xs: pa.Array, ys: pa.Array) -> pa.Array:
        points = np.column_stack([xs.flatten(), ys.flatten()]).astype("<f8")
        sizes = xs.value_lengths().fill_null(0).to_numpy()

        def encode_geometry(size: int, end: int) -> bytes:
            counts = {"Point": [], "LineString": [size], "Polygon": [1, size]}[shape]
            header = np.array(
                [_WKB_TYPES[shape] | _EWKB_SRID_FLAG, srid, *counts], "<u4"
            )
            return b"\x01" + header.tobytes() + points[end - size : end].tobytes()

        return pa.array(
            list(map(encode_geometry, sizes, sizes.cumsum())),
            pa.binary(),
            mask=sizes == 0,
        )

    return F.hex(encode_ewkb(line["x"], line["y"]))
