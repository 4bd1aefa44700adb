"""Read SRTM `.hgt` elevation tiles as one row per sample.

Each file covers one square degree and is named after its south-west corner, such as `N49E019.hgt`. It holds a
square grid of big-endian 16-bit elevations in row-major order from the north. Adjacent tiles share their edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    sqrt,
    upper,
    when,
)

_TILE_NAME = r"(?i)([NS]\d{2}[EW]\d{3})[^/]*$"


def read_hgt_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the `tile`, `lon`, `lat` and `elevation` of every sample. A misnamed or truncated file fails the job."""
    files_df = spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, pathGlobFilter="*.{hgt,HGT}"
    )
    tile = upper(regexp_extract("path", _TILE_NAME, 1))
    grid_size = sqrt(col("length") / 2).cast("int")
    is_valid_tile = (
        (tile != "") & (grid_size > 1) & (2 * grid_size * grid_size == col("length"))
    )
    grid_size = when(is_valid_tile, grid_size).otherwise(
        raise_error(concat(lit("Not an SRTM tile: "), "path"))
    )
    return (
        files_df.select(tile.alias("tile"), grid_size.alias("side"), "content")
        .selectExpr("*", "explode(sequence(0, side - 1)) AS row")
        .selectExpr(
            "tile",
            "side",
            "if(tile LIKE '%W%', -1, 1) * int(substr(tile, 5, 3)) AS west",
            "if(tile LIKE 'S%', -1, 1) * int(substr(tile, 2, 2)) + 1 - row / (side - 1) AS lat",
            "substr(content, 2 * side * row + 1, 2 * side) AS heights",
        )
        .selectExpr("*", "explode(sequence(0, side - 1)) AS col")
        .selectExpr(
            "tile",
            "west + col / (side - 1) AS lon",
            "lat",
            "int(conv(hex(substr(heights, 2 * col + 1, 2)), 16, 10)) << 16 >> 16 AS elevation",
        )
    )
