"""Readers for rasters and contour lines exported from a GIS as delimited text.

Any raster can be exported as XYZ and any shapefile as CSV. Unlike the original formats, these are splittable
across tasks regardless of size. A malformed record fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nanvl

from trailspark.schemas import MissingColumnsError


def read_xyz(spark: SparkSession, path: str) -> DataFrame:
    """Read `x`, `y` and `elevation` from the `.xyz` files under `path`, with one cell centre and value per line."""
    cells = spark.read.csv(
        path,
        schema="x double, y double, elevation double",
        sep=" ",
        nanValue="nan",
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter="*.xyz{,.gz,.bz2}",
    )
    return cells.withColumn("elevation", nanvl("elevation", lit(None)))


def read_contour_csv(
    spark: SparkSession, path: str, height_column: str = "height"
) -> DataFrame:
    """Read contours as `fid`, `height` and `wkt` from CSV files under `path` with a header and a `WKT` column.

    Feature ids restart in each exported sheet, so `fid` is generated as a surrogate key.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter="*.csv{,.gz,.bz2}",
    )
    if missing := {"wkt", height_column.lower()} - {
        name.lower() for name in raw_df.columns
    }:
        raise MissingColumnsError(
            f"The files in {path} lack the columns: {', '.join(sorted(missing))}"
        )
    return raw_df.select(
        (monotonically_increasing_id() + 1).alias("fid"),
        col(height_column).cast("double").alias("height"),
        col("WKT").alias("wkt"),
    )
