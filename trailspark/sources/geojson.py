"""Convert lines to and from newline-delimited GeoJSON, with one LineString feature per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, size, struct, to_json
from pyspark.sql.types import ArrayType, DoubleType, StructType

from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    unproject_line,
)


def to_features(
    df: DataFrame, geometry_col: str, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Serialize each row with at least two points to a GeoJSON `value`. All other columns become properties."""
    feature = struct(
        lit("Feature").alias("type"),
        struct(
            lit("LineString").alias("type"),
            unproject_line(geometry_col, projection).alias("coordinates"),
        ).alias("geometry"),
        struct(*(name for name in df.columns if name != geometry_col)).alias(
            "properties"
        ),
    )
    feature_json = to_json(feature, {"ignoreNullFields": "false"})
    return df.filter(size(geometry_col) >= 2).select(feature_json.alias("value"))


def from_features(json_df: DataFrame, properties_schema: StructType) -> DataFrame:
    """Parse each feature into the given properties and its `coordinates` as `[lon, lat]` pairs."""
    geometry_schema = StructType().add(
        "coordinates", ArrayType(ArrayType(DoubleType()))
    )
    feature = from_json(
        "value",
        StructType()
        .add("geometry", geometry_schema)
        .add("properties", properties_schema),
    )
    return json_df.select(feature.alias("feature")).select(
        "feature.properties.*", "feature.geometry.*"
    )
