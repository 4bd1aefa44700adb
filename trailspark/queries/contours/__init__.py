"""Queries for tracing, loading, styling, labelling and validating contour lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, get, lit, size

from trailspark.functions import contour_style
from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.geometry import (
    bounding_box,
    enclosing_box,
    line_length,
    measures,
    n_items,
)
from trailspark.functions.wkt import line_from_wkt
from trailspark.operators.contours import shapes, styling, tracing
from trailspark.operators.spatial.tiles import length_per_tile
from trailspark.operators.terrain import relief
from trailspark.plans import contours as jobs
from trailspark.queries import get_output_folder, read, read_grid
from trailspark.schemas import CONTOUR_TEXT, CONTOURS, WINDOWS
from trailspark.sources.folder import TableFolder

STANDARD_SCALES = (5_000, 10_000, 25_000, 50_000, 100_000, 200_000)

_STROKE_COLUMNS = ("stroke", "width", "linejoin", "labelled")


def contour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contour segments in each DEM cell at 10 m intervals, oriented with higher ground on the left."""
    side_columns = {
        name: get(lit(list(tracing.SIDES)), name) for name in ("from_side", "to_side")
    }
    dem, grid = read_grid(spark, folder)
    segments = tracing.contour_segments(dem, grid=grid)
    return segments.withColumns(
        {"height": col("height").cast("int"), **side_columns}
    ).drop("level")


def _aggregate_line_parts(parts: DataFrame) -> DataFrame:
    return (
        parts.withColumns(bounding_box("the_geom"))
        .groupBy("line_id", col("height").cast("int").alias("height"), "closed")
        .agg(
            F.sum(size("the_geom") - 1).alias("n_segments"),
            F.sum(line_length("the_geom")).alias("length_m"),
            *enclosing_box(),
        )
        .drop("line_id")
    )


def stitch_contours(spark: SparkSession, folder: str) -> DataFrame:
    """Trace complete contour lines from the DEM and summarise them without publishing."""
    dem, grid = read_grid(spark, folder)
    return _aggregate_line_parts(tracing.trace_contours(dem, grid=grid))


def generate_contours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Trace contours every 10 m, write them as WKT, then read back and summarise each line."""
    wkt_contours = jobs.generate_contours(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )
    return _aggregate_line_parts(
        with_columns_evaluated_once(wkt_contours, the_geom=line_from_wkt("wkt"))
    )


def load_contours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load contour text into the contour table and report whether each input row was loaded or quarantined."""
    contours, quarantine = jobs.load_contours(
        read(spark, folder, CONTOUR_TEXT), get_output_folder(spark, output)
    )
    loaded_summary = contours.groupBy("fid", "height", lit(True).alias("loaded")).agg(
        count("*").cast("int").alias("n_lines"),
        F.sum(size("the_geom")).cast("int").alias("n_points"),
        F.sum(line_length("the_geom")).alias("length_m"),
        *enclosing_box(),
    )
    return loaded_summary.unionByName(
        quarantine.selectExpr("fid", "height", "false AS loaded"),
        allowMissingColumns=True,
    )


def build_contour_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the terrain pipeline from samples to styled features and aggregate the lines by scale and height."""
    features = jobs.build_contour_map(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )
    group_columns = ("map_scale", "height", "layer", "width", "labelled")
    return (
        features.withColumns(
            {"length_m": line_length("the_geom"), "height": col("rounded_height")}
        )
        .groupBy("line_id", "closed", *group_columns)
        .agg(F.sum("length_m").alias("length_m"))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n_lines"),
            count_if("closed").alias("n_rings"),
            F.sum("length_m").alias("length_m"),
        )
    )


def contour_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the styled contour features for each of the standard scales."""
    features = jobs.publish_features(
        TableFolder(spark, folder), get_output_folder(spark, output), STANDARD_SCALES
    )
    return features.select(
        "map_scale",
        "gid",
        "layer",
        "height",
        *_STROKE_COLUMNS,
        n_items("the_geom").alias("n_points"),
    )


def scan_contours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the contour table with geometry metrics."""
    return read(spark, folder, CONTOURS).select("gid", "height", *measures("the_geom"))


def height_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contour's height and the rounded integer used to assign its layers."""
    rounded_height = contour_style.height_to_int("height").alias("rounded_height")
    return read(spark, folder, CONTOURS).select("gid", "height", rounded_height)


def _read_layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return styling.contours_in_layer(read(spark, folder, CONTOURS), name).select(
        "gid", "height", *measures("the_geom")
    )


def contours_10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minor contours for large-scale maps: every 10 m, excluding multiples of 50 m."""
    return _read_layer(spark, folder, "contours_10")


def contours_20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minor contours for medium-scale maps: every 20 m, excluding multiples of 100 m."""
    return _read_layer(spark, folder, "contours_20")


def contours_50(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intermediate contours: every 50 m, excluding multiples of 100 m."""
    return _read_layer(spark, folder, "contours_50")


def contours_100(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index contours: every 100 m."""
    return _read_layer(spark, folder, "contours_100")


def contour_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per contour and matching layer."""
    layered_contours = styling.contour_layers(read(spark, folder, CONTOURS))
    return layered_contours.select(
        "gid", "layer", "layer_order", "height", "rounded_height"
    )


def style_contours(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per contour and matching style rule."""
    return styling.style_contours(contour_layers(spark, folder)).select(
        "gid", "layer", "height", "min_scale", "max_scale", *_STROKE_COLUMNS
    )


def contours_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layer in which each contour is visible at each standard scale."""
    return styling.contours_at_scale(
        style_contours(spark, folder), STANDARD_SCALES
    ).select("map_scale", "gid", "layer")


def contour_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contours that have height labels, with each label's scale range and text style."""
    styled_contours = style_contours(spark, folder).select(
        "gid", "min_scale", "max_scale", "layer", "height", "labelled"
    )
    return styling.contour_labels(styled_contours).drop("labelled")


def contour_label_positions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write height label positions for each map scale, avoiding sharp bends, tile boundaries and other labels."""
    return jobs.publish_labels(
        TableFolder(spark, folder), get_output_folder(spark, output), STANDARD_SCALES
    ).select(
        "map_scale",
        "gid",
        "layer",
        "height",
        "text",
        "x",
        "y",
        "angle_deg",
        "width_m",
        "height_m",
        "bend_deg",
    )


def contours_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the styled contours visible in each requested map view, based on its extent and scale."""
    visible_contours = styling.contours_in_windows(
        read(spark, folder, CONTOURS),
        styling.group_windows_by_view(read(spark, folder, WINDOWS)),
    )
    return visible_contours.select(
        explode("window_ids").alias("window_id"),
        "gid",
        "layer",
        "height",
        "width",
        "labelled",
    )


def cut_contours_into_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the visible contours clipped to 1 km tiles and return each line's length per tile."""
    return length_per_tile(
        jobs.publish_tiles(
            TableFolder(spark, folder), get_output_folder(spark, output)
        ),
        "gid",
    )


def contour_height_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each contour's height with the DEM to detect misplaced or mislabelled lines."""
    return relief.contour_differences(
        read(spark, folder, CONTOURS), *read_grid(spark, folder)
    )


def merge_contour_pieces(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge contours that were split at map sheet boundaries, then write and summarise the merged lines."""
    return (
        jobs.publish_merged(
            TableFolder(spark, folder), get_output_folder(spark, output)
        )
        .groupBy("gid", "height", "closed")
        .agg(
            F.sum("n_pieces").alias("n_pieces"),
            F.sum(line_length("the_geom")).alias("length_m"),
        )
        .select("gid", "height", "n_pieces", "length_m", "closed")
    )


def simplify_contours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the contours simplified for the 1:50,000 map and list the retained vertices."""
    return jobs.publish_simplified(
        TableFolder(spark, folder), get_output_folder(spark, output)
    ).selectExpr(
        "gid",
        "n_points",
        "size(kept) AS n_kept",
        "array_join(CAST(kept AS array<string>), ',') AS kept",
    )


def contour_ring_nesting(spark: SparkSession, folder: str) -> DataFrame:
    """Find each closed contour's enclosing ring to distinguish hills from depressions."""
    return shapes.ring_nesting(read(spark, folder, CONTOURS))


def crossing_contours(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of contours with different heights that cross, indicating that one is misplaced or mislabelled."""
    return shapes.crossing_pairs(read(spark, folder, CONTOURS))
