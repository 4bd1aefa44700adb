"""Spatial joins on line segments: nearest-line lookups and line crossings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, least, lit

from trailspark.functions.geometry import (
    BOX_COLUMNS,
    box_around,
    distance_to_segment,
    explode_segments,
    segment_length,
    segments_cross,
)
from trailspark.operators.spatial.boxes import box_join

SEGMENT_CELL_SIZE = 128.0

# Distances within this tolerance are treated as equal.
TIE_DISTANCE = 1e-6

# Caps the box count for very long segments, whose larger boxes are then assigned to a coarser grid.
_MAX_BOXES_PER_SEGMENT = 4096


def segment_boxes(
    lines: DataFrame, geometry: str, alias: str, cell_size: float
) -> DataFrame:
    """Explode `geometry` into segments, as the columns `<alias>` and `<alias>_pos`, with boxes covering each.

    A single box around a long diagonal would match many false positives, so a long segment is covered by a
    series of small boxes instead. A join may therefore match the same segment more than once.
    """
    other_columns = [column for column in lines.columns if column != geometry]
    n_boxes = (
        floor(
            least(
                segment_length(col(alias)) / (2 * cell_size),
                lit(_MAX_BOXES_PER_SEGMENT),
            )
        )
        + 1
    )

    def build_bound_expr(column: str) -> str:
        axis = column[0]
        start = f"{alias}.{axis}0"
        extent = f"({alias}.{axis}1 - {alias}.{axis}0)"
        endpoints = f"{start} + {extent} * _box / _boxes, {start} + {extent} * (_box + 1) / _boxes"
        # The margin allows for rounding error in the interpolation.
        return (
            f"least({endpoints}) - 1e-6 AS {column}"
            if "min" in column
            else f"greatest({endpoints}) + 1e-6 AS {column}"
        )

    return (
        explode_segments(lines, geometry, alias)
        .withColumn("_boxes", n_boxes)
        .selectExpr("*", "explode(sequence(0L, _boxes - 1)) AS _box")
        .selectExpr(
            *other_columns, f"{alias}_pos", alias, *map(build_bound_expr, BOX_COLUMNS)
        )
    )


def nearest_line(
    points: DataFrame, lines: DataFrame, radius: float, eligible: Column | None = None
) -> DataFrame:
    """Match `points` (`x`, `y`) to the nearest of `lines` (`line_id`, `way`) within `radius`.

    Adds the minimum distance `distance_m` and the `line_id`, breaking ties by lowest id. Unmatched points are
    dropped. `eligible` is an optional filter on candidate point-line pairs.
    """
    cell_size = max(SEGMENT_CELL_SIZE, 2 * radius)
    x, y = col("x"), col("y")
    pairs = box_join(
        points.withColumns(box_around(x, y, radius)),
        segment_boxes(lines, "way", "segment", cell_size),
        cell_size,
    )
    if eligible is not None:
        pairs = pairs.filter(eligible)
    return (
        pairs.groupBy(*points.columns, "line_id")
        .agg(F.min(distance_to_segment(col("segment"), x, y)).alias("distance_m"))
        .filter(col("distance_m") <= radius)
        .withColumn(
            "least_m", F.min("distance_m").over(Window.partitionBy(*points.columns))
        )
        .filter(col("distance_m") <= col("least_m") + TIE_DISTANCE)
        .groupBy(*points.columns)
        .agg(F.min("line_id").alias("line_id"), F.min("distance_m").alias("distance_m"))
    )


def count_crossings(
    left: DataFrame, right: DataFrame, eligible: Column | None = None
) -> DataFrame:
    """Count the crossing segment pairs, as `n_crossings`, for each pair of lines that cross.

    Each side needs a `way` geometry column; its other columns must uniquely identify its rows, and are kept.
    `eligible` is an optional filter on candidate line pairs.
    """
    key_columns = [
        column for side in (left, right) for column in side.columns if column != "way"
    ]
    pairs = box_join(
        segment_boxes(left, "way", "a", SEGMENT_CELL_SIZE),
        segment_boxes(right, "way", "b", SEGMENT_CELL_SIZE),
        SEGMENT_CELL_SIZE,
    )
    if eligible is not None:
        pairs = pairs.filter(eligible)
    return (
        pairs.filter(segments_cross(col("a"), col("b")))
        .groupBy(*key_columns)
        .agg(count_distinct("a_pos", "b_pos").alias("n_crossings"))
    )
