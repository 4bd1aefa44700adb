"""Prepare trail geometry for rendering: viewport queries, tiling, stroke merging and parallel colour lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from trailspark.functions.geometry import BOX_COLUMNS, bounding_box
from trailspark.functions.markings import KCT_COLUMNS, present_markings
from trailspark.operators.graph.chains import (
    SEGMENTS_PER_PART,
    merge_lines,
    with_part_context,
)
from trailspark.operators.joins import join_lookup
from trailspark.operators.spatial.boxes import box_join
from trailspark.operators.spatial.parallels import offset_lines
from trailspark.operators.spatial.tiles import TILE_SIZE, cut_into_tiles
from trailspark.operators.trails.extraction import get_track_pieces
from trailspark.operators.trails.reports import aggregate_way_markings
from trailspark.staging import stage_table

# Half a millimetre at 1:10,000.
LANE_WIDTH = 5.0


def find_ways_in_windows(tracks: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the rows whose bounding box overlaps or touches each distinct window, per `osm_id`.

    The result is much larger than either input, so only matches for ways with multiple boxes are shuffled.
    """
    boxes = (
        tracks.withColumns(bounding_box("way"))
        .groupBy("osm_id", *BOX_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    split_flags = boxes.groupBy("osm_id").agg(
        expr("sum(n_rows) > max(n_rows) AS is_split")
    )
    boxes = stage_table(
        join_lookup(boxes, split_flags, "osm_id", "left"), "track_boxes"
    )
    matches = box_join(
        windows.select("window_id", *BOX_COLUMNS).distinct(), boxes, TILE_SIZE
    )
    split_way_counts = (
        matches.filter("is_split")
        .groupBy("window_id", "osm_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return split_way_counts.unionByName(matches.filter("NOT is_split").drop("is_split"))


def clip_tracks_to_tiles(tracks: DataFrame, tile_size: float = TILE_SIZE) -> DataFrame:
    """Deduplicate trail geometries and clip them to tiles, keeping their name and colours."""
    label_aggs = [F.max(name).alias(name) for name in ("name", *KCT_COLUMNS)]
    return cut_into_tiles(
        tracks.groupBy("osm_id", "way").agg(*label_aggs), "way", tile_size
    )


def merge_strokes(
    tracks: DataFrame, segments_per_part: int = SEGMENTS_PER_PART
) -> DataFrame:
    """Merge consecutive trail geometries with the same markings into single lines; see `merge_lines`."""
    return merge_lines(
        get_track_pieces(tracks, *KCT_COLUMNS),
        "way",
        same=KCT_COLUMNS,
        rank=xxhash64("osm_id", "way"),
        summaries=[F.min("osm_id").alias("min_osm_id")],
        segments_per_part=segments_per_part,
    ).drop("line_rank")


def with_lanes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per colour, adding `lane` and `lane_offset` (in stroke widths)."""
    return (
        df.withColumn("markings", present_markings())
        .selectExpr(
            "*", "size(markings) AS n_lanes", "posexplode(markings) AS (lane, marking)"
        )
        .selectExpr("*", "marking.*", "lane - (n_lanes - 1) / 2 AS lane_offset")
        .drop("markings", "marking", *KCT_COLUMNS)
    )


def assign_colour_lanes(tracks: DataFrame) -> DataFrame:
    """Assign a rendering lane to each colour of each trail way."""
    return with_lanes(aggregate_way_markings(tracks)).select(
        "osm_id", "colour", "kind", "lane", "n_lanes", "lane_offset"
    )


def offset_strokes(strokes: DataFrame, lane_width: float = LANE_WIDTH) -> DataFrame:
    """Build one parallel line per stroke and colour, offset by `offset_m` to the left of its `way`.

    Pass the output of `merge_strokes` so that colours do not swap sides or jump at way boundaries.
    """
    strokes = with_part_context(stage_table(strokes, "strokes"), "way", "line_id")
    lanes = with_lanes(strokes).withColumn("offset_m", col("lane_offset") * lane_width)
    return offset_lines(lanes).drop(
        "lane_offset", "length_before", "point_before", "point_after"
    )
