"""Assemble multipolygons from their member ways and find the polygons that contain each point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, expr, row_number

from trailspark.functions.geometry import first_point, last_point, signed_area
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import HIKING_STYLE, TagStyle, filter_style_tags, tag
from trailspark.operators.graph.chains import SEGMENTS_PER_PART, merge_lines
from trailspark.operators.joins import join_lookup
from trailspark.operators.osm.extract import (
    Extract,
    filter_by_ids,
    deduplicate_elements,
)
from trailspark.operators.osm.importing import assemble_members
from trailspark.operators.spatial.rings import points_in_rings
from trailspark.staging import stage_table, stage_tables


def multipolygons(relations: DataFrame) -> DataFrame:
    return deduplicate_elements(relations.filter(tag("type") == "multipolygon"))


def multipolygon_rings(
    extract: Extract,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Build the outer and `inner` rings of every valid multipolygon using `merge_lines`.

    A multipolygon is valid if it has an outer way, all its ways are complete, and exactly two way endpoints
    meet at every end node within each role (inner or outer). Rings carry the relation's `id` and style `tags`.
    """
    relations = multipolygons(extract.relations)
    members = (
        relations.selectExpr("id AS rel_id", "inline(members)")
        .filter("type = 'way'")
        .selectExpr("rel_id", "ref AS id", "role <=> 'inner' AS inner")
        .distinct()
    )
    ways = filter_by_ids(extract.ways, members)
    end_nodes = ways.select(
        "id", first_point("refs").alias("head"), last_point("refs").alias("tail")
    ).distinct()
    complete_ways = (
        assemble_members(extract, members, projection)
        .filter("n_missing = 0")
        .join(end_nodes, "id")
    )
    member_ways = stage_table(
        join_lookup(members, complete_ways, "id", "left"), "multipolygon_ways"
    )

    valid_relations = (
        member_ways.selectExpr("rel_id", "inner", "explode(array(head, tail)) AS node")
        .groupBy("rel_id", "inner", "node")
        .agg(count("node").alias("n_ends"))
        .groupBy("rel_id")
        .agg(expr("bool_and(n_ends = 2) AND bool_or(NOT inner) AS is_sound"))
        .filter("is_sound")
    )
    rings = merge_lines(
        join_lookup(member_ways, valid_relations, "rel_id", "left_semi"),
        "way",
        same=["rel_id", "inner"],
        rank=col("id"),
        ends=(col("head"), col("tail")),
        segments_per_part=segments_per_part,
    )
    tags = relations.select(
        col("id").alias("rel_id"), filter_style_tags(style, "relation").alias("tags")
    )
    return join_lookup(rings, tags, "rel_id").selectExpr(
        "rel_id AS id", "inner", "line_rank AS ring_id", "part", "way", "tags"
    )


def multipolygon_areas(relations: DataFrame, rings: DataFrame) -> DataFrame:
    """Return each multipolygon's assembly status, ring counts and net area, given its `multipolygon_rings`."""
    # A ring's area is the sum of its parts' areas, each closed by a chord, plus the area enclosed by the chords.
    start, end = first_point("way"), last_point("way")
    chord_area = (start["x"] * end["y"] - end["x"] * start["y"]) / 2
    areas = (
        rings.groupBy("id", "inner", "ring_id")
        .agg(
            F.abs(F.sum(signed_area(array_append("way", start)) + chord_area)).alias(
                "area"
            )
        )
        .groupBy("id")
        .agg(
            expr("int(count_if(NOT inner)) AS n_outer"),
            expr("int(count_if(inner)) AS n_inner"),
            expr("sum(if(inner, -area, area)) AS way_area"),
        )
    )
    return (
        multipolygons(relations)
        .join(areas, "id", "left")
        .selectExpr(
            "id", "n_outer IS NOT NULL AS assembled", "n_outer", "n_inner", "way_area"
        )
    )


def enclosing_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each imported point to the polygons that strictly contain it, ranked by ascending area."""
    points, rings = stage_tables(
        points=points.selectExpr("osm_id AS node_id", "x", "y"),
        polygons=polygons.selectExpr("osm_id AS polygon_id", "way_area", "way AS ring"),
    )
    rank = row_number().over(
        Window.partitionBy("node_id").orderBy("way_area", "polygon_id")
    )
    return points_in_rings(points, rings).select(
        "node_id", "polygon_id", rank.alias("area_rank")
    )
