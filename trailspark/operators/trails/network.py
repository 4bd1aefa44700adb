"""Network analysis of trails and paths: junctions, connected components, gaps and walking distances.

Lines are connected only where they share an exact vertex, not where they merely cross, as at a bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    size,
    xxhash64,
)

from trailspark.functions.geometry import (
    explode_segments,
    line_length,
    spatial_sort_key,
    point,
)
from trailspark.functions.markings import KCT_COLUMNS, collect_colours, max_markings
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import tag
from trailspark.operators.graph.chains import merge_lines
from trailspark.operators.graph.components import touching_groups
from trailspark.operators.graph.shortest_paths import nearest_source
from trailspark.operators.joins import join_lookup
from trailspark.operators.osm.importing import locate_refs
from trailspark.operators.spatial.lines import nearest_line
from trailspark.operators.trails.extraction import get_track_pieces
from trailspark.operators.trails.reports import aggregate_way_markings
from trailspark.staging import stage_table


def find_junctions(tracks: DataFrame) -> DataFrame:
    """Find trail junctions: vertices with at least three distinct neighbours."""
    tracks = stage_table(tracks.select("osm_id", "way", *KCT_COLUMNS), "tracks")
    vertices = (
        tracks.filter(size("way") >= 2)
        .selectExpr("osm_id", "way", "posexplode(way) AS (pos, point)")
        .selectExpr(
            "osm_id",
            "point.*",
            "get(way, pos - 1) AS before",
            "get(way, pos + 1) AS after",
        )
    )
    # Most vertices are interior to a single way. Filter them out with a plain count before the distinct counts.
    candidates = (
        vertices.groupBy("x", "y")
        .agg(expr("count(before) + count(after) AS n_steps"))
        .filter("n_steps >= 3")
    )
    return (
        join_lookup(
            join_lookup(vertices, candidates, ["x", "y"], "left_semi"),
            aggregate_way_markings(tracks),
            "osm_id",
        )
        .selectExpr("*", "explode(array(before, after)) AS neighbour")
        .groupBy("x", "y")
        .agg(
            expr("int(count(DISTINCT nullif(neighbour, struct(x, y)))) AS n_branches"),
            expr("int(count(DISTINCT osm_id)) AS n_ways"),
            collect_colours().alias("colours"),
        )
        .filter("n_branches >= 3")
    )


def build_sections(tracks: DataFrame) -> DataFrame:
    """Build the sections between junctions and dead ends, ignoring way boundaries; see `merge_lines`.

    Segments shared by several ways are deduplicated. Each `kct_*` is true if any segment in the row has that colour.
    """
    segment = col("segment")
    start = point(segment["x0"], segment["y0"])
    end = point(segment["x1"], segment["y1"])
    # Boolean flags let Spark use hash aggregation; strings would force a sort-based aggregation.
    flagged_tracks = tracks.selectExpr(
        "way", *(f"if({name} IS NULL, NULL, true) AS {name}" for name in KCT_COLUMNS)
    )
    edges = (
        explode_segments(flagged_tracks, "way")
        .filter(start != end)
        .groupBy(least(start, end).alias("a"), greatest(start, end).alias("b"))
        .agg(*max_markings())
        .select(array("a", "b").alias("way"), *KCT_COLUMNS)
    )
    return merge_lines(
        edges, "way", same=[], rank=xxhash64("way"), summaries=max_markings()
    )


def find_connected_components(tracks: DataFrame) -> DataFrame:
    """Label each trail way with its connected component's id (minimum `osm_id`), way count and total length."""
    geometries = stage_table(get_track_pieces(tracks), "track_pieces")
    components = touching_groups(geometries.selectExpr("osm_id AS node", "inline(way)"))
    ways = stage_table(
        geometries.groupBy("osm_id")
        .agg(F.sum(line_length("way")).alias("length_m"))
        .join(components.withColumnRenamed("node", "osm_id"), "osm_id", "left")
        .withColumn("component", coalesce("component", "osm_id")),
        "network_ways",
    )
    component_stats = ways.groupBy("component").agg(
        F.min("osm_id").alias("network_id"),
        count("*").alias("n_ways"),
        F.sum("length_m").alias("network_m"),
    )
    return join_lookup(ways, component_stats, "component").select(
        "osm_id", "network_id", "n_ways", "network_m"
    )


def find_near_miss_ends(lines: DataFrame, radius: float = 5.0) -> DataFrame:
    """Find dangling path endpoints within `radius` of another path, identified by `near_id`."""
    paths = stage_table(
        get_track_pieces(lines.filter("osm_id > 0 AND highway IS NOT NULL")), "paths"
    )
    dangling_ends = stage_table(
        paths.selectExpr(
            "osm_id", "size(way) AS n_points", "posexplode(way) AS (pos, point)"
        )
        .groupBy("point.x", "point.y")
        .agg(
            count("*").alias("uses"),
            expr("min(if(pos IN (0, n_points - 1), osm_id, NULL)) AS osm_id"),
        )
        .filter("uses = 1 AND osm_id IS NOT NULL")
        .select("osm_id", "x", "y"),
        "loose_ends",
    )
    targets = paths.withColumnRenamed("osm_id", "line_id")
    return nearest_line(
        dangling_ends, targets, radius, expr("line_id != osm_id")
    ).withColumnRenamed("line_id", "near_id")


def compute_shelter_distances(
    nodes: DataFrame, ways: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Find the nearest shelter or hut and its walking distance for each node in the highway network."""
    edges = (
        locate_refs(ways.filter(tag("highway").isNotNull()), nodes, projection)
        .selectExpr(
            "inline(arrays_zip(points, slice(points, 2, size(points)))) AS (start, end)"
        )
        # A gap in positions indicates a missing node, so no edge is created across it.
        .filter("end.pos = start.pos + 1 AND end.node_id != start.node_id")
        .select(
            col("start.node_id").alias("a"),
            col("end.node_id").alias("b"),
            expr("hypot(end.x - start.x, end.y - start.y) AS length"),
            spatial_sort_key("start.x", "start.y").alias("place"),
        )
    )
    shelters = nodes.filter(
        (tag("amenity") == "shelter") | (tag("tourism") == "alpine_hut")
    )
    return nearest_source(edges, shelters.selectExpr("id AS node")).selectExpr(
        "node AS node_id", "source AS shelter_id", "distance AS distance_m"
    )
