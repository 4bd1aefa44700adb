"""Analyse trail routes and their ways: membership, lengths, surfaces, override conflicts and continuity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from trailspark.functions.geometry import bounding_box, enclosing_box, line_length
from trailspark.functions.markings import (
    COLOURS,
    IDENTITY_TAGS,
    collect_colours,
    is_identity_source,
    strip_grade,
)
from trailspark.operators.graph.components import touching_groups
from trailspark.operators.joins import join_lookup
from trailspark.operators.trails.extraction import (
    explode_members,
    join_relation_parts,
    relation_routes,
    select_track_candidates,
    get_track_pieces,
)
from trailspark.staging import stage_table


def get_trail_routes(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Return one row per trail relation with its `rel_id`, `name`, `colours` and `parts`."""
    routes = relation_routes(select_track_candidates(lines)).groupBy("rel_id")
    return join_relation_parts(
        routes.agg(F.min("name").alias("name"), collect_colours().alias("colours")),
        rels,
    )


def get_distinct_members(routes: DataFrame) -> DataFrame:
    """Return one row per `rel_id` and member `osm_id`. No shuffle is needed because each route is a single row."""
    return routes.select("rel_id", explode(array_distinct("parts")).alias("osm_id"))


def measure_distinct_geometries(lines: DataFrame, *columns: str) -> DataFrame:
    """Compute `length_m` and the bounding box for each distinct combination of `osm_id`, `way` and `columns`.

    Each id's geometries are deduplicated by length, bounding box and hash to keep them out of the shuffle.
    """
    geometry_cols = {
        "digest": xxhash64("way"),
        "length_m": line_length("way"),
        **bounding_box("way"),
    }
    return (
        lines.withColumns(geometry_cols)
        .select("osm_id", *columns, *geometry_cols)
        .distinct()
        .drop("digest")
    )


def compute_way_extents(lines: DataFrame) -> DataFrame:
    """Compute the total `length_m` and bounding box of the distinct geometries of each `osm_id`."""
    return (
        measure_distinct_geometries(lines)
        .groupBy("osm_id")
        .agg(F.sum("length_m").alias("length_m"), *enclosing_box())
    )


def get_route_members(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Return one row per trail route and member position, with the way's line row count and route count."""
    routes = get_trail_routes(lines, rels)
    way_refs = get_distinct_members(routes).unionByName(
        lines.select("osm_id"), allowMissingColumns=True
    )
    counts = way_refs.groupBy("osm_id").agg(
        count_if(isnull("rel_id")).alias("n_line_rows"),
        count("rel_id").alias("n_routes"),
    )
    return join_lookup(
        explode_members(routes), counts.filter("n_routes > 0"), "osm_id"
    ).select("rel_id", "pos", col("osm_id").alias("way_id"), "n_line_rows", "n_routes")


def summarize_routes(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Summarise each trail route: name, colours, member counts, length and bounding box."""
    members = get_trail_routes(lines, rels).withColumn(
        "osm_id", explode_outer(array_distinct("parts"))
    )
    return (
        join_lookup(members, compute_way_extents(lines), "osm_id", "left")
        .groupBy("rel_id", "name", "colours")
        .agg(
            count("osm_id").alias("n_members"),
            (count("osm_id") - count("length_m")).alias("n_missing"),
            coalesce(F.sum("length_m"), lit(0.0)).alias("length_m"),
            *enclosing_box(),
        )
    )


def compute_route_surface_mix(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Compute the length and share of total route length for each trail route and surface."""
    surface_lengths = (
        measure_distinct_geometries(lines, "surface")
        .groupBy(
            "osm_id",
            expr("coalesce(nullif(lower(trim(surface)), ''), 'unknown') AS surface"),
        )
        .agg(F.sum("length_m").alias("length_m"))
        .filter("length_m > 0")
    )
    return (
        get_distinct_members(get_trail_routes(lines, rels))
        .join(surface_lengths, "osm_id")
        .groupBy("rel_id", "surface")
        .agg(F.sum("length_m").alias("length_m"))
        .withColumn(
            "share",
            col("length_m") / F.sum("length_m").over(Window.partitionBy("rel_id")),
        )
    )


def find_override_conflicts(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Find the ways and fields with conflicting route overrides, where the result depends on route precedence."""

    def build_override(field: str, condition: Column, *values: Column | str) -> Column:
        return when(
            condition, struct(lit(field).alias("field"), array(*values).alias("value"))
        )

    candidates = array(
        build_override("identity", is_identity_source(), *IDENTITY_TAGS),
        *(
            build_override(
                colour, isnotnull(f"kct_{colour}"), strip_grade(f"kct_{colour}")
            )
            for colour in COLOURS
        ),
    )
    overrides = relation_routes(select_track_candidates(lines)).select(
        "rel_id", inline(array_compact(candidates))
    )
    conflicts = (
        join_relation_parts(overrides.distinct(), rels)
        .withColumn("osm_id", explode(array_distinct("parts")))
        .groupBy("osm_id", "field")
        .agg(
            count_distinct("value").alias("n_values"),
            count_distinct("rel_id").alias("n_routes"),
            F.max("rel_id").alias("winner_rel_id"),
        )
        .filter("n_values > 1")
    )
    return conflicts.join(lines.select("osm_id").distinct(), "osm_id", "left_semi")


def compute_route_continuity(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Count the disconnected sections of each trail route and compute the length of the longest."""
    members = get_distinct_members(get_trail_routes(lines, rels))
    members = stage_table(
        members.withColumn("node", monotonically_increasing_id()), "route_ways"
    )
    route_counts = members.groupBy("osm_id").agg(count("*").alias("n_routes"))
    geometries = stage_table(
        get_track_pieces(join_lookup(lines, route_counts, "osm_id"), "n_routes"),
        "route_pieces",
    )
    lengths = geometries.groupBy("osm_id").agg(
        F.sum(line_length("way")).alias("length_m")
    )
    components = touching_groups(
        _find_route_contact_points(geometries, members), within=["rel_id"]
    )
    return (
        join_lookup(members, lengths, "osm_id")
        .join(components, "node", "left")
        .groupBy("rel_id", coalesce("component", "node"))
        .agg(count("*").alias("n_ways"), F.sum("length_m").alias("length_m"))
        .groupBy("rel_id")
        .agg(
            F.sum("n_ways").alias("n_ways"),
            count("*").alias("n_sections"),
            F.max("length_m").alias("longest_m"),
        )
    )


def _find_route_contact_points(geometries: DataFrame, members: DataFrame) -> DataFrame:
    """Return `members` with each `x` and `y` where their way may touch another way of the same route.

    Shared vertices are found once per way rather than once per route. At each vertex, the way in the most
    routes is the hub, and only the other ways are joined to their routes. The cost of a long way in many
    routes is therefore the sum of its vertex and route counts rather than their product.
    """
    vertices = geometries.select("osm_id", "n_routes", inline("way"))
    hubs = vertices.groupBy("x", "y").agg(
        expr("max(struct(n_routes, osm_id)).osm_id AS hub"),
        expr("min(osm_id) < max(osm_id) AS is_shared"),
    )
    non_hub_vertices = join_lookup(
        vertices, hubs.filter("is_shared"), ["x", "y"]
    ).filter("osm_id != hub")
    return (
        non_hub_vertices.distinct()
        .join(members.drop("node"), "osm_id")
        .selectExpr("rel_id", "x", "y", "explode(array(osm_id, hub)) AS osm_id")
        .distinct()
        .join(members, ["rel_id", "osm_id"])
    )
