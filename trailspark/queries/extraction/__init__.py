"""Trail extraction: the full and simple jobs, plus their intermediate steps for debugging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col

from trailspark import staging
from trailspark.functions import markings
from trailspark.functions.geometry import BOX_COLUMNS, measures, n_items
from trailspark.functions.markings import (
    COLOURS,
    KCT_COLUMNS,
    MARKING_COLUMNS,
    TRACK_TAGS,
)
from trailspark.operators.trails import extraction
from trailspark.plans import trails as jobs
from trailspark.queries import get_output_folder, read
from trailspark.schemas import LINES, RELS
from trailspark.sources.folder import TableFolder


def build_full_report(tracks: DataFrame) -> DataFrame:
    """Select the full trail table's report columns, replacing geometry with its metrics."""
    return tracks.select("osm_id", *TRACK_TAGS, *measures("way"))


def build_simple_report(tracks: DataFrame) -> DataFrame:
    """Select the simple trail table's report columns, replacing geometry with its metrics."""
    return tracks.select("osm_id", "name", *KCT_COLUMNS, *measures("way"))


def build_parts_report(relations: DataFrame) -> DataFrame:
    """Convert `parts` to a comma-separated string and add its element count as `n_parts`."""
    parts_csv = array_join(col("parts").cast("array<string>"), ",")
    return relations.withColumns({"parts": parts_csv, "n_parts": n_items("parts")})


def extract_tracks_full(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the full trail table: marked ways and route members, with tags inherited from their routes."""
    return build_full_report(
        jobs.extract_full(TableFolder(spark, folder), get_output_folder(spark, output))
    )


def extract_tracks_simple(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the simple trail table: route colours and names aggregated per member way."""
    return build_simple_report(
        jobs.extract_simple(
            TableFolder(spark, folder), get_output_folder(spark, output)
        )
    )


def track_candidates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ways and routes that qualify as trails, with normalised colours, for both extraction jobs to reuse."""
    return jobs.stage_candidates(
        TableFolder(spark, folder), get_output_folder(spark, output)
    ).drop("way")


def cluster_lines_by_extent(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the spatially clustered line table and return each row's bounding box and grid cell."""
    lines = jobs.cluster_lines(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )
    return lines.select(
        "osm_id", n_items("way").alias("n_points"), *BOX_COLUMNS, "cell_x", "cell_y"
    )


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line table columns used by trail extraction."""
    return read(spark, folder, LINES).select("*", *measures("way")).drop("way")


def scan_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relation member lists used by trail extraction."""
    return build_parts_report(read(spark, folder, RELS))


def has_trail_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that have a potential trail marking tag, with the raw tag values."""
    return (
        read(spark, folder, LINES)
        .filter(markings.has_trail_tag())
        .select("osm_id", *MARKING_COLUMNS)
    )


def is_network_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that qualify as trails based on route type and network."""
    return (
        read(spark, folder, LINES)
        .filter(markings.is_network_route())
        .select("osm_id", "route", "network")
    )


def is_track(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that have a colour after normalisation or are network routes."""
    return (
        extraction.normalize_markings(read(spark, folder, LINES))
        .filter(markings.is_track())
        .select("osm_id", *KCT_COLUMNS)
    )


def _get_markings_by_convention(
    spark: SparkSession, folder: str, convention: Callable[[str], Column]
) -> DataFrame:
    line_markings = read(spark, folder, LINES).select(
        "osm_id", *(convention(colour).alias(colour) for colour in COLOURS)
    )
    return line_markings.filter(coalesce(*COLOURS).isNotNull())


def explicit_marking(spark: SparkSession, folder: str) -> DataFrame:
    """Return markings derived only from the per-colour tags, excluding lines with none."""
    return _get_markings_by_convention(spark, folder, markings.explicit_marking)


def marked_trail_marking(spark: SparkSession, folder: str) -> DataFrame:
    """Return markings derived only from `marked_trail`, excluding lines with none."""
    return _get_markings_by_convention(spark, folder, markings.marked_trail_marking)


def osmc_symbol_marking(spark: SparkSession, folder: str) -> DataFrame:
    """Return markings derived only from `osmc:symbol`, excluding lines with none."""
    return _get_markings_by_convention(spark, folder, markings.osmc_symbol_marking)


def colour_marking(spark: SparkSession, folder: str) -> DataFrame:
    """Return markings derived only from `colour`, excluding lines with none."""
    return _get_markings_by_convention(spark, folder, markings.colour_marking)


def normalize_markings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's marking per colour, normalised across tagging conventions."""
    return extraction.normalize_markings(read(spark, folder, LINES)).select(
        "osm_id", *KCT_COLUMNS
    )


def _get_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.select_track_candidates(read(spark, folder, LINES))


def collapse_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trail candidates' colours with hiking grades mapped to 'yes'."""
    return extraction.collapse_grades(_get_candidates(spark, folder)).select(
        "osm_id", *KCT_COLUMNS
    )


def stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the trail candidates, including geometry, through the shared staging folder."""
    return build_full_report(
        staging.stage_table(_get_candidates(spark, folder), "candidates")
    )


def direct_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ways that qualify as trails based on their own tags."""
    return build_full_report(extraction.direct_ways(_get_candidates(spark, folder)))


def relation_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route relations that qualify as trails, one row per line table row."""
    return extraction.relation_routes(_get_candidates(spark, folder))


def _get_routes_with_parts(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.join_relation_parts(
        relation_routes(spark, folder), read(spark, folder, RELS)
    )


def join_relation_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Join the trail routes to their member lists."""
    return build_parts_report(_get_routes_with_parts(spark, folder))


def explode_members(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each trail route's member list into one row per position."""
    route_ids = relation_routes(spark, folder).select("rel_id").distinct()
    return extraction.explode_members(
        extraction.join_relation_parts(route_ids, read(spark, folder, RELS))
    )


def _get_member_ways(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.select_member_ways(
        read(spark, folder, LINES), explode_members(spark, folder)
    )


def member_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that belong to a trail route, with their original tags."""
    return build_full_report(_get_member_ways(spark, folder))


def missing_member_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that qualify as trails only through route membership."""
    tagged_ways = extraction.direct_ways(_get_candidates(spark, folder))
    return build_full_report(
        extraction.find_missing_member_ways(
            _get_member_ways(spark, folder), tagged_ways
        )
    )


def _get_track_rows(spark: SparkSession, folder: str) -> DataFrame:
    tagged_ways = extraction.direct_ways(_get_candidates(spark, folder))
    return extraction.append_member_ways(
        tagged_ways,
        extraction.find_missing_member_ways(
            _get_member_ways(spark, folder), tagged_ways
        ),
    )


def append_member_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the full trail table before route overrides are applied."""
    return build_full_report(_get_track_rows(spark, folder))


def _get_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.compute_relation_overrides(
        relation_routes(spark, folder), read(spark, folder, RELS)
    )


def inherit_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route type, name, ref and network that each member way inherits from its routes."""
    return _get_overrides(spark, folder).select("osm_id", *markings.IDENTITY_TAGS)


def inherit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incomplete or abandoned status that each member way inherits from its routes."""
    return _get_overrides(spark, folder).select("osm_id", "complete", "abandoned")


def inherit_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the markings that each member way inherits from its routes."""
    return _get_overrides(spark, folder).select("osm_id", *KCT_COLUMNS)


def apply_relation_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full trail table with route overrides applied, before hiking grades are collapsed."""
    return build_full_report(
        extraction.apply_relation_overrides(
            _get_track_rows(spark, folder), _get_overrides(spark, folder)
        )
    )


def colour_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each route row has each colour, and whether that colour marks a cycle route."""
    return extraction.with_colour_flags(
        relation_routes(spark, folder).select("rel_id", *KCT_COLUMNS)
    )


def _get_route_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.aggregate_routes_by_way(
        relation_routes(spark, folder), read(spark, folder, RELS)
    )


def way_route_names(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate route names per member way, including ways that were not imported."""
    return _get_route_rollup(spark, folder).select("osm_id", "name")


def way_colour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate route colours per member way, including ways that were not imported."""
    return _get_route_rollup(spark, folder).select("osm_id", *KCT_COLUMNS)


def attach_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Join each member way's route names to its geometry in the line table."""
    named_ways = extraction.attach_geometry(
        way_route_names(spark, folder), read(spark, folder, LINES)
    )
    return named_ways.select("osm_id", "name", *measures("way"))


def tracks_full(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full trail table without publishing it."""
    return build_full_report(
        extraction.tracks_full(read(spark, folder, LINES), read(spark, folder, RELS))
    )


def _get_simple_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.tracks_simple(
        read(spark, folder, LINES), read(spark, folder, RELS)
    )


def tracks_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the simple trail table without publishing it."""
    return build_simple_report(_get_simple_tracks(spark, folder))


def publish_tracks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the simple trail table without spatial clustering or statistics, and read it back with its SRID."""
    published_tracks = jobs.publish_tracks(
        _get_simple_tracks(spark, folder), get_output_folder(spark, output)
    )
    return published_tracks.select(
        "osm_id", "name", *KCT_COLUMNS, *measures("way"), "srid"
    )
