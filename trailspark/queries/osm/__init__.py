"""Queries on raw OpenStreetMap data: parsing, validating, importing and updating an extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from trailspark.functions import geometry, projection, tags
from trailspark.functions.geometry import (
    Box,
    first_point,
    is_ring,
    last_point,
    measures,
    n_items,
)
from trailspark.functions.markings import TRACK_TAGS
from trailspark.functions.tags import HIKING_STYLE, tag
from trailspark.operators.osm import areas, importing, quality, relations
from trailspark.operators.osm.extract import Extract, in_area, deduplicate_elements
from trailspark.operators.trails.surroundings import find_unbridged_crossings
from trailspark.plans import osm as jobs
from trailspark.plans import trails as trail_jobs
from trailspark.queries import get_output_folder, read, read_grid
from trailspark.queries.extraction import build_full_report, build_parts_report
from trailspark.schemas import CHANGES, LINES, NODES, RELATIONS, WAYS, XML_FILES
from trailspark.sources import osm_xml
from trailspark.sources.folder import TableFolder

# Bounding box in degrees of longitude and latitude.
AREA_OF_INTEREST = Box(15.55, 49.62, 22.0, 53.5)


def _read_extract(spark: SparkSession, folder: str) -> Extract:
    return jobs.read_extract(TableFolder(spark, folder))


def _build_way_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return importing.assemble_ways(
        read(spark, folder, WAYS), read(spark, folder, NODES)
    )


def _get_referenced_ids() -> Column:
    """Return the ids referenced by a row of a stacked extract: way nodes or relation members."""
    return coalesce("refs", "members.ref")


def read_osm(spark: SparkSession, folder: str) -> DataFrame:
    """Return all parsed XML elements before deduplication, with the rejection reason for invalid ones."""
    parsed = osm_xml.read_osm(read(spark, folder, XML_FILES))
    return parsed.select(
        "file_id", "byte_offset", "element_type", "id", "version", "reason"
    )


def read_osm_xml(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse overlapping XML extracts into node, way and relation tables, and summarize each element."""
    return (
        jobs.parse_xml(read(spark, folder, XML_FILES), get_output_folder(spark, output))
        .stacked()
        .select(
            "element_type",
            "id",
            "file_id",
            "version",
            "edited_at",
            "lon",
            "lat",
            n_items(_get_referenced_ids()).alias("n_refs"),
            first_point(_get_referenced_ids()).alias("first_ref"),
            last_point(_get_referenced_ids()).alias("last_ref"),
            n_items("tags").alias("n_tags"),
            tag("name"),
        )
    )


def import_osm_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import XML extracts into the point, line, polygon and relation tables, and summarize each row."""
    target = get_output_folder(spark, output)
    tables = jobs.Importer(target).everything(
        jobs.parse_xml(read(spark, folder, XML_FILES), target)
    )
    way_columns = [
        n_items("way").alias("n_items"),
        *(first_point("way")[axis].alias(axis) for axis in "xy"),
    ]
    report = tables.polygons.select(
        lit("polygon").alias("target"), "osm_id", "name", *way_columns, "way_area"
    )
    for table_report in (
        tables.lines.select(
            lit("line").alias("target"), "osm_id", "name", *way_columns
        ),
        tables.points.selectExpr(
            "'point' AS target", "osm_id", "name", "1 AS n_items", "x", "y"
        ),
        tables.rels.selectExpr(
            "'rels' AS target", "id AS osm_id", "size(parts) AS n_items"
        ),
    ):
        report = report.unionByName(table_report, allowMissingColumns=True)
    return report


def import_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish tagged nodes to the point table, with projected coordinates and typed columns."""
    points = jobs.Importer(get_output_folder(spark, output)).points(
        read(spark, folder, NODES)
    )
    return points.select(
        "osm_id",
        "x",
        "y",
        "name",
        "place",
        "tourism",
        "ele",
        "population",
        "n_style_tags",
    )


def import_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the line table: linear ways with their original ids and routes with negated ids."""
    lines = jobs.Importer(get_output_folder(spark, output)).lines(
        _read_extract(spark, folder)
    )
    attribute_columns = (
        "name",
        "highway",
        "route",
        "network",
        "colour",
        "osmc_symbol",
        "n_style_tags",
    )
    return lines.select("osm_id", *attribute_columns, *measures("way"))


def import_polygons(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the closed ways classified as polygons, with their area."""
    importer = jobs.Importer(get_output_folder(spark, output))
    return importer.polygons(
        read(spark, folder, WAYS), read(spark, folder, NODES)
    ).selectExpr(
        "osm_id",
        "name",
        "building",
        "landuse",
        "leisure",
        "size(way) AS n_points",
        "way_area",
    )


def import_relation_parts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each relation's ordered member ways for use in trail extraction."""
    return build_parts_report(
        jobs.Importer(get_output_folder(spark, output)).relation_parts(
            read(spark, folder, RELATIONS)
        )
    )


def assemble_multipolygons(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish multipolygon rings and return the ring counts and area of each multipolygon."""
    extract = _read_extract(spark, folder)
    rings = jobs.Importer(get_output_folder(spark, output)).multipolygon_rings(extract)
    return areas.multipolygon_areas(extract.relations, rings)


def assemble_route_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each route's ways as continuous lines for label placement, and summarize each line."""
    return (
        jobs.Importer(get_output_folder(spark, output))
        .route_geometries(_read_extract(spark, folder))
        .groupBy("rel_id", "first_way", "closed")
        .agg(
            F.sum("n_ways").alias("n_ways"),
            F.sum(geometry.line_length("way")).alias("length_m"),
        )
    )


def build_trail_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import a raw extract and publish its full trail table."""
    return build_full_report(
        trail_jobs.build_trail_map(
            TableFolder(spark, folder), get_output_folder(spark, output)
        )
    )


def refresh_tracks_from_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the trail table, merge the change feed, and return the inserted, updated and deleted trails."""
    source = TableFolder(spark, folder)
    target = get_output_folder(spark, output)
    trail_jobs.build_trail_map(source, target)
    track_changes = trail_jobs.refresh_tracks(source, target, source.read(CHANGES))
    trail_jobs.export_tracks(target, target)
    return track_changes.select("osm_id", "operation", *TRACK_TAGS, *measures("way"))


def unbridged_trail_crossings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the trail map and return trails that cross waterways or railways without a bridge, tunnel or ford."""
    target = get_output_folder(spark, output)
    tracks = trail_jobs.build_trail_map(TableFolder(spark, folder), target)
    return find_unbridged_crossings(
        tracks, target.read(LINES.name), read(spark, folder, WAYS)
    )


def apply_osm_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the extract and return the resulting elements."""
    source = TableFolder(spark, folder)
    target = get_output_folder(spark, output)
    jobs.store_extract(source, target)
    jobs.apply_changes(target, source.read(CHANGES))
    # Only newer versions are applied, so comparing with the source extract detects changes from this or earlier runs.
    version_key = struct("id", "element_type", "version").alias("state")
    baseline = (
        jobs.read_extract(source)
        .stacked()
        .select(version_key, lit(True).alias("as_given"))
        .distinct()
    )
    return (
        jobs.read_extract(target)
        .stacked()
        .select("*", version_key)
        .join(baseline, "state", "left")
        .select(
            "element_type",
            "id",
            isnull("as_given").alias("changed"),
            "version",
            "lon",
            "lat",
            n_items(_get_referenced_ids()).alias("n_refs"),
            n_items("tags").alias("n_tags"),
            tag("name"),
        )
    )


def clip_extract_to_area(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    area: Box = AREA_OF_INTEREST,
) -> DataFrame:
    """Write the extract clipped to `area`, keeping ways complete, and return each element's inclusion reason."""
    clipped = jobs.clip_extract(
        TableFolder(spark, folder), get_output_folder(spark, output), area
    ).stacked()
    reason = (
        when(col("element_type") != "node", "touches")
        .when(in_area(area), "inside")
        .otherwise("completes")
    )
    return clipped.select("element_type", "id", reason.alias("reason"))


def project_style_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags retained by the map style, one row per element and tag."""
    return importing.style_tag_rows(_read_extract(spark, folder), HIKING_STYLE)


def project_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes that match the style, with one typed column per style key."""
    nodes = deduplicate_elements(
        importing.filter_by_style(read(spark, folder, NODES), HIKING_STYLE, "node")
    )
    return importing.project_tags(nodes, HIKING_STYLE, "node", "id").drop("z_order")


def project_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's coordinates in the default map projection."""
    return importing.node_positions(read(spark, folder, NODES)).withColumnRenamed(
        "node_id", "id"
    )


def project_nodes_utm(spark: SparkSession, folder: str, zone: int = 34) -> DataFrame:
    """Project all nodes to the given UTM zone, for maps that do not use the default projection."""
    utm = projection.utm_zone(zone)
    positions = importing.node_positions(read(spark, folder, NODES), utm)
    return positions.select(
        col("node_id").alias("id"), "x", "y", lit(utm.srid).alias("srid")
    )


def _compute_z_order(elements: DataFrame, element_type: str) -> DataFrame:
    z_order_column = tags.z_order(HIKING_STYLE.z_weights).alias("z_order")
    styled_elements = importing.filter_by_style(elements, HIKING_STYLE, element_type)
    return styled_elements.select(
        lit(element_type).alias("element_type"), "id", z_order_column
    )


def feature_z_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the z-order (rendering order) of each node and way that matches the style."""
    nodes = _compute_z_order(read(spark, folder, NODES), "node")
    ways = _compute_z_order(read(spark, folder, WAYS), "way")
    return nodes.unionByName(ways).distinct()


def z_order(spark: SparkSession, folder: str) -> DataFrame:
    """Count features by element type and z-order."""
    return (
        feature_z_order(spark, folder)
        .groupBy("element_type", "z_order")
        .agg(count("*").alias("n_features"))
    )


def assemble_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each way's projected geometry: point count, missing node count, length and endpoints."""
    n_points, length = measures("way")
    endpoints = enumerate((first_point("way"), last_point("way")))
    return _build_way_geometries(spark, folder).select(
        "id",
        n_points,
        "n_missing",
        is_ring("way").alias("closed"),
        length,
        *(
            point[axis].alias(f"{axis}{index}")
            for index, point in endpoints
            for axis in "xy"
        ),
    )


def way_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area enclosed by each way regardless of its tags, or null for open ways."""
    return _build_way_geometries(spark, folder).select(
        "id", geometry.way_area("way").alias("way_area")
    )


def classify_features(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each way that matches the style as a polygon or a line."""
    features = importing.classify_features(
        read(spark, folder, WAYS), read(spark, folder, NODES)
    )
    return features.filter("tags IS NOT NULL").select("id", "is_polygon")


def relation_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each relation's ordered member ways without publishing them."""
    return build_parts_report(importing.relation_parts(read(spark, folder, RELATIONS)))


def relation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes that qualify for the line table."""
    routes = importing.relation_lines(
        read(spark, folder, RELATIONS), _build_way_geometries(spark, folder)
    )
    return routes.select(
        col("id").alias("osm_id"), tag("route"), tag("name"), tag("network")
    )


def points_in_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the polygons that contain each map point, ranked from smallest to largest."""
    nodes = read(spark, folder, NODES)
    polygons = importing.build_polygon_table(read(spark, folder, WAYS), nodes)
    return areas.enclosing_polygons(importing.point_table(nodes), polygons)


def nested_route_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ways of nested route relations, which trail extraction does not traverse."""
    return relations.nested_ways(read(spark, folder, RELATIONS))


def route_elevation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's ways in traversal order and direction, with distance and elevation at each way's end."""
    return relations.elevation_profiles(
        _read_extract(spark, folder), *read_grid(spark, folder)
    )


def extract_dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find ways and relations that reference elements missing from the extract."""
    return quality.dangling_references(_read_extract(spark, folder))


def tag_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the usage and style coverage of each tag key in the extract, to guide style changes."""
    return quality.key_coverage(_read_extract(spark, folder))


def approx_tag_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of values and users per tag key."""
    return quality.estimated_tag_counts(_read_extract(spark, folder))


def mapper_edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize node edits by user, to detect where and when bulk imports happened."""
    return quality.edit_sessions(read(spark, folder, NODES))
