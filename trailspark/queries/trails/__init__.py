"""Queries on trails and routes: tag validation, network analysis, surroundings and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from trailspark.functions.geometry import BOX_COLUMNS, line_length, measures
from trailspark.functions.markings import KCT_COLUMNS
from trailspark.functions.tags import tag
from trailspark.functions.wkt import line_to_wkt
from trailspark.operators.osm.extract import referenced_nodes
from trailspark.operators.osm.importing import build_polygon_table
from trailspark.operators.spatial import boxes, tiles
from trailspark.operators.trails import (
    drawing,
    network,
    reports,
    routes,
    similarity,
    surroundings,
)
from trailspark.operators.trails.extraction import tracks_full, tracks_simple
from trailspark.plans import trails as jobs
from trailspark.queries import get_output_folder, read, read_grid
from trailspark.schemas import (
    CONTOURS,
    LINES,
    LINES_WITH_SURFACE,
    NODES,
    RELS,
    WAYS,
    WINDOWS,
)
from trailspark.sources.folder import TableFolder
from trailspark.sources.geojson import from_features


def _read_lines_and_rels(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, folder, LINES), read(spark, folder, RELS)


def _get_full_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return tracks_full(*_read_lines_and_rels(spark, folder))


def marking_convention_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count ways and routes by tagging convention, colour and kind."""
    return reports.count_convention_usage(read(spark, folder, LINES))


def lost_trail_markings(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines with a marking tag that do not qualify as trails, with the likely cause, for mappers to fix."""
    return reports.find_unrecognized_markings(read(spark, folder, LINES))


def track_variant_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the way colours that differ between the full and simple trail extractions."""
    lines, rels = _read_lines_and_rels(spark, folder)
    return reports.compare_track_variants(
        tracks_full(lines, rels), tracks_simple(lines, rels)
    )


def trail_length_by_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Sum marked trail length in kilometres by colour, kind and condition."""
    return reports.sum_length_by_colour(_get_full_tracks(spark, folder))


def route_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trail route's member ways with their position and import status."""
    return routes.get_route_members(*_read_lines_and_rels(spark, folder))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each trail route's length, extent and missing members for the map index."""
    return routes.summarize_routes(*_read_lines_and_rels(spark, folder))


def route_surface_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each route's length by surface type."""
    return routes.compute_route_surface_mix(
        read(spark, folder, LINES_WITH_SURFACE), read(spark, folder, RELS)
    )


def route_override_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ways whose inherited name or colour depends on which route is applied last."""
    return routes.find_override_conflicts(*_read_lines_and_rels(spark, folder))


def route_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each route is continuous and, if not, how it is fragmented."""
    return routes.compute_route_continuity(*_read_lines_and_rels(spark, folder))


def route_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of overlapping trail routes and their shared length."""
    return similarity.find_overlapping_routes(*_read_lines_and_rels(spark, folder))


def near_duplicate_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate routes: relations that share at least 80% of their members."""
    return similarity.find_near_duplicates(read(spark, folder, RELS))


def trail_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """Find trail junctions, which need a guidepost symbol."""
    return network.find_junctions(_get_full_tracks(spark, folder))


def trail_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trail way's connected component, to find isolated fragments and measure hiking areas."""
    return network.find_connected_components(_get_full_tracks(spark, folder))


def path_near_miss_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Find paths that end within 5 m of another path without connecting to it."""
    return network.find_near_miss_ends(read(spark, folder, LINES_WITH_SURFACE))


def distance_to_shelter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the walking distance from each node of the path network to the nearest shelter or hut."""
    return network.compute_shelter_distances(
        read(spark, folder, NODES), read(spark, folder, WAYS)
    )


def track_climb(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trail way's ascent, descent and elevation range."""
    return surroundings.compute_climbs(
        _get_full_tracks(spark, folder), *read_grid(spark, folder)
    )


def track_walking_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate walking time in minutes per trail way and direction, for guideposts and route planning."""
    return surroundings.compute_walking_times(
        _get_full_tracks(spark, folder), *read_grid(spark, folder)
    )


def signpost_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance, climb and walking time between adjacent trail junctions, for signposts."""
    return surroundings.compute_signpost_times(
        _get_full_tracks(spark, folder), *read_grid(spark, folder)
    )


def track_contour_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the contour lines each trail way crosses, as a measure of its apparent steepness on the map."""
    return surroundings.count_contour_crossings(
        _get_full_tracks(spark, folder), read(spark, folder, CONTOURS)
    )


def pois_near_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find points of interest within 100 m of a trail and match each to its nearest trail."""
    return surroundings.find_points_of_interest(
        _get_full_tracks(spark, folder), read(spark, folder, NODES)
    )


def trail_length_in_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trail length within each nature reserve."""
    ways = read(spark, folder, WAYS).filter(tag("leisure") == "nature_reserve")
    polygons = build_polygon_table(
        ways, referenced_nodes(ways, read(spark, folder, NODES))
    )
    return surroundings.compute_length_in_reserves(
        _get_full_tracks(spark, folder), polygons
    )


def tracks_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ways from the simple trail table to render in each requested viewport."""
    return drawing.find_ways_in_windows(
        tracks_simple(*_read_lines_and_rels(spark, folder)),
        read(spark, folder, WINDOWS),
    )


def features_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return line and point counts for the features of the full line table that overlap each requested viewport."""
    lines = read(spark, folder, LINES).select("way", size("way").alias("n_points"))
    return (
        boxes.features_in_windows(
            lines,
            "way",
            read(spark, folder, WINDOWS).select("window_id", *BOX_COLUMNS).distinct(),
        )
        .groupBy("window_id")
        .agg(count("*").alias("n_lines"), F.sum("n_points").alias("n_points"))
    )


def trail_colour_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a lane to each colour of each trail way, so overlapping trails render side by side."""
    return drawing.assign_colour_lanes(_get_full_tracks(spark, folder))


def cut_tracks_into_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the trails clipped to 1 km tiles and return each way's length per tile."""
    return tiles.length_per_tile(
        jobs.publish_tiles(
            _get_full_tracks(spark, folder), get_output_folder(spark, output)
        ),
        "osm_id",
    )


def merge_track_chains(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge consecutive trail segments with identical markings into strokes, then publish and summarize them."""
    return (
        jobs.publish_strokes(
            _get_full_tracks(spark, folder), get_output_folder(spark, output)
        )
        .groupBy("line_id", *KCT_COLUMNS, "closed")
        .agg(
            F.min("min_osm_id").alias("min_osm_id"),
            F.sum("n_pieces").alias("n_pieces"),
            F.sum(line_length("way")).alias("length_m"),
        )
        .select("min_osm_id", *KCT_COLUMNS, "n_pieces", "length_m", "closed")
    )


def offset_trail_strokes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a parallel line for each colour of each stroke, for renderers that cannot offset lines."""
    return jobs.publish_colour_strokes(
        _get_full_tracks(spark, folder), get_output_folder(spark, output)
    ).select(
        "min_osm_id",
        "colour",
        "kind",
        "lane",
        "n_lanes",
        "offset_m",
        *measures("way"),
        line_to_wkt("way").alias("wkt"),
    )


def export_tracks_geojson(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the full trail table as GeoJSON in lon/lat, and summarize the features read back from the export."""
    tracks = _get_full_tracks(spark, folder)
    geojson_df = jobs.export_geojson(tracks, get_output_folder(spark, output))
    return from_features(
        geojson_df, tracks.select("osm_id", "name", *KCT_COLUMNS).schema
    ).selectExpr(
        "osm_id",
        "name",
        *KCT_COLUMNS,
        "size(coordinates) AS n_points",
        "coordinates[0][0] AS lon0",
        "coordinates[0][1] AS lat0",
        "element_at(coordinates, -1)[0] AS lon1",
        "element_at(coordinates, -1)[1] AS lat1",
    )


def predict_way_surface(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a surface classifier, and return each way's probability of being paved."""
    return jobs.predict_surfaces(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )


def cluster_routes_by_difficulty(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster trail routes into four difficulty classes by length and steepness, and save the classes."""
    return jobs.classify_routes(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )
