"""Queries for the final map's tiles, views, name labels and exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trailspark.functions.geometry import Box, measures
from trailspark.functions.projection import POLAND_1992, TransverseMercator, utm_zone
from trailspark.functions.tags import HIKING_STYLE
from trailspark.operators.osm.names import NAME_SCALES, select_names
from trailspark.operators.spatial.tiles import TILE_SIZE
from trailspark.parallel import run_concurrently
from trailspark.plans import maps as jobs
from trailspark.plans import trails as trail_jobs
from trailspark.plans.osm import Importer, read_extract
from trailspark.queries import get_output_folder, read
from trailspark.queries.contours import STANDARD_SCALES
from trailspark.schemas import NODES
from trailspark.sources.folder import TableFolder
from trailspark.sources.geojson import from_features
from trailspark.sources.load_files import read_load_files

# Bounding boxes of the default map views in metres, keyed by scale.
DEFAULT_VIEWS = {
    10_000: Box(250_400, 200_400, 251_200, 201_200),
    25_000: Box(251_000, 201_000, 258_000, 206_000),
    100_000: Box(254_000, 204_000, 310_000, 260_000),
}


def build_base_map(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tile_size: float = TILE_SIZE,
) -> DataFrame:
    """Import an extract, write tiled points, lines and polygons, and return each feature's length and area per tile."""
    return (
        jobs.build_base_map(
            TableFolder(spark, folder), get_output_folder(spark, output), tile_size
        )
        .groupBy("tile_x", "tile_y", "kind", col("osm_id").alias("id"))
        .agg(F.sum("length_m").alias("length_m"), F.sum("area_m2").alias("area_m2"))
        .filter("kind = 'point' OR length_m > 0.001 OR area_m2 > 0.01")
    )


def read_map_view(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    views: Mapping[int, Box] = DEFAULT_VIEWS,
) -> DataFrame:
    """Publish trails and contours for spatial queries, export each view, and return each feature's length per view."""
    target = get_output_folder(spark, output)
    jobs.publish_for_views(
        TableFolder(spark, folder), target, [*STANDARD_SCALES, *views]
    )
    export_tasks = (
        partial(
            jobs.export_view,
            target,
            f"{target.path}/map_view_{scale}.parquet",
            scale,
            bbox,
        )
        for scale, bbox in views.items()
    )
    return (
        reduce(DataFrame.unionByName, run_concurrently(spark, *export_tasks))
        .groupBy("map_scale", "layer", "feature_id", "height", "name")
        .agg(F.sum("length_m").alias("length_m"))
        .filter("length_m > 0.001")
    )


def select_name_labels(
    spark: SparkSession,
    folder: str,
    scales: Sequence[int] = NAME_SCALES,
    clearance_mm: float = 10.0,
) -> DataFrame:
    """Report whether each place, peak or other point label is visible at each scale, or which label suppresses it."""
    return select_names(read(spark, folder, NODES), scales, clearance_mm)


def inherit_track_srid(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import an extract in two projections to show that the trail table and GeoJSON export infer the source SRID."""
    extract = read_extract(TableFolder(spark, folder))
    output_root = get_output_folder(spark, output).path

    def run_pipeline(projection: TransverseMercator) -> DataFrame:
        target = TableFolder(spark, f"{output_root}/epsg_{projection.srid}")
        importer = Importer(target, projection=projection)
        run_concurrently(
            spark,
            partial(importer.lines, extract),
            partial(importer.relation_parts, extract.relations),
        )
        tracks = trail_jobs.extract_full(target, target)
        features = from_features(
            trail_jobs.export_geojson(tracks, target), tracks.select("osm_id").schema
        )
        start_points = features.selectExpr(
            "osm_id", "coordinates[0][0] AS lon0", "coordinates[0][1] AS lat0"
        )
        track_metrics = tracks.select(
            "srid",
            "osm_id",
            expr("way[0].x AS x0"),
            expr("way[0].y AS y0"),
            *measures("way"),
        )
        return track_metrics.join(start_points, "osm_id").select(
            "srid", "osm_id", "n_points", "x0", "y0", "length_m", "lon0", "lat0"
        )

    reports = run_concurrently(
        spark,
        *(
            partial(run_pipeline, projection)
            for projection in (POLAND_1992, utm_zone(34))
        ),
    )
    return reduce(DataFrame.unionByName, reports)
