"""Jobs that export a full map or a single view for rendering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from trailspark.functions.geometry import Box
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import HIKING_STYLE, TagStyle
from trailspark.operators.osm.importing import project_tags
from trailspark.operators.spatial.clipping import (
    clip_lines,
    cut_parts_into_tiles,
    cut_rings_into_tiles,
)
from trailspark.operators.spatial.tiles import TILE_SIZE, cut_into_tiles, tile_of
from trailspark.parallel import run_concurrently
from trailspark.plans.contours import read_features_in_view, publish_features
from trailspark.plans.osm import POINTS, POLYGONS, Importer, read_extract
from trailspark.plans.trails import TRACKS, extract_simple, resolve_lines_srid
from trailspark.schemas import LINES, RELS
from trailspark.sources.exports import export, replacing
from trailspark.sources.folder import TableFolder
from trailspark.sources.layout import LAYOUT_COLUMNS, read_area, replace_tiled
from trailspark.sources.load_files import write_load_files
from trailspark.staging import temporary_staging

BASE_MAP = "base_map_tiles"
LOAD_FILES = "load_files"
TRACK_LAYER = "tracks"
GEOMETRY_TYPES = {POINTS: "Point", LINES.name: "LineString", POLYGONS: "Polygon"}

_POINT_AS_LINE = "if(x IS NULL OR y IS NULL, NULL, array(struct(x, y)))"


@temporary_staging()
def build_base_map(
    source: TableFolder,
    target: TableFolder,
    tile_size: float = TILE_SIZE,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Import an extract and write its points, lines and polygons as tiles that can be rendered independently.

    Each row is a point, a clipped line or a closed ring, with its feature's `kind`, `osm_id` and tags.
    Multipolygon holes are rows of the same feature with `inner` set and a negative `area_m2`.
    """
    extract = read_extract(source)
    importer = Importer(target, style, projection)
    tables, rings = run_concurrently(
        target.spark,
        partial(importer.everything, extract),
        partial(importer.multipolygon_rings, extract),
    )
    rings = project_tags(
        rings,
        style,
        "relation",
        col("id").alias("osm_id"),
        "inner",
        "ring_id",
        "part",
        "way",
        "srid",
    )
    tile = tile_of(col("x"), col("y"), tile_size)
    pieces_by_kind = {
        "point": tables.points.withColumn("way", expr(_POINT_AS_LINE)).select(
            "*", inline(array(tile))
        ),
        "line": cut_into_tiles(tables.lines, "way", tile_size),
        "polygon": cut_rings_into_tiles(tables.polygons, tile_size),
        "multipolygon": cut_parts_into_tiles(
            rings, ["osm_id", "inner", "ring_id"], tile_size
        ),
    }
    piece_dfs = (
        df.withColumn("kind", lit(kind)) for kind, df in pieces_by_kind.items()
    )
    tiled = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), piece_dfs
    ).filter("way IS NOT NULL")
    with_signed_area = tiled.withColumn("area_m2", expr("if(inner, -area_m2, area_m2)"))
    return replace_tiled(target, BASE_MAP, with_signed_area.drop("x", "y", "ring_id"))


def export_load_files(
    source: TableFolder, target: TableFolder, style: TagStyle = HIKING_STYLE
) -> str:
    """Export the imported tables as bulk-load files, overwriting the `load_files` folder, and return its path.

    Tag columns are renamed to their OSM keys, such as `osmc:symbol`, so that SQL for an OSM database runs unchanged.
    """
    path = f"{target.path}/{LOAD_FILES}"
    srid = resolve_lines_srid(source)
    tables = {
        name: source.read(name).drop(*LAYOUT_COLUMNS)
        for name in (*GEOMETRY_TYPES, RELS.name)
    }
    tables[POINTS] = tables[POINTS].withColumn("way", expr(_POINT_AS_LINE))
    with replacing(target.spark, path) as temp_path:
        writes = (
            partial(
                write_load_files,
                df.withColumnsRenamed(style.keys_by_column()),
                temp_path,
                name,
                GEOMETRY_TYPES.get(name),
                srid,
            )
            for name, df in tables.items()
        )
        run_concurrently(target.spark, *writes)
    return path


def publish_for_views(
    source: TableFolder, target: TableFolder, scales: Sequence[int]
) -> None:
    """Write the simple trail table and the styled contours for `scales`, both spatially clustered."""
    run_concurrently(
        target.spark,
        partial(extract_simple, source, target),
        partial(publish_features, source, target, scales),
    )


def export_view(source: TableFolder, path: str, scale: int, frame: Box) -> DataFrame:
    """Export the contours and trails for one map view, clipped to `frame`. Only data near the frame is read."""
    contours = read_features_in_view(source, scale, frame).withColumnsRenamed(
        {"gid": "feature_id", "the_geom": "way"}
    )
    trails = (
        read_area(source, TRACKS, frame)
        .drop(*LAYOUT_COLUMNS, "srid")
        .withColumnRenamed("osm_id", "feature_id")
    )
    trails = trails.distinct().withColumns(
        {"map_scale": lit(scale), "layer": lit(TRACK_LAYER)}
    )
    return export(
        clip_lines(
            contours.unionByName(trails, allowMissingColumns=True), "way", frame
        ),
        path,
    )
