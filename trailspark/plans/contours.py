"""Jobs that trace, load and style contour lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trailspark.functions.contour_style import HIKING_CONTOURS, ContourStyle
from trailspark.functions.geometry import Box
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.wkt import line_to_wkt
from trailspark.operators.contours import labelling, loading, shapes, styling
from trailspark.operators.contours.tracing import CONTOUR_INTERVAL, trace_contours
from trailspark.operators.graph.chains import SEGMENTS_PER_PART
from trailspark.operators.spatial.tiles import TILE_SIZE, cut_into_tiles
from trailspark.operators.terrain.grid import SAMPLE_CELL_SIZE, SAMPLE_NO_DATA
from trailspark.parallel import run_concurrently
from trailspark.plans.stages import resume_or_build
from trailspark.plans.terrain import read_grid_layout, prepare_grid
from trailspark.schemas import CONTOUR_TEXT, CONTOURS, DEM, SAMPLES
from trailspark.sources.folder import TableFolder
from trailspark.sources.layout import (
    LAYOUT_COLUMNS,
    read_area,
    replace_clustered,
    replace_tiled,
)
from trailspark.staging import stage_table, temporary_staging

QUARANTINE = "contour_quarantine"
FEATURES = "contour_features"
TILES = "contour_tiles"
MERGED = "contour_merged"
SIMPLIFIED = "contour_simplified"
LABELS = "contour_label_positions"

MAP_SCALES = (10_000, 25_000, 50_000)


class LoadedContours(NamedTuple):
    contours: DataFrame
    quarantine: DataFrame


@temporary_staging()
def generate_contours(
    source: TableFolder,
    target: TableFolder,
    interval: float = CONTOUR_INTERVAL,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Trace contours from the source DEM and write them as WKT rows for `load_contours`.

    Very long lines are split into rows that share a `line_id`, which all downstream tables preserve.
    """
    wkt_contours = trace_contours(
        source.read(DEM), interval, read_grid_layout(source), segments_per_part
    ).select(
        col("gid").alias("fid"),
        "height",
        line_to_wkt("the_geom").alias("wkt"),
        "line_id",
        "part",
        "closed",
    )
    return target.replace(
        CONTOUR_TEXT.name,
        wkt_contours,
        properties={"srid": source.properties(DEM.name).get("srid")},
    )


def publish_contours(
    lines: DataFrame,
    target: TableFolder,
    srid: int,
    properties: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite the contour table with `lines`, spatially clustered for bounding-box reads."""
    contours = lines.withColumn("srid", lit(srid))
    return replace_clustered(
        target, CONTOURS.name, contours, "the_geom", properties=properties
    )


@temporary_staging()
def load_contours(
    delivery: DataFrame, target: TableFolder, srid: int = POLAND_1992.srid
) -> LoadedContours:
    """Load rows of `fid`, `height` and `wkt` into the contour table, and quarantine invalid rows."""
    parsed = stage_table(loading.parse_delivery(delivery), "contour_delivery")
    return LoadedContours(
        *run_concurrently(
            target.spark,
            partial(publish_contours, loading.loadable_lines(parsed), target, srid),
            partial(target.replace, QUARANTINE, loading.rejected_rows(parsed)),
        )
    )


def publish_features(
    source: TableFolder,
    target: TableFolder,
    scales: Sequence[int] = MAP_SCALES,
    style: ContourStyle = HIKING_CONTOURS,
    properties: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write the styled contours with their geometry, partitioned by map scale and spatially clustered."""
    features = styling.contour_map(source.read(CONTOURS), scales, style)
    return replace_clustered(
        target,
        FEATURES,
        features,
        "the_geom",
        split_by=["map_scale"],
        properties=properties,
    )


def read_features_in_view(folder: TableFolder, scale: int, area: Box) -> DataFrame:
    """Read the published features for one map view, pruning other scales and distant map sheets."""
    return (
        read_area(folder, FEATURES, area)
        .filter(col("map_scale") == scale)
        .drop(*LAYOUT_COLUMNS)
    )


@temporary_staging()
def build_contour_map(
    source: TableFolder,
    target: TableFolder,
    scales: Sequence[int] = MAP_SCALES,
    interval: float = CONTOUR_INTERVAL,
    cell_size: float = SAMPLE_CELL_SIZE,
    no_data: float = SAMPLE_NO_DATA,
    projection: TransverseMercator = POLAND_1992,
    style: ContourStyle = HIKING_CONTOURS,
) -> DataFrame:
    """Build the DEM, contour table and styled features from elevation samples, and return the features.

    A completed stage is skipped if its input and parameters are unchanged.
    """

    def build_contours(properties: dict) -> DataFrame:
        lines = trace_contours(target.read(DEM), interval, read_grid_layout(target))
        return publish_contours(lines, target, projection.srid, properties)

    samples_fingerprint = source.fingerprint([SAMPLES], projection, cell_size, no_data)
    resume_or_build(
        target,
        DEM.name,
        samples_fingerprint,
        partial(prepare_grid, source, target, projection, cell_size, no_data),
    )
    resume_or_build(
        target, CONTOURS.name, target.fingerprint([DEM], interval), build_contours
    )
    contours_fingerprint = target.fingerprint([CONTOURS], sorted(scales), style)
    return resume_or_build(
        target,
        FEATURES,
        contours_fingerprint,
        partial(publish_features, target, target, scales, style),
    )


def publish_tiles(
    source: TableFolder,
    target: TableFolder,
    tile_size: float = TILE_SIZE,
    style: ContourStyle = HIKING_CONTOURS,
) -> DataFrame:
    """Write the visible contours clipped to tiles, so that each tile can be read and styled independently."""
    visible_contours = styling.drawn_contours(source.read(CONTOURS), style)
    return replace_tiled(
        target, TILES, cut_into_tiles(visible_contours, "the_geom", tile_size)
    )


@temporary_staging()
def publish_merged(source: TableFolder, target: TableFolder) -> DataFrame:
    """Merge contour pieces into complete lines and write the result."""
    return target.replace(MERGED, shapes.merge_pieces(source.read(CONTOURS)))


def publish_simplified(
    source: TableFolder,
    target: TableFolder,
    tolerance: float = shapes.SIMPLIFY_TOLERANCE,
) -> DataFrame:
    """Simplify the contour geometries and write the result."""
    return target.replace(SIMPLIFIED, shapes.simplify(source.read(CONTOURS), tolerance))


@temporary_staging()
def publish_labels(
    source: TableFolder,
    target: TableFolder,
    scales: Sequence[int] = MAP_SCALES,
    style: ContourStyle = HIKING_CONTOURS,
) -> DataFrame:
    """Write the positions of elevation labels, partitioned by map scale."""
    labels = labelling.place_labels(source.read(CONTOURS), scales, style=style)
    return target.replace(LABELS, labels, partition_by=["map_scale"])
