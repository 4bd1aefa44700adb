"""Jobs that parse, clip, import and update raw OpenStreetMap extracts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from trailspark.functions.geometry import Box
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import HIKING_STYLE, TagStyle
from trailspark.operators.osm import importing
from trailspark.operators.osm.areas import multipolygon_rings
from trailspark.operators.osm.changes import as_elements, effective_changes
from trailspark.operators.osm.extract import (
    ELEMENT_TYPES,
    Extract,
    clip_to_area,
    deduplicate_elements,
)
from trailspark.operators.osm.relations import route_geometries
from trailspark.parallel import run_concurrently
from trailspark.schemas import ELEMENT_TABLES, LINES, RELS
from trailspark.sources.folder import DELETED, TableFolder
from trailspark.sources.osm_xml import (
    get_latest_elements,
    read_osm,
    get_rejected_records,
)
from trailspark.staging import stage_table, temporary_staging

POINTS = "planet_osm_point"
POLYGONS = "planet_osm_polygon"
MULTIPOLYGON_RINGS = "planet_osm_ring"
ROUTE_LINES = "planet_osm_route"
QUARANTINE = "osm_quarantine"


class MapTables(NamedTuple):
    points: DataFrame
    lines: DataFrame
    polygons: DataFrame
    rels: DataFrame


def read_extract(source: TableFolder) -> Extract:
    return Extract(*(source.read(table) for table in ELEMENT_TABLES.values()))


def write_extract(extract: Extract, target: TableFolder) -> Extract:
    writes = (
        partial(target.replace, ELEMENT_TABLES[element_type].name, df)
        for element_type, df in extract.by_type().items()
    )
    return Extract(*run_concurrently(target.spark, *writes))


@temporary_staging()
def parse_xml(files: DataFrame, target: TableFolder) -> Extract:
    """Parse overlapping XML files into deduplicated node, way and relation tables, and quarantine invalid records."""
    parsed = stage_table(read_osm(files), "xml_elements")
    latest_elements = Extract(
        *(get_latest_elements(parsed, element_type) for element_type in ELEMENT_TYPES)
    )
    published_extract, _ = run_concurrently(
        target.spark,
        partial(write_extract, latest_elements, target),
        partial(target.replace, QUARANTINE, get_rejected_records(parsed)),
    )
    return published_extract


@temporary_staging()
def clip_extract(source: TableFolder, target: TableFolder, area: Box) -> Extract:
    """Write an extract clipped to the bounding box `area` (in degrees), keeping ways complete."""
    return write_extract(clip_to_area(read_extract(source), area), target)


@dataclass(frozen=True)
class Importer:
    """Publishes the map rendering tables for a given tag style and projection."""

    target: TableFolder
    style: TagStyle = HIKING_STYLE
    projection: TransverseMercator = POLAND_1992

    @temporary_staging()
    def everything(self, extract: Extract) -> MapTables:
        """Publish all four map tables. Ways are assembled once and reused for lines and polygons."""
        spark = self.target.spark

        def publish_way_tables() -> list[DataFrame]:
            lines, polygons = self._lines_and_polygons(extract)
            return run_concurrently(
                spark,
                partial(self._publish, LINES.name, lines),
                partial(self._publish, POLYGONS, polygons),
            )

        points, (lines, polygons), rels = run_concurrently(
            spark,
            partial(self.points, extract.nodes),
            publish_way_tables,
            partial(self.relation_parts, extract.relations),
        )
        return MapTables(points, lines, polygons, rels)

    def points(self, nodes: DataFrame) -> DataFrame:
        return self._publish(
            POINTS, importing.point_table(nodes, self.style, self.projection)
        )

    @temporary_staging()
    def lines(
        self, extract: Extract, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        lines, _ = self._lines_and_polygons(extract, with_polygons=False)
        return self._publish(LINES.name, lines, properties)

    def polygons(self, ways: DataFrame, nodes: DataFrame) -> DataFrame:
        return self._publish(
            POLYGONS,
            importing.build_polygon_table(ways, nodes, self.style, self.projection),
        )

    @temporary_staging()
    def multipolygon_rings(self, extract: Extract) -> DataFrame:
        return self._publish(
            MULTIPOLYGON_RINGS, multipolygon_rings(extract, self.style, self.projection)
        )

    @temporary_staging()
    def route_geometries(self, extract: Extract) -> DataFrame:
        return self._publish(ROUTE_LINES, route_geometries(extract, self.projection))

    def relation_parts(
        self, relations: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        return self.target.replace(
            RELS.name, importing.relation_parts(relations), properties=properties
        )

    def _lines_and_polygons(
        self, extract: Extract, with_polygons: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        ways = importing.styled_or_route_ways(extract, self.style)
        features = importing.classify_features(
            ways, extract.nodes, self.style, self.projection
        )
        # Null out the geometry and tags of ways that are not written, since routes need only their ids.
        is_written = isnotnull("is_polygon") if with_polygons else ~col("is_polygon")
        masked_columns = {name: when(is_written, col(name)) for name in ("way", "tags")}
        features = stage_table(features.withColumns(masked_columns), "features")
        routes = importing.relation_lines(extract.relations, features, self.style)
        return importing.line_table(
            features, routes, self.style
        ), importing.polygon_table(features, self.style)

    def _publish(
        self, name: str, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        return self.target.replace(
            name,
            df.withColumn("srid", lit(self.projection.srid)),
            properties=properties,
        )


def store_extract(source: TableFolder, store: TableFolder) -> None:
    """Initialize any extract tables missing from `store`, so that changes can be merged into them."""

    def copy_if_missing(element_type: str) -> None:
        table = ELEMENT_TABLES[element_type]
        if not store.is_published(table.name):
            store.replace(table.name, deduplicate_elements(source.read(table)))

    run_concurrently(
        store.spark,
        *(partial(copy_if_missing, element_type) for element_type in ELEMENT_TYPES),
    )


def apply_changes(store: TableFolder, changes: DataFrame) -> DataFrame:
    """Merge a change feed into the stored extract and return the applied changes.

    Only changes newer than the stored element are applied, so the merge is idempotent: a rerun completes
    an interrupted run and is otherwise a no-op.
    """
    changes_to_apply = stage_table(
        effective_changes(read_extract(store), changes), "effective_changes"
    )

    def merge_changes(element_type: str) -> None:
        element_changes = as_elements(changes_to_apply, element_type).withColumnRenamed(
            "deleted", DELETED
        )
        store.merge(ELEMENT_TABLES[element_type].name, element_changes, ["id"])

    run_concurrently(
        store.spark,
        *(partial(merge_changes, element_type) for element_type in ELEMENT_TYPES),
    )
    return changes_to_apply
