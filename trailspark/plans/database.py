"""Jobs that copy map tables between a table folder and the rendering database."""

from __future__ import annotations

from collections.abc import Iterable

from trailspark.functions.tags import HIKING_STYLE, TagStyle
from trailspark.plans.osm import POINTS, POLYGONS
from trailspark.plans.trails import TRACKS
from trailspark.schemas import CONTOURS, LINES, RELS
from trailspark.sources import postgis
from trailspark.sources.database import Database
from trailspark.sources.folder import TableFolder
from trailspark.sources.layout import LAYOUT_COLUMNS

EXPORTABLE_TABLES = (POINTS, LINES.name, POLYGONS, RELS.name, TRACKS, CONTOURS.name)
FETCHABLE_TABLES = {table.name: table for table in (LINES, RELS, CONTOURS)}


def build_postgis_statements(srid: int) -> dict[str, list[str]]:
    """Build the `Database.after_load` statements that give the map tables indexed PostGIS geometry."""
    return {
        POINTS: postgis.as_points(srid),
        LINES.name: postgis.as_lines(srid),
        POLYGONS: postgis.as_polygons(srid),
        TRACKS: postgis.as_lines(srid),
        CONTOURS.name: postgis.as_lines(srid, "the_geom"),
    }


def export_tables(
    source: TableFolder,
    target: Database,
    table_names: Iterable[str],
    style: TagStyle = HIKING_STYLE,
) -> None:
    """Overwrite the given `EXPORTABLE_TABLES` in the database, sequentially to respect its connection limit.

    Tag columns are renamed to their OSM keys, such as `osmc:symbol`, which map styles expect.
    """
    for name in table_names:
        target.write(
            name,
            source.read(name)
            .drop(*LAYOUT_COLUMNS)
            .withColumnsRenamed(style.keys_by_column()),
        )


def fetch_tables(
    source: Database, target: TableFolder, table_names: Iterable[str]
) -> None:
    """Copy the given `FETCHABLE_TABLES` to a folder, so that downstream jobs put no load on the database."""
    for name in table_names:
        target.replace(name, source.read(FETCHABLE_TABLES[name]))
