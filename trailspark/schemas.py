"""Names and declared schemas of the tables that the jobs read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trailspark.functions.markings import MARKING_COLUMNS, TRACK_DESCRIPTION_TAGS

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LINE = ArrayType(_struct(x=DOUBLE, y=DOUBLE))
IDS = ArrayType(LONG)
MEMBERS = ArrayType(_struct(type=TEXT, ref=LONG, role=TEXT))
TAGS = MapType(TEXT, TEXT)


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing required columns."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name, required schema, and `optional` columns that are read when present."""

    name: str
    schema: StructType
    optional: tuple[StructField, ...] = ()

    def schema_among(self, available_columns: list[str]) -> StructType:
        """Return the read schema: all required columns plus any optional ones in `available_columns`."""
        self.require_columns(available_columns)
        return StructType(
            [
                *self.schema,
                *(field for field in self.optional if field.name in available_columns),
            ]
        )

    def require_columns(self, available_columns: list[str]) -> None:
        """Raise `MissingColumnsError` if a required column is missing; Spark would otherwise read it as null."""
        missing = [name for name in self.schema.names if name not in available_columns]
        if missing:
            raise MissingColumnsError(
                f"Table {self.name} lacks the columns: {', '.join(missing)}"
            )


_ELEMENT_FIELDS = {
    "tags": TAGS,
    "version": INT,
    "edited_at": TIME,
    "changeset": LONG,
    "uid": LONG,
}
_TRAIL_LINE_FIELDS = {
    "osm_id": LONG,
    "way": LINE,
    **dict.fromkeys(TRACK_DESCRIPTION_TAGS + MARKING_COLUMNS, TEXT),
}

XML_FILES = Table("osm_xml_files", _struct(file_id=LONG, file_name=TEXT, xml_text=TEXT))
NODES = Table("osm_nodes", _struct(id=LONG, lon=DOUBLE, lat=DOUBLE, **_ELEMENT_FIELDS))
WAYS = Table("osm_ways", _struct(id=LONG, refs=IDS, **_ELEMENT_FIELDS))
RELATIONS = Table("osm_relations", _struct(id=LONG, members=MEMBERS, **_ELEMENT_FIELDS))
ELEMENT_TABLES = {"node": NODES, "way": WAYS, "relation": RELATIONS}
CHANGES = Table(
    "osm_changes",
    _struct(
        change_id=LONG,
        received_at=TIME,
        change_type=TEXT,
        element_type=TEXT,
        element_id=LONG,
        lon=DOUBLE,
        lat=DOUBLE,
        refs=IDS,
        members=MEMBERS,
        **_ELEMENT_FIELDS,
    ),
)

LINES = Table("planet_osm_line", _struct(**_TRAIL_LINE_FIELDS))
LINES_WITH_SURFACE = Table(
    LINES.name,
    _struct(
        **_TRAIL_LINE_FIELDS,
        highway=TEXT,
        surface=TEXT,
        tracktype=TEXT,
        smoothness=TEXT,
    ),
)
RELS = Table("planet_osm_rels", _struct(id=LONG, parts=IDS))

SAMPLES = Table(
    "elevation_samples", _struct(tile=TEXT, lon=DOUBLE, lat=DOUBLE, elevation=INT)
)
DEM = Table("dem", _struct(grid_col=INT, grid_row=INT, elevation=DOUBLE))
# Long traced lines span multiple rows that share a `line_id`, ordered by `part`. `closed` applies to the whole line.
LINE_PARTS = tuple(_struct(line_id=LONG, part=INT, closed=BooleanType()))
CONTOUR_TEXT = Table(
    "contour_wkt", _struct(fid=LONG, height=DOUBLE, wkt=TEXT), LINE_PARTS
)
CONTOURS = Table("contour", _struct(gid=LONG, height=DOUBLE, the_geom=LINE), LINE_PARTS)
WINDOWS = Table(
    "map_windows",
    _struct(
        window_id=LONG,
        requested_at=TIME,
        map_scale=INT,
        xmin=DOUBLE,
        ymin=DOUBLE,
        xmax=DOUBLE,
        ymax=DOUBLE,
    ),
)
