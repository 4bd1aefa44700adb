"""Command-line interface: `python -m trailspark <job> SOURCE TARGET [options]`."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from trailspark.functions.contour_style import (
    HIKING_CONTOURS,
    ContourStyle,
    LabelStyle,
    Layer,
    Rule,
)
from trailspark.functions.geometry import Box
from trailspark.functions.projection import POLAND_1992, TransverseMercator, from_epsg
from trailspark.functions.tags import HIKING_STYLE, TagStyle
from trailspark.operators.contours.shapes import SIMPLIFY_TOLERANCE
from trailspark.operators.contours.tracing import CONTOUR_INTERVAL
from trailspark.operators.spatial.tiles import TILE_SIZE
from trailspark.operators.terrain.grid import SAMPLE_CELL_SIZE, SAMPLE_NO_DATA
from trailspark.operators.trails.drawing import LANE_WIDTH
from trailspark.plans import contours, database, maps, osm, terrain, trails
from trailspark.plans.projections import inherited_srid, srid_of
from trailspark.queries.catalogue import QUERIES, describe_queries, publish_report
from trailspark.schemas import CHANGES, CONTOUR_TEXT, XML_FILES
from trailspark.session import LONG_RUNNING_STREAM_SETTINGS, build_session
from trailspark.sources.database import Database
from trailspark.sources.delimited import read_contour_csv
from trailspark.sources.folder import TableFolder
from trailspark.sources.osm_xml import read_xml_folder
from trailspark.staging import temporary_staging
from trailspark.streaming import edits, mosaic, requests
from trailspark.streaming.sinks import TriggerConfig

Job = Callable[[Any, Any, Namespace], object]

STREAMS = {
    "element-state": edits.follow_element_state,
    "track-candidates": edits.follow_track_candidates,
    "expired-tiles": edits.follow_expired_tiles,
    "route-edits": edits.follow_route_edits,
    "contour-load": requests.follow_contour_load,
    "dem-mosaic": mosaic.follow_mosaic,
}


def projection(text: str) -> TransverseMercator:
    """'2180', a UTM code such as '25834', or 'srid,meridian,scale,false easting,false northing[,origin latitude]'."""
    srid, *parameters = text.split(",")
    return (
        TransverseMercator(int(srid), *map(float, parameters))
        if parameters
        else from_epsg(int(srid))
    )


def tag_style(path: str) -> TagStyle:
    """A JSON file with any of the fields of `TagStyle`."""

    def lists_to_tuples(value: Any) -> Any:
        return tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value

    return TagStyle(
        **{
            name: lists_to_tuples(value)
            for name, value in json.loads(Path(path).read_text()).items()
        }
    )


def contour_style(path: str) -> ContourStyle:
    """A JSON file with the lists `layers` and `rules`, and optionally `label`, as in `ContourStyle`."""
    config = json.loads(Path(path).read_text())
    return ContourStyle(
        tuple(Layer(**layer) for layer in config["layers"]),
        tuple(Rule(**rule) for rule in config["rules"]),
        LabelStyle(**config.get("label", {})),
    )


# Variant of --projection for jobs whose input tables are already projected.
_INHERITED_PROJECTION = "--projection inherited"

_OPTIONS: dict[str, dict[str, Any]] = {
    "--projection": {
        "type": projection,
        "default": POLAND_1992,
        "help": projection.__doc__,
    },
    _INHERITED_PROJECTION: {
        "type": projection,
        "help": f"by default that of the input; otherwise {projection.__doc__}",
    },
    "--style": {"type": tag_style, "default": HIKING_STYLE, "help": tag_style.__doc__},
    "--contour-style": {
        "type": contour_style,
        "default": HIKING_CONTOURS,
        "help": contour_style.__doc__,
    },
    "--xml-table": {
        "action": "store_true",
        "help": f"read the table {XML_FILES.name} instead of XML files",
    },
    "--simple": {"action": "store_true", "help": "use route relations alone"},
    "--user": {"help": "the database login"},
    "--password-file": {
        "type": Path,
        "help": "a file that holds the database password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the most database connections at once",
    },
    "--postgis": {
        "action": "store_true",
        "help": "store indexed PostGIS geometry instead of text",
    },
    "--write": {
        "choices": database.EXPORTABLE_TABLES,
        "nargs": "+",
        "required": True,
        "help": "the tables to replace",
    },
    "--read": {
        "choices": list(database.FETCHABLE_TABLES),
        "nargs": "+",
        "required": True,
        "help": "the tables to copy",
    },
    "--csv": {
        "metavar": "HEIGHT_COLUMN",
        "help": "read .csv files that have the column WKT and this one",
    },
    "--query": {
        "choices": sorted(QUERIES),
        "required": True,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--area": {
        "type": float,
        "nargs": 4,
        "required": True,
        "metavar": ("WEST", "SOUTH", "EAST", "NORTH"),
    },
    "--cell-size": {
        "type": float,
        "default": SAMPLE_CELL_SIZE,
        "help": "metres between posts",
    },
    "--no-data": {
        "type": float,
        "default": SAMPLE_NO_DATA,
        "help": "the height that means no data",
    },
    "--interval": {
        "type": float,
        "default": CONTOUR_INTERVAL,
        "help": "metres between contours",
    },
    "--scales": {
        "type": int,
        "nargs": "+",
        "default": contours.MAP_SCALES,
        "help": "25000 means 1:25,000",
    },
    "--scale": {
        "type": int,
        "required": True,
        "help": "one of the scales that the features were written for",
    },
    "--tolerance": {
        "type": float,
        "default": SIMPLIFY_TOLERANCE,
        "help": "metres that a line may move",
    },
    "--tile-size": {"type": float, "default": TILE_SIZE, "help": "in metres"},
    "--lane-width": {"type": float, "default": LANE_WIDTH, "help": "in metres"},
    "--table": {
        "choices": sorted(STREAMS),
        "required": True,
        "help": "the table to keep current",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
    },
}
_DATABASE_OPTIONS = ("--user", "--password-file", "--connections")

_FOLDER, _DATABASE = "a folder", "a JDBC URL"


class _Command(NamedTuple):
    """A job, its CLI options, and the store types allowed for its source and target."""

    run: Job
    options: Sequence[str]
    places: dict[str, Sequence[str]]


_COMMANDS: dict[str, _Command] = {}


def _register_job(
    name: str,
    *options: str,
    source: Sequence[str] = (_FOLDER,),
    target: Sequence[str] = (_FOLDER,),
) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = _Command(job, options, {"source": source, "target": target})
        return job

    return register


@_register_job("import", "--xml-table", "--style", "--projection")
def _import_extract(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Import a folder of XML extracts as element, point, line, polygon and relation tables."""
    files_df = (
        source.read(XML_FILES)
        if args.xml_table
        else read_xml_folder(source.spark, source.path)
    )
    osm.Importer(target, args.style, args.projection).everything(
        osm.parse_xml(files_df, target)
    )


@_register_job("multipolygons", "--style", "--projection")
def _build_multipolygons(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Build the rings of an extract's multipolygon relations."""
    osm.Importer(target, args.style, args.projection).multipolygon_rings(
        osm.read_extract(source)
    )


@_register_job("route-lines", "--projection")
def _build_route_lines(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Merge the ways of each route in an extract into continuous lines."""
    osm.Importer(target, projection=args.projection).route_geometries(
        osm.read_extract(source)
    )


@_register_job("clip", "--area")
def _clip_extract(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Clip an extract to a bounding box in degrees, keeping complete ways."""
    osm.clip_extract(source, target, Box(*args.area))


@_register_job("apply-changes")
def _apply_changes(source: TableFolder, target: TableFolder, _args: Namespace) -> None:
    """Merge the source's change feed into the target's copy of the extract, creating the copy if needed."""
    osm.store_extract(source, target)
    osm.apply_changes(target, source.read(CHANGES))


@_register_job(
    "tracks",
    "--simple",
    _INHERITED_PROJECTION,
    "--postgis",
    *_DATABASE_OPTIONS,
    source=(_FOLDER, _DATABASE),
    target=(_FOLDER, _DATABASE),
)
def _rebuild_tracks(
    source: trails.Store, target: trails.Store, args: Namespace
) -> None:
    """Rebuild the trail table from imported lines and relations. Source and target may be JDBC URLs."""
    extract_tracks = trails.extract_simple if args.simple else trails.extract_full
    srid = trails.resolve_lines_srid(source, _get_requested_srid(args))
    extract_tracks(source, _with_geometry_conversion(target, srid, args), srid)


@_register_job("trail-map", "--style", "--projection")
def _build_trail_map(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Import an extract's lines and relations and build the full trail table."""
    trails.build_trail_map(source, target, args.style, args.projection)


@_register_job("refresh-tracks", "--style", _INHERITED_PROJECTION)
def _refresh_tracks(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Update the target's trail table from the change feed stored with the source extract."""
    trails.refresh_tracks(
        source, target, source.read(CHANGES), args.style, args.projection
    )
    trails.export_tracks(target, target)


@_register_job("follow-tracks", "--every", "--style", _INHERITED_PROJECTION)
def _stream_tracks(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Build the full trail table if needed, then update it as changes arrive in the source."""
    edits.follow_tracks(
        source, target, TriggerConfig(args.every), args.style, args.projection
    ).awaitTermination()
    trails.export_tracks(target, target)


@_register_job("track-parquet")
def _export_track_parquet(
    source: TableFolder, target: TableFolder, _args: Namespace
) -> None:
    """Export the current trail table as plain Parquet, even while a stream is updating it."""
    trails.export_tracks(source, target)


@_register_job("track-tiles", "--tile-size")
def _build_track_tiles(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Split a published trail table into tiles."""
    trails.publish_tiles(source.read(trails.TRACKS), target, args.tile_size)


@_register_job("track-strokes", "--lane-width")
def _build_track_strokes(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Merge a published trail table into long strokes, with one parallel line per colour."""
    trails.publish_colour_strokes(source.read(trails.TRACKS), target, args.lane_width)


@_register_job("track-geojson", _INHERITED_PROJECTION)
def _export_track_geojson(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Export a published trail table as GeoJSON."""
    trails.export_geojson(source.read(trails.TRACKS), target, args.projection)


@_register_job("import-heights")
def _import_heights(source: TableFolder, target: TableFolder, _args: Namespace) -> None:
    """Import a folder of SRTM .hgt tiles as elevation samples."""
    terrain.import_samples(source.path, target)


@_register_job("import-dem", "--cell-size", "--no-data", "--projection")
def _import_dem(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Import a projected raster from .xyz files as the elevation grid."""
    terrain.import_grid(
        source.path, target, args.cell_size, args.no_data, args.projection.srid
    )


@_register_job("prepare-dem", "--projection", "--cell-size", "--no-data")
def _prepare_dem(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Project elevation samples and average them per grid cell."""
    terrain.prepare_grid(source, target, args.projection, args.cell_size, args.no_data)


@_register_job("resample-dem", "--cell-size", "--projection", "--no-data")
def _resample_dem(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Project elevation samples and interpolate them onto a grid, optionally at a higher resolution."""
    terrain.resample_grid(source, target, args.cell_size, args.projection, args.no_data)


@_register_job("crop-dem", "--area")
def _crop_dem(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Crop an elevation grid to a bounding box in metres."""
    terrain.crop_grid(source, target, Box(*args.area))


@_register_job("fill-dem")
def _fill_dem(source: TableFolder, target: TableFolder, _args: Namespace) -> None:
    """Fill the voids in an elevation grid."""
    terrain.fill_grid(source, target)


@_register_job("dem-overviews")
def _build_dem_overviews(
    source: TableFolder, target: TableFolder, _args: Namespace
) -> None:
    """Build downsampled overviews of an elevation grid."""
    terrain.build_overviews(source, target)


@_register_job("trace-contours", "--interval")
def _trace_contours(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Trace contours from an elevation grid and write them as WKT."""
    contours.generate_contours(source, target, args.interval)


@_register_job("load-contours", "--csv", _INHERITED_PROJECTION)
def _load_contours(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Validate WKT contours and load them into the contour table."""
    raw_contours_df = (
        read_contour_csv(source.spark, source.path, args.csv)
        if args.csv
        else source.read(CONTOUR_TEXT)
    )
    source_srid = None if args.csv else source.properties(CONTOUR_TEXT.name).get("srid")
    contours.load_contours(
        raw_contours_df, target, inherited_srid(source_srid, _get_requested_srid(args))
    )


@_register_job("merge-contours")
def _merge_contours(source: TableFolder, target: TableFolder, _args: Namespace) -> None:
    """Merge contour fragments into continuous lines."""
    contours.publish_merged(source, target)


@_register_job("simplify-contours", "--tolerance")
def _simplify_contours(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Simplify the geometries in the contour table."""
    contours.publish_simplified(source, target, args.tolerance)


@_register_job("style-contours", "--scales", "--contour-style")
def _style_contours(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Write the styled contour features and their label positions for each scale."""
    contours.publish_features(source, target, args.scales, args.contour_style)
    contours.publish_labels(source, target, args.scales, args.contour_style)


@_register_job("contour-tiles", "--tile-size", "--contour-style")
def _build_contour_tiles(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Split the contours that the style renders into tiles."""
    contours.publish_tiles(source, target, args.tile_size, args.contour_style)


@_register_job(
    "contour-map",
    "--scales",
    "--interval",
    "--cell-size",
    "--no-data",
    "--projection",
    "--contour-style",
)
def _build_contour_map(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Build styled contour features from elevation samples, resuming after the last completed stage."""
    contours.build_contour_map(
        source,
        target,
        args.scales,
        args.interval,
        args.cell_size,
        args.no_data,
        args.projection,
        args.contour_style,
    )


@_register_job("base-map", "--tile-size", "--style", "--projection")
def _build_base_map(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Import an extract and split its points, lines and polygons into tiles."""
    maps.build_base_map(source, target, args.tile_size, args.style, args.projection)


@_register_job("map-view", "--scale", "--area")
def _export_map_view(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Export the styled contours and simple trails for a bounding box in metres as map_view.parquet."""
    maps.export_view(
        source, f"{target.path}/map_view.parquet", args.scale, Box(*args.area)
    )


@_register_job("load-files", "--style")
def _export_bulk_load_files(
    source: TableFolder, target: TableFolder, args: Namespace
) -> None:
    """Export the imported tables as bulk-load files for PostGIS, with their DDL."""
    maps.export_load_files(source, target, args.style)


@_register_job(
    "to-database",
    "--write",
    "--style",
    _INHERITED_PROJECTION,
    "--postgis",
    *_DATABASE_OPTIONS,
    target=(_DATABASE,),
)
def _export_to_database(source: TableFolder, target: Database, args: Namespace) -> None:
    """Replace map tables in the rendering database."""
    for table_name in args.write:
        srid = inherited_srid(
            srid_of(source.read(table_name)), _get_requested_srid(args)
        )
        database.export_tables(
            source,
            _with_geometry_conversion(target, srid, args),
            [table_name],
            args.style,
        )


@_register_job("from-database", "--read", *_DATABASE_OPTIONS, source=(_DATABASE,))
def _import_from_database(
    source: Database, target: TableFolder, args: Namespace
) -> None:
    """Copy lines, relations or contours from a database for use by downstream jobs."""
    database.fetch_tables(source, target, args.read)


@_register_job("follow", "--table", "--every")
def _run_stream(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the source."""
    STREAMS[args.table](source, target, TriggerConfig(args.every)).awaitTermination()


@_register_job("report", "--query", "--format")
def _run_report(source: TableFolder, target: TableFolder, args: Namespace) -> None:
    """Run a predefined query and write the results under reports/ in the target."""
    publish_report(args.query, source, target, args.format)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="trailspark", description="Prepare trail and terrain data for hiking maps."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options, store_types_by_arg) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for arg_name, store_types in store_types_by_arg.items():
            subparser.add_argument(arg_name, help=" or ".join(store_types))
        for option in options:
            subparser.add_argument(option.split()[0], **_OPTIONS[option])
    subparsers.add_parser(
        "queries", help="List the ready-made queries and what each is for."
    )
    return parser


def _get_store_type(location: str) -> str:
    return _DATABASE if location.startswith("jdbc:") else _FOLDER


def _open_store(spark: SparkSession, location: str, args: Namespace) -> trails.Store:
    if _get_store_type(location) == _FOLDER:
        return TableFolder(spark, location)
    password = (
        args.password_file.read_text().rstrip("\r\n") if args.password_file else None
    )
    return Database(spark, location, args.user, password, args.connections)


def _get_requested_srid(args: Namespace) -> int | None:
    return args.projection and args.projection.srid


def _with_geometry_conversion(
    target: trails.Store, srid: int, args: Namespace
) -> trails.Store:
    """If --postgis is set, configure a database target to convert loaded tables to PostGIS geometry in `srid`."""
    if args.postgis and isinstance(target, Database):
        target.after_load = database.build_postgis_statements(srid)
    return target


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "queries":
        print(describe_queries())
        return
    command = _COMMANDS[args.job]
    for arg_name, store_types in command.places.items():
        if _get_store_type(getattr(args, arg_name)) not in store_types:
            parser.error(
                f"the {arg_name} of {args.job} must be {' or '.join(store_types)}"
            )
    spark = SparkSession.getActiveSession() or build_session(
        f"trailspark {args.job}", LONG_RUNNING_STREAM_SETTINGS
    )
    with temporary_staging():
        command.run(
            _open_store(spark, args.source, args),
            _open_store(spark, args.target, args),
            args,
        )
