"""Jobs that build, refresh and export the trail table."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import HIKING_STYLE, TagStyle
from trailspark.operators.osm.changes import (
    ELEMENT_KEY,
    affected_ways,
    as_elements,
    effective_changes,
    track_edits,
    apply_changes,
)
from trailspark.operators.osm.extract import Extract, filter_by_ids
from trailspark.operators.profile import table_stats
from trailspark.operators.spatial.tiles import TILE_SIZE
from trailspark.operators.trails import difficulty, drawing, surface_model
from trailspark.operators.trails.extraction import (
    TRACK_COLUMNS,
    select_track_candidates,
    tracks_full,
    tracks_simple,
)
from trailspark.parallel import run_concurrently
from trailspark.plans.extract_index import ExtractIndex
from trailspark.plans.osm import Importer, read_extract
from trailspark.plans.projections import inherited_projection, inherited_srid, srid_of
from trailspark.plans.stages import resume_or_build
from trailspark.plans.terrain import read_grid_layout
from trailspark.schemas import DEM, ELEMENT_TABLES, LINES, LINES_WITH_SURFACE, RELS
from trailspark.sources.database import Database
from trailspark.sources.exports import export
from trailspark.sources.folder import DELETED, TableFolder
from trailspark.sources.geojson import to_features
from trailspark.sources.layout import replace_clustered, replace_tiled
from trailspark.staging import stage_table, temporary_staging

TRACKS = "planet_osm_track"
TRACK_STATS = "planet_osm_track_stats"
CANDIDATES = "track_candidates"
APPLIED_CHANGES = "applied_changes"
TRACK_TILES = "track_tiles"
TRACK_STROKES = "track_strokes"
COLOUR_STROKES = "colour_strokes"
TRACK_FEATURES = "track_geojson"
WAY_SURFACES = "way_surface"
SURFACE_ERROR = "way_surface_error"
ROUTE_CLASSES = "route_difficulty"
CLASS_CENTRES = "route_difficulty_classes"

Store = TableFolder | Database


def stage_candidates(source: TableFolder, target: TableFolder) -> DataFrame:
    """Materialise the trail candidates. Both extraction jobs reuse them until the line table changes."""

    def build(properties: dict) -> DataFrame:
        return target.replace(
            CANDIDATES,
            select_track_candidates(source.read(LINES)),
            properties=properties,
        )

    return resume_or_build(target, CANDIDATES, source.fingerprint([LINES]), build)


def _read_stored_candidates(source: Store, target: Store) -> DataFrame | None:
    if (
        isinstance(source, TableFolder)
        and isinstance(target, TableFolder)
        and target.is_published(CANDIDATES)
    ):
        return stage_candidates(source, target)
    return None


def publish_tracks(
    tracks: DataFrame, target: Store, srid: int = POLAND_1992.srid
) -> DataFrame:
    """Overwrite the trail table and read it back."""
    return target.replace(TRACKS, tracks.withColumn("srid", lit(srid)))


def resolve_lines_srid(source: Store, requested_srid: int | None = None) -> int:
    """Return the line table's SRID, falling back to `requested_srid`. If both are set, they must match."""
    lines = (
        source.as_stored(LINES.name)
        if isinstance(source, Database)
        else source.read(LINES.name)
    )
    return inherited_srid(srid_of(lines), requested_srid)


def _read_lines(source: Store) -> DataFrame:
    """Read the line table. Extraction scans it several times, so database reads are staged to query only once."""
    return (
        stage_table(source.read(LINES), "lines")
        if isinstance(source, Database)
        else source.read(LINES)
    )


@temporary_staging()
def extract_full(source: Store, target: Store, srid: int | None = None) -> DataFrame:
    """Rebuild the trail table from marked ways and route members, in the line table's projection."""
    srid = resolve_lines_srid(source, srid)
    tracks = tracks_full(
        _read_lines(source), source.read(RELS), _read_stored_candidates(source, target)
    )
    return publish_tracks(tracks, target, srid)


@temporary_staging()
def extract_simple(source: Store, target: Store, srid: int | None = None) -> DataFrame:
    """Rebuild the trail table from routes only. For folder targets, cluster it spatially and write table statistics."""
    srid = resolve_lines_srid(source, srid)
    tracks = tracks_simple(
        _read_lines(source), source.read(RELS), _read_stored_candidates(source, target)
    )
    if isinstance(target, Database):
        return publish_tracks(tracks, target, srid)
    tracks_with_srid = tracks.withColumn("srid", lit(srid))
    published_tracks = replace_clustered(target, TRACKS, tracks_with_srid, "way")
    target.replace(
        TRACK_STATS, table_stats(published_tracks.select(*tracks_with_srid.columns))
    )
    return published_tracks


def build_trail_map(
    source: TableFolder,
    target: TableFolder,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Import a raw extract's lines and relations unless they are up to date, then build the full trail table."""
    extract = read_extract(source)
    importer = Importer(target, style, projection)
    fingerprint = source.fingerprint(list(ELEMENT_TABLES.values()), style, projection)
    run_concurrently(
        target.spark,
        partial(
            resume_or_build,
            target,
            LINES.name,
            fingerprint,
            partial(importer.lines, extract),
        ),
        partial(
            resume_or_build,
            target,
            RELS.name,
            fingerprint,
            partial(importer.relation_parts, extract.relations),
        ),
    )
    return extract_full(target, target, projection.srid)


def refresh_tracks(
    source: TableFolder,
    target: TableFolder,
    changes: DataFrame,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator | None = None,
    index: ExtractIndex | None = None,
) -> DataFrame:
    """Incrementally update the published trail table from an OSM change feed and return the upserts and deletes.

    The source extract is not modified. Changes applied since the trail table was built are stored in a
    separate change log, so feeds may overlap or arrive out of order. If a run is interrupted, retry with the
    same feed. With an `index`, only the elements and trails related to the changes are read; without one, both
    are fully scanned, which is cheaper for a single large feed.
    """
    # Rebuilding the trail table drops these properties, which discards all previously applied changes.
    properties = target.properties(TRACKS)
    srid = properties.get("srid") or srid_of(
        target.spark.read.parquet(target.location(TRACKS))
    )
    projection = inherited_projection(srid, projection)
    changelog_table = properties.get(
        "applied_changes", f"{APPLIED_CHANGES}/{uuid.uuid4().hex}"
    )
    previous_changes = (
        target.read(changelog_table)
        if target.is_published(changelog_table)
        else changes.limit(0)
    )
    changed_keys = changes.select(*ELEMENT_KEY).distinct()
    changes = changes.unionByName(
        previous_changes.join(changed_keys, list(ELEMENT_KEY), "left_semi")
    )
    extract = (
        _get_affected_elements(index, changed_keys) if index else read_extract(source)
    )
    resolved_changes = stage_table(
        effective_changes(extract, changes), "effective_changes"
    )
    cumulative_changes = resolved_changes.unionByName(
        previous_changes.join(changed_keys, list(ELEMENT_KEY), "left_anti")
    )
    affected_way_ids = stage_table(
        affected_ways(extract, apply_changes(extract, cumulative_changes), changes),
        "affected_ways",
    )
    if index:
        extract = _get_extract_for_ways(index, affected_way_ids, cumulative_changes)

    tracks = (
        index.derived_rows(TRACKS, affected_way_ids) if index else target.read(TRACKS)
    )
    edits = track_edits(
        tracks,
        apply_changes(extract, cumulative_changes),
        affected_way_ids,
        style,
        projection,
    )
    edits = stage_table(edits, "track_edits")
    merge_source = edits.withColumns(
        {"srid": lit(projection.srid), DELETED: col("operation") == "delete"}
    )
    target.merge(
        TRACKS,
        merge_source,
        ["osm_id"],
        properties={"applied_changes": changelog_table, "srid": projection.srid},
    )
    target.merge(changelog_table, resolved_changes, ELEMENT_KEY)
    return edits


def _get_affected_elements(index: ExtractIndex, changed_keys: DataFrame) -> Extract:
    """Look up the stored elements matching `changed_keys`, plus the ways that reference a changed node."""
    node_ids, way_ids, relation_ids = (
        changed_keys.filter(col("element_type") == element_type).select("element_id")
        for element_type in ELEMENT_TABLES
    )
    ids_by_type = dict(
        zip(
            ELEMENT_TABLES,
            (node_ids, way_ids.union(index.ways_through(node_ids)), relation_ids),
        )
    )
    return Extract(
        *run_concurrently(
            changed_keys.sparkSession,
            *(partial(index.elements, *args) for args in ids_by_type.items()),
        )
    )


def _get_extract_for_ways(
    index: ExtractIndex, way_ids: DataFrame, changes: DataFrame
) -> Extract:
    """Look up the given ways, their parent relations, and the nodes they reference before or after `changes`."""
    ways = stage_table(index.elements("way", way_ids), "ways")
    node_refs = ways.select("refs").union(
        filter_by_ids(as_elements(changes, "way"), way_ids).select("refs")
    )
    nodes, relations = run_concurrently(
        way_ids.sparkSession,
        partial(index.elements, "node", node_refs.select(explode("refs"))),
        lambda: index.elements("relation", index.relations_listing(way_ids)),
    )
    return Extract(nodes, ways, relations)


def export_tracks(source: TableFolder, target: TableFolder) -> DataFrame:
    """Write the trail table with all its merges as plain Parquet, always at `planet_osm_track.parquet`."""
    return export(source.read(TRACKS), f"{target.path}/{TRACKS}.parquet")


def cluster_lines(
    source: TableFolder, target: TableFolder, srid: int | None = None
) -> DataFrame:
    """Write all columns of the line table, spatially clustered for bounding box queries."""
    srid = resolve_lines_srid(source, srid)
    return replace_clustered(
        target, LINES.name, source.read(LINES.name).withColumn("srid", lit(srid)), "way"
    )


def publish_tiles(
    tracks: DataFrame, target: TableFolder, tile_size: float = TILE_SIZE
) -> DataFrame:
    """Write the trails clipped to tiles, so that each tile can be read independently."""
    return replace_tiled(
        target, TRACK_TILES, drawing.clip_tracks_to_tiles(tracks, tile_size)
    )


@temporary_staging()
def publish_strokes(tracks: DataFrame, target: TableFolder) -> DataFrame:
    """Merge trails with identical markings into continuous strokes and write them."""
    return target.replace(TRACK_STROKES, drawing.merge_strokes(tracks))


@temporary_staging()
def publish_colour_strokes(
    tracks: DataFrame, target: TableFolder, lane_width: float = drawing.LANE_WIDTH
) -> DataFrame:
    """Write one parallel offset line per colour of each merged stroke."""
    return target.replace(
        COLOUR_STROKES,
        drawing.offset_strokes(drawing.merge_strokes(tracks), lane_width),
    )


def export_geojson(
    tracks: DataFrame, target: TableFolder, projection: TransverseMercator | None = None
) -> DataFrame:
    """Overwrite the `track_geojson` folder with newline-delimited GeoJSON features and read them back as text."""
    projection = inherited_projection(srid_of(tracks), projection)
    tracks_to_export = tracks.select(
        *(name for name in tracks.columns if name in TRACK_COLUMNS)
    )
    return export(
        to_features(tracks_to_export, "way", projection),
        f"{target.path}/{TRACK_FEATURES}",
        "text",
    )


@temporary_staging()
def predict_surfaces(source: TableFolder, target: TableFolder) -> DataFrame:
    """Train and save the surface model, then write each highway's probability of being paved and the held-out error.

    To score later imports, pass the path in the table's `model` property to `PipelineModel.load`.
    """
    labelled_ways = stage_table(
        surface_model.label_ways(source.read(LINES_WITH_SURFACE)), "labelled_ways"
    )
    models = surface_model.train(labelled_ways)
    model_path = target.unused_path("way_surface_model")
    models.final.save(model_path)
    predictions = target.replace(
        WAY_SURFACES,
        models.score_unseen(labelled_ways),
        properties={"model": model_path},
    )
    target.replace(SURFACE_ERROR, surface_model.compute_held_out_error(predictions))
    return predictions


@temporary_staging()
def classify_routes(
    source: TableFolder, target: TableFolder, n_classes: int = 4
) -> DataFrame:
    """Write each trail route's difficulty class, plus the centroids and feature scaling that define the classes."""
    effort = difficulty.compute_route_effort(
        source.read(LINES),
        source.read(RELS),
        source.read(DEM),
        read_grid_layout(source),
    )
    routes = stage_table(effort, "routes")
    model = difficulty.fit_difficulty_classes(routes, n_classes)
    classified_routes, _ = run_concurrently(
        target.spark,
        partial(
            target.replace,
            ROUTE_CLASSES,
            model.classify(routes).select(*routes.columns, "class_id"),
        ),
        partial(target.replace, CLASS_CENTRES, model.to_table(target.spark)),
    )
    return classified_routes
