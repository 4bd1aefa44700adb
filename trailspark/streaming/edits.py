"""Streaming jobs that maintain tables from the OSM change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trailspark.functions.markings import (
    MARKING_COLUMNS,
    TRACK_DESCRIPTION_TAGS,
    TRACK_TAGS,
    has_trail_tag,
    is_network_route,
    is_track,
)
from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.functions.tags import HIKING_STYLE, TagStyle, column_name, tag
from trailspark.operators.osm.changes import ELEMENT_KEY, latest_change
from trailspark.operators.osm.extract import member_refs, deduplicate_elements
from trailspark.operators.osm.importing import route_relations
from trailspark.operators.spatial.tiles import TILE_SIZE, tile_of
from trailspark.operators.trails.extraction import normalize_markings
from trailspark.plans.extract_index import ExtractIndex
from trailspark.plans.trails import TRACKS, build_trail_map, refresh_tracks
from trailspark.schemas import CHANGES
from trailspark.sources.folder import DELETED, TableFolder
from trailspark.staging import stage_table
from trailspark.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    AggregateTable,
    deduplicate_stream,
    start_table_stream,
    start_upsert_stream,
    read_matching_rows,
)

ELEMENT_STATE = "element_state"
LIVE_CANDIDATES = "live_track_candidates"
EXPIRED_TILES = AggregateTable(
    "expired_tiles",
    ["tile_x", "tile_y"],
    {"n_changes": F.sum, "first_at": F.min, "last_at": F.max},
)
WAY_EDITS = "way_edits"
ROUTE_EDITS = "route_edits_daily"


def follow_element_state(
    source: TableFolder, target: TableFolder, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the latest change (including deletes) and the change count for each edited element."""
    element_state = (
        deduplicate_stream(pace.read(source, CHANGES), "change_id")
        .groupBy(*ELEMENT_KEY)
        .agg(latest_change(), count("*").alias("n_changes"))
        .select(*ELEMENT_KEY, "winner.*", "n_changes")
    )
    return start_upsert_stream(element_state, target, ELEMENT_STATE, ELEMENT_KEY, pace)


def follow_track_candidates(
    source: TableFolder, target: TableFolder, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of edited ways and routes whose latest version qualifies as a trail.

    The state store also tracks the versions of non-trails, so a stale, late-arriving edit cannot reinsert them.
    """
    tag_columns = (*TRACK_DESCRIPTION_TAGS, *MARKING_COLUMNS)
    line_changes = (
        pace.read(source, CHANGES)
        .filter("element_type IN ('way', 'relation')")
        .select(
            expr("if(element_type = 'way', element_id, -element_id) AS osm_id"),
            struct("version", "change_id").alias("recency"),
            expr(
                "change_type != 'delete' AND (element_type = 'way' OR tags['type'] = 'route') AS is_line"
            ),
            *(
                tag(key)
                for key in HIKING_STYLE.way_keys
                if column_name(key) in tag_columns
            ),
        )
        .withColumn(
            "considered", col("is_line") & (has_trail_tag() | is_network_route())
        )
    )
    trail_tags = when(col("considered") & is_track(), struct(*TRACK_TAGS))
    candidate_updates = (
        normalize_markings(line_changes)
        .groupBy("osm_id")
        .agg(max_by(trail_tags, "recency").alias("trail"))
        .select("osm_id", "trail.*", isnull("trail").alias(DELETED))
    )
    return start_upsert_stream(
        candidate_updates, target, LIVE_CANDIDATES, ["osm_id"], pace
    )


def follow_tracks(
    source: TableFolder,
    target: TableFolder,
    pace: TriggerConfig = AVAILABLE_NOW,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator | None = None,
) -> StreamingQuery:
    """Incrementally update the trail table to match a full rebuild from the source extract and all edits so far.

    The table is built first if it does not exist in the target. Each batch refresh is idempotent.
    """
    index = ExtractIndex(source, target)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_tracks(
            source,
            target,
            stage_table(batch_df, "batch", target.spark),
            style,
            projection,
            index,
        )

    if not target.is_published(TRACKS):
        build_trail_map(source, target, style, projection or POLAND_1992)
    return start_table_stream(
        pace.read(source, CHANGES), target, TRACKS, process_batch, pace
    )


def compute_expired_tiles(
    changes: DataFrame,
    index: ExtractIndex,
    tile_size: float = TILE_SIZE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Return one row per change and tile containing any of the element's nodes, before or after the change."""
    change_columns = ["change_id", "received_at"]
    node_changes = changes.filter("element_type = 'node'")
    way_changes = changes.filter("element_type = 'way'").withColumnRenamed(
        "element_id", "id"
    )
    old_refs = (
        index.elements("way", way_changes.select("id")).select("id", "refs").distinct()
    )
    affected_nodes = (
        way_changes.select(*change_columns, "refs")
        .unionByName(
            way_changes.select(*change_columns, "id").join(old_refs, "id").drop("id")
        )
        .select(*change_columns, explode(array_distinct("refs")).alias("id"))
        .unionByName(node_changes.selectExpr(*change_columns, "element_id AS id"))
    )
    affected_nodes = stage_table(affected_nodes, "touched_nodes")
    old_coords = (
        index.elements("node", affected_nodes.select("id"))
        .select("id", "lon", "lat")
        .distinct()
    )
    coords = (
        affected_nodes.join(old_coords, "id")
        .drop("id")
        .unionByName(node_changes.select(*change_columns, "lon", "lat"))
    )
    projected = project_coordinates(
        coords.filter("lon IS NOT NULL AND lat IS NOT NULL"), projection
    )
    return (
        projected.withColumn("tile", tile_of(col("x"), col("y"), tile_size))
        .select(*change_columns, "tile.*")
        .distinct()
    )


def follow_expired_tiles(
    source: TableFolder, target: TableFolder, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of tiles to re-render, with each tile's change count and first and last received times."""
    index = ExtractIndex(source, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tiles = compute_expired_tiles(
            stage_table(batch_df, "batch", target.spark), index
        )
        tile_updates = tiles.selectExpr(
            "*", "1L AS n_changes", "received_at AS first_at", "received_at AS last_at"
        )
        EXPIRED_TILES.add(target, tile_updates, batch_id)

    changes = deduplicate_stream(
        pace.read(source, CHANGES).drop("members", "tags"), "change_id"
    )
    return start_table_stream(changes, target, EXPIRED_TILES.name, process_batch, pace)


def count_route_edits(edits: DataFrame, members: DataFrame) -> DataFrame:
    """Count edits, edited ways, deleted ways and distinct accounts per `rel_id` and `edit_day` in `members`.

    Edits are pre-aggregated by way and day before joining to routes, so heavily edited ways do not inflate the join.
    """
    join_keys = ["element_id", "edit_day"]
    daily_way_stats = edits.groupBy(*join_keys).agg(
        count_distinct("version").alias("n_edits"), bool_or("deleted").alias("deleted")
    )
    accounts = edits.select(*join_keys, "account.uid").distinct()
    return (
        daily_way_stats.unionByName(accounts, allowMissingColumns=True)
        .join(members, join_keys)
        .groupBy("rel_id", "edit_day")
        .agg(
            F.sum("n_edits").alias("n_edits"),
            count("n_edits").alias("n_ways"),
            count_if("deleted").alias("n_deleted"),
            count_distinct("uid").alias("n_mappers"),
        )
    )


def follow_route_edits(
    source: TableFolder, target: TableFolder, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the `count_route_edits` metrics per route and UTC day.

    Each batch upserts its deduplicated edits and recomputes counts for the affected routes and days only. Both
    writes are idempotent, so batches are safe to replay and the stream can be stateless.
    """
    # The account ID is wrapped in a struct because it is nullable and a top-level merge key cannot be null.
    edit_keys = ["edit_day", "element_id", "version", "account", "deleted"]
    index = ExtractIndex(source, target)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = stage_table(batch_df.distinct(), "way_edits", target.spark)
        target.merge(WAY_EDITS, batch_df, edit_keys)
        parent_relations = index.elements(
            "relation", index.relations_listing(batch_df.select("element_id"))
        )
        members = deduplicate_elements(route_relations(parent_relations)).select(
            col("id").alias("rel_id"),
            explode(array_distinct(member_refs("way"))).alias("element_id"),
        )
        edited_members = members.join(
            batch_df.select("element_id", "edit_day").distinct(), "element_id"
        )
        affected_route_ways = members.join(
            edited_members.select("rel_id", "edit_day").distinct(), "rel_id"
        )
        counts = count_route_edits(
            read_matching_rows(target, WAY_EDITS, batch_df, ["edit_day"]),
            affected_route_ways,
        )
        target.merge(ROUTE_EDITS, counts, ["edit_day", "rel_id"])

    edits = (
        pace.read(source, CHANGES)
        .filter("element_type = 'way'")
        .withColumn(
            "edit_day",
            expr("date_from_unix_date(int(floor(unix_seconds(edited_at) / 86400)))"),
        )
        .withColumns(
            {"account": struct("uid"), "deleted": col("change_type") == "delete"}
        )
        .select(*edit_keys)
    )
    return start_table_stream(edits, target, ROUTE_EDITS, process_batch, pace)
