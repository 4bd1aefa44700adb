"""Build the trail table from imported lines and relations.

In the line table, a positive `osm_id` is a way and a negative one is a route relation. A way or route may
span several rows, so ids are not unique. The `way` geometry column is passed through unchanged and may be
of any type. The two extraction variants produce different results:

* `tracks_full` keeps directly tagged ways, adds route members, and overrides each member's name, status
  and colours with those of its routes.
* `tracks_simple` uses only routes, aggregating their colours and names per member way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, size, struct, when

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.markings import (
    COLOURS,
    IDENTITY_TAGS,
    KCT_COLUMNS,
    TRACK_TAGS,
    has_trail_tag,
    is_network_route,
    is_track,
    is_identity_source,
    marking,
    strip_grade,
)
from trailspark.operators.joins import join_lookup

TRACK_COLUMNS = ("osm_id", "way", *TRACK_TAGS)
NAME_SEPARATOR = " - "


def normalize_markings(lines: DataFrame) -> DataFrame:
    """Normalise the five `kct_*` columns from whichever tagging convention each line uses."""
    return with_columns_evaluated_once(
        lines, **{f"kct_{colour}": marking(colour) for colour in COLOURS}
    )


def select_track_candidates(lines: DataFrame) -> DataFrame:
    """Select the ways and routes that are trails, with normalised colours and the `way` column if present."""
    trails = normalize_markings(
        lines.filter(has_trail_tag() | is_network_route())
    ).filter(is_track())
    return trails.selectExpr(*(name for name in TRACK_COLUMNS if name in lines.columns))


def direct_ways(candidates: DataFrame) -> DataFrame:
    """Select the ways that are directly tagged as trails."""
    return candidates.filter("osm_id > 0")


def relation_routes(candidates: DataFrame) -> DataFrame:
    """Select the route relation rows, keyed by `rel_id` and without geometry."""
    return candidates.filter("osm_id < 0").selectExpr("-osm_id AS rel_id", *TRACK_TAGS)


def join_relation_parts(routes: DataFrame, rels: DataFrame) -> DataFrame:
    """Join each route to its member list, `parts`. Routes with no matching relation are dropped."""
    return routes.join(rels.selectExpr("id AS rel_id", "parts"), "rel_id")


def explode_members(routes_with_parts: DataFrame) -> DataFrame:
    """Explode `parts` into one row per member with `pos` and `osm_id`, keeping duplicates."""
    return routes_with_parts.selectExpr("*", "posexplode(parts) AS (pos, osm_id)").drop(
        "parts"
    )


def select_member_ways(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Select the line rows that belong to at least one route, keeping their raw column values."""
    return join_lookup(
        lines.select(*TRACK_COLUMNS),
        members.select("osm_id").distinct(),
        "osm_id",
        "left_semi",
    )


def find_missing_member_ways(
    member_lines: DataFrame, direct_ways: DataFrame
) -> DataFrame:
    """Return the member rows whose way is not directly tagged as a trail."""
    return join_lookup(
        member_lines, direct_ways.select("osm_id").distinct(), "osm_id", "left_anti"
    )


def append_member_ways(direct_ways: DataFrame, missing_ways: DataFrame) -> DataFrame:
    """Union the direct and missing member ways into the full trail table, before route overrides."""
    return direct_ways.unionByName(missing_ways)


def inherit_identity() -> list[Column]:
    """Build aggregates that take route type, name, ref and network, including nulls, from a single route.

    The identity source with the highest relation id is used, so the result is independent of row order.
    """
    identity = F.max(when(is_identity_source(), struct("rel_id", *IDENTITY_TAGS)))
    return [identity[name].alias(name) for name in IDENTITY_TAGS]


def inherit_status() -> list[Column]:
    """Build aggregates that flag whether any route is incomplete or abandoned. Other values are not inherited."""
    return [
        expr("if(bool_or(complete = 'no'), 'no', NULL) AS complete"),
        expr("if(bool_or(abandoned = 'yes'), 'yes', NULL) AS abandoned"),
    ]


def inherit_colours() -> list[Column]:
    """Build one aggregate per colour that takes the non-null marking with the highest relation id."""
    return [
        expr(f"max(if({c} IS NULL, NULL, struct(rel_id, {c}))).{c} AS {c}")
        for c in KCT_COLUMNS
    ]


def _build_override_aggregates() -> list[Column]:
    return [*inherit_identity(), *inherit_status(), *inherit_colours()]


def _get_override_candidates(routes: DataFrame, rels: DataFrame) -> DataFrame:
    """Return overrides per route and member. Routes are aggregated first so each member list is exploded once."""
    return explode_members(
        join_relation_parts(
            routes.groupBy("rel_id").agg(*_build_override_aggregates()), rels
        )
    )


def compute_relation_overrides(routes: DataFrame, rels: DataFrame) -> DataFrame:
    """Compute the values each member `osm_id` inherits from its routes; null where there is no override."""
    return (
        _get_override_candidates(routes, rels)
        .groupBy("osm_id")
        .agg(*_build_override_aggregates())
    )


def apply_relation_overrides(
    tracks: DataFrame, overrides: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply the output of `compute_relation_overrides` to member ways.

    Unmatched rows are left unchanged, or dropped if `how` is 'inner'.
    """
    override_cols = {name: f"_offered_{name}" for name in TRACK_TAGS}

    def apply_override(name: str) -> Column:
        # An identity override always has a network and replaces all four identity columns, even with nulls.
        indicator_col = override_cols["network" if name in IDENTITY_TAGS else name]
        return expr(f"if({indicator_col} IS NULL, {name}, {override_cols[name]})")

    joined = join_lookup(
        tracks, overrides.withColumnsRenamed(override_cols), "osm_id", how
    )
    return joined.withColumns({name: apply_override(name) for name in TRACK_TAGS}).drop(
        *override_cols.values()
    )


def collapse_grades(tracks: DataFrame) -> DataFrame:
    """Replace hiking grades with 'yes' in every colour column."""
    return tracks.withColumns({name: strip_grade(name) for name in KCT_COLUMNS})


def _normalize_direct_ways(lines: DataFrame) -> DataFrame:
    """Normalise direct ways (see `direct_ways`) and flag them with `is_direct`. Other rows stay raw."""
    flagged_lines = lines.withColumn(
        "_tagged", expr("osm_id > 0") & (has_trail_tag() | is_network_route())
    )
    is_tagged = col("_tagged")
    markings = {
        name: when(is_tagged, marking(colour)).otherwise(col(name))
        for name, colour in zip(KCT_COLUMNS, COLOURS)
    }
    return with_columns_evaluated_once(flagged_lines, **markings).withColumn(
        "is_direct", is_tagged & is_track()
    )


def tracks_full(
    lines: DataFrame, rels: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Build the full trail table. `candidates` may be a precomputed `select_track_candidates(lines)`.

    Selects the same rows as `append_member_ways`. Overrides and flags are aggregated by way id first, so
    a single join both filters and overrides the rows, and geometry is read and shuffled only once.
    """
    if candidates is None:
        candidates = select_track_candidates(lines)
    overrides = (
        _get_override_candidates(relation_routes(candidates), rels)
        .unionByName(direct_ways(candidates).select("osm_id"), allowMissingColumns=True)
        .groupBy("osm_id")
        .agg(
            *_build_override_aggregates(), expr("bool_or(rel_id IS NULL) AS has_direct")
        )
    )
    tracks = apply_relation_overrides(
        _normalize_direct_ways(lines), overrides, "inner"
    ).filter("is_direct OR NOT has_direct")
    return collapse_grades(tracks.selectExpr(*TRACK_COLUMNS))


def with_colour_flags(routes: DataFrame) -> DataFrame:
    """Replace each `kct_<colour>` with `has_<colour>` and `bicycle_<colour>` (null if the colour is absent)."""
    flags = [
        flag
        for colour in COLOURS
        for flag in (
            f"kct_{colour} IS NOT NULL AS has_{colour}",
            f"kct_{colour} = 'bicycle' AS bicycle_{colour}",
        )
    ]
    return routes.selectExpr("*", *flags).drop(*KCT_COLUMNS)


def get_flagged_members(routes: DataFrame, rels: DataFrame) -> DataFrame:
    """Return route members with the route's name and the flags from `with_colour_flags`.

    Identical route rows are deduplicated, with their count stored in `copies`.
    """
    flagged_routes = with_colour_flags(routes.select("rel_id", "name", *KCT_COLUMNS))
    distinct_routes = flagged_routes.groupBy(*flagged_routes.columns).agg(
        count("*").alias("copies")
    )
    return explode_members(join_relation_parts(distinct_routes, rels))


def aggregate_route_names() -> Column:
    """Build an aggregate that concatenates route names from `get_flagged_members` in relation id order.

    Duplicates are kept. The result is '' if there are no names.
    """
    names_sql = (
        "sort_array(collect_list(if(name IS NULL, NULL, struct(rel_id, name, copies))))"
    )
    repeated_names = expr(
        f"flatten(transform({names_sql}, route -> array_repeat(route.name, int(route.copies))))"
    )
    return array_join(repeated_names, NAME_SEPARATOR).alias("name")


def aggregate_route_colours() -> list[Column]:
    """Build one aggregate per colour over `get_flagged_members` rows.

    The value is 'bicycle' if any row has a bicycle marking in that colour, otherwise 'yes' if any has the colour.
    """
    return [
        expr(
            f"CASE WHEN bool_or(bicycle_{c}) THEN 'bicycle' WHEN bool_or(has_{c}) THEN 'yes' END AS kct_{c}"
        )
        for c in COLOURS
    ]


def aggregate_routes_by_way(routes: DataFrame, rels: DataFrame) -> DataFrame:
    """Aggregate route names and colours per member `osm_id`."""
    return (
        get_flagged_members(routes, rels)
        .groupBy("osm_id")
        .agg(aggregate_route_names(), *aggregate_route_colours())
    )


def attach_geometry(way_attributes: DataFrame, lines: DataFrame) -> DataFrame:
    """Join geometry on `osm_id`, one row per line row. Joining last keeps geometry out of the earlier shuffles."""
    return join_lookup(lines.select("osm_id", "way"), way_attributes, "osm_id").select(
        "way", *way_attributes.columns
    )


def tracks_simple(
    lines: DataFrame, rels: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Build the simple trail table. `candidates` may be a precomputed `select_track_candidates(lines)`."""
    if candidates is None:
        candidates = select_track_candidates(lines)
    return attach_geometry(
        aggregate_routes_by_way(relation_routes(candidates), rels), lines
    )


def get_track_pieces(tracks: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of `osm_id`, `way` and `columns` for geometries with at least two points."""
    return tracks.filter(size("way") >= 2).select("osm_id", "way", *columns).distinct()
