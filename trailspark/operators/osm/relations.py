"""Resolve nested routes, build route geometries and traverse the routes of a raw extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
)

from trailspark.functions.geometry import distance, first_point, last_point, line_length
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import tag
from trailspark.operators.graph.chains import merge_lines
from trailspark.operators.joins import join_lookup
from trailspark.operators.osm.extract import Extract, member_refs
from trailspark.operators.osm.importing import assemble_members, route_relations
from trailspark.operators.terrain.grid import MAP_GRID, Grid, drape_sparse
from trailspark.staging import stage_table

# Compact the per-level search results into one table once there are more than this, to keep query plans small.
_LEVELS_APART = 8


def nested_ways(relations: DataFrame) -> DataFrame:
    """Return every way reachable from each route or superroute through nested relations of any depth.

    `depth` is the minimum number of hops to a relation that contains the way, and `via_id` is that relation.
    """

    def explode_members(member_type: str, alias: str) -> DataFrame:
        refs = explode(array_distinct(member_refs(member_type)))
        return relations.select("id", refs.alias(alias)).distinct()

    roots = (
        relations.filter(tag("type").isin("route", "superroute"))
        .select("id")
        .distinct()
    )
    return (
        _reachable_relations(roots, explode_members("relation", "via_id"))
        .join(
            explode_members("way", "way_id").withColumnRenamed("id", "via_id"), "via_id"
        )
        .groupBy(col("id").alias("rel_id"), "way_id")
        .agg(F.min(struct("depth", "via_id")).alias("nearest"))
        .select("rel_id", "way_id", "nearest.*")
    )


def _reachable_relations(roots: DataFrame, children: DataFrame) -> DataFrame:
    """Pair each root `id` with every reachable relation `via_id`, including itself, at its minimum `depth`.

    Runs a breadth-first search from all roots at once. Unreachable relations are never visited.
    """
    children = stage_table(
        children.selectExpr("id AS via_id", "via_id AS child"), "children"
    )
    levels = [
        frontier := stage_table(
            roots.selectExpr("id", "id AS via_id", "0 AS depth"), "reached"
        )
    ]
    while not frontier.isEmpty():
        if len(levels) > _LEVELS_APART:
            levels = [stage_table(reduce(DataFrame.unionByName, levels), "reached")]
        next_level = (
            frontier.join(children, "via_id")
            .selectExpr("id", "child AS via_id", "depth + 1 AS depth")
            .distinct()
        )
        frontier = stage_table(
            next_level.join(
                reduce(DataFrame.unionByName, levels), ["id", "via_id"], "left_anti"
            ),
            "reached",
        )
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def route_geometries(
    extract: Extract, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Merge each route's distinct member ways into continuous lines, identified by `first_way`.

    A line ends at a gap or a fork, and takes the direction of its member way with the lowest id.
    """
    members = route_relations(extract.relations).select(
        col("id").alias("rel_id"), explode(member_refs("way")).alias("id")
    )
    ways = assemble_members(extract, members, projection)
    lines = merge_lines(
        join_lookup(members.distinct(), ways, "id"),
        "way",
        same=["rel_id"],
        rank=col("id"),
    )
    return lines.selectExpr(
        "rel_id",
        "line_rank AS first_way",
        "part",
        "closed",
        "n_pieces AS n_ways",
        "way",
    )


def walk_routes(
    extract: Extract, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Traverse each route's ways in order, returning a `reversed` flag, cumulative distance and end point per way.

    A way's direction relates to the previous way's in one of four cases: always forwards, always backwards,
    the same, or the opposite. It can therefore be derived from the last way with a fixed direction and the
    number of flips since, using running sums instead of iteration. Each window partition holds the members
    of one relation row.
    """
    members = (
        route_relations(extract.relations)
        .selectExpr("id AS rel_id", "members")
        .distinct()
        .selectExpr("rel_id", "posexplode(members) AS (pos, member)")
        .filter("member.type = 'way'")
        .selectExpr("rel_id", "pos", "member.ref AS id")
    )
    ways = assemble_members(extract, members, projection).select(
        "id",
        first_point("way").alias("head"),
        last_point("way").alias("tail"),
        line_length("way").alias("length_m"),
    )
    route_window = Window.partitionBy("rel_id").orderBy("pos")
    running_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head, tail = col("head"), col("tail")

    next_endpoints = [
        lead(endpoint).over(route_window) for endpoint in ("head", "tail")
    ]
    first_is_reversed = coalesce(
        head.isin(next_endpoints) & ~tail.isin(next_endpoints), lit(False)
    )
    reversed_after = {
        f"after_{direction}": coalesce(
            distance(previous_end, tail) < distance(previous_end, head),
            first_is_reversed,
        )
        for direction, previous_end in (
            ("forwards", lag(tail).over(route_window)),
            ("backwards", lag(head).over(route_window)),
        )
    }
    has_odd_flips = (
        count_if(expr("after_forwards AND NOT after_backwards")).over(running_window)
        % 2
        == 1
    )
    last_fixed_direction = last(
        expr("if(after_forwards = after_backwards, after_forwards != flips, NULL)"),
        True,
    )
    return (
        join_lookup(members, ways, "id")
        .withColumns(reversed_after)
        .withColumn("flips", has_odd_flips)
        .withColumn(
            "reversed", last_fixed_direction.over(running_window) != col("flips")
        )
        .withColumns(
            {
                "start": expr("if(reversed, tail, head)"),
                "end": expr("if(reversed, head, tail)"),
            }
        )
        .select(
            "rel_id",
            "pos",
            col("id").alias("way_id"),
            "reversed",
            coalesce(col("start") != lag("end").over(route_window), lit(False)).alias(
                "after_gap"
            ),
            F.sum("length_m").over(running_window).alias("distance_m"),
            "end.*",
        )
    )


def elevation_profiles(
    extract: Extract,
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Return the output of `walk_routes` with the terrain elevation `elevation_m` at the end of each way."""
    return drape_sparse(walk_routes(extract, projection), dem, grid).drop("x", "y")
