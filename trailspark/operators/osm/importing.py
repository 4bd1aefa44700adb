"""Build the map's point, line, polygon and relation tables from raw OSM elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.geometry import is_ring, way_area
from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.functions.tags import (
    HIKING_STYLE,
    TagStyle,
    has_area_tags,
    is_polygon_key,
    is_style_tag,
    filter_style_tags,
    tag,
    tag_columns,
    z_order,
)
from trailspark.operators.joins import join_lookup, prevent_broadcast
from trailspark.operators.osm.extract import (
    Extract,
    member_refs,
    referenced_nodes,
    filter_by_ids,
    deduplicate_elements,
)
from trailspark.schemas import LINE


def filter_by_style(
    elements: DataFrame, style: TagStyle, element_type: str
) -> DataFrame:
    """Return the elements that have a style tag, with all other `tags` removed."""
    tagged = elements.filter(size("tags") > 0)
    return with_columns_evaluated_once(
        tagged, tags=filter_style_tags(style, element_type)
    ).filter(size("tags") > 0)


def style_tag_rows(extract: Extract, style: TagStyle = HIKING_STYLE) -> DataFrame:
    """Return one row per distinct element and style tag."""
    tags = extract.stacked().selectExpr(
        "element_type", "id", "explode(tags) AS (tag_key, tag_value)"
    )
    return (
        tags.filter(is_style_tag(style))
        .distinct()
        .withColumn("is_polygon_key", is_polygon_key(style))
    )


def project_tags(
    elements: DataFrame,
    style: TagStyle,
    element_type: str,
    *leading_columns: Column | str,
) -> DataFrame:
    """Select `leading_columns`, then typed tag columns and `z_order`, from the output of `filter_by_style`."""
    return elements.select(
        *leading_columns,
        *tag_columns(style, element_type),
        z_order(style.z_weights).alias("z_order"),
        size("tags").alias("n_style_tags"),
    )


def node_positions(
    nodes: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Return deduplicated `node_id`, `x` and `y` for the nodes that have coordinates."""
    located_nodes = nodes.filter("lon IS NOT NULL AND lat IS NOT NULL").selectExpr(
        "id AS node_id", "lon", "lat"
    )
    return project_coordinates(located_nodes.distinct(), projection).drop("lon", "lat")


def locate_refs(
    ways: DataFrame, nodes: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Return `id`, `n_refs` and `points` (`pos`, `node_id`, `x`, `y`) for each way with at least one known node.

    This is the import's largest shuffle, so it includes only ids and coordinates. The size of each group is
    bounded by the way's `refs`.
    """
    return (
        ways.select("id", "refs")
        .distinct()
        .selectExpr("id", "size(refs) AS n_refs", "posexplode(refs) AS (pos, node_id)")
        .join(prevent_broadcast(node_positions(nodes, projection)), "node_id")
        # The join spreads a way's points across partitions, so partial aggregation before the shuffle would not help.
        .repartition("id")
        .groupBy("id")
        .agg(
            F.max("n_refs").alias("n_refs"),
            expr("sort_array(collect_list(struct(pos, node_id, x, y))) AS points"),
        )
    )


def assemble_ways(
    ways: DataFrame, nodes: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Return the `id`, `way` geometry and `n_missing` node count of each way with at least two known nodes."""
    return (
        locate_refs(ways, nodes, projection)
        .filter(size("points") >= 2)
        .selectExpr(
            "id",
            "arrays_zip(points.x, points.y) AS way",
            "n_refs - size(points) AS n_missing",
        )
    )


def assemble_members(
    extract: Extract, members: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Assemble the ways whose `id` is in `members`. Only the nodes they reference are deduplicated and projected."""
    ways = filter_by_ids(extract.ways, members)
    return assemble_ways(ways, referenced_nodes(ways, extract.nodes), projection)


def classify_features(
    ways: DataFrame,
    nodes: DataFrame,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Classify each assembled way as a polygon or a line, returning `id`, `way`, style `tags` and `is_polygon`.

    Ways without style tags are left unclassified, with null `tags` and `is_polygon`.
    """
    tagged = filter_by_style(ways.select("id", "tags"), style, "way").withColumn(
        "is_area", has_area_tags(style)
    )
    return (
        assemble_ways(ways, nodes, projection)
        .join(deduplicate_elements(tagged), "id", "left")
        .withColumn(
            "is_polygon", when(isnotnull("tags"), col("is_area") & is_ring("way"))
        )
        .select("id", "way", "tags", "is_polygon")
    )


def route_relations(relations: DataFrame) -> DataFrame:
    return relations.filter(tag("type") == "route")


def styled_or_route_ways(extract: Extract, style: TagStyle = HIKING_STYLE) -> DataFrame:
    """Return the ways that have a style tag or belong to a route. Only these need a node lookup."""
    is_styled = when(
        size("tags") > 0, size(filter_style_tags(style, "way")) > 0
    ).otherwise(False)
    members = route_relations(extract.relations).select(
        explode(member_refs("way")).alias("id")
    )
    return extract.ways.filter(is_styled).unionByName(
        filter_by_ids(extract.ways.filter(~is_styled), members)
    )


def route_lines(relations: DataFrame, style: TagStyle = HIKING_STYLE) -> DataFrame:
    """Return each route with its `id` negated, a null `way` and its style `tags`."""
    return deduplicate_elements(route_relations(relations)).select(
        (-col("id")).alias("id"),
        lit(None).cast(LINE).alias("way"),
        filter_style_tags(style, "relation").alias("tags"),
    )


def relation_lines(
    relations: DataFrame, geometries: DataFrame, style: TagStyle = HIKING_STYLE
) -> DataFrame:
    """Return `route_lines` for the routes with at least one member way in the assembled `geometries`."""
    members = route_relations(relations).select(
        col("id").alias("rel_id"), explode(member_refs("way")).alias("id")
    )
    ids_with_geometry = (
        join_lookup(members, geometries, "id", "left_semi")
        .selectExpr("-rel_id AS id")
        .distinct()
    )
    return route_lines(relations, style).join(ids_with_geometry, "id", "left_semi")


def relation_parts(relations: DataFrame) -> DataFrame:
    """Build the relation table: each `id` with its ordered member way ids as `parts`."""
    parts = coalesce(member_refs("way"), expr("CAST(array() AS array<bigint>)"))
    return relations.select("id", parts.alias("parts")).distinct()


def point_table(
    nodes: DataFrame,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Build the point table from styled nodes, with projected coordinates and one typed column per style key."""
    points = project_coordinates(
        deduplicate_elements(filter_by_style(nodes, style, "node")), projection
    )
    return project_tags(points, style, "node", col("id").alias("osm_id"), "x", "y")


def _way_table(features: DataFrame, style: TagStyle) -> DataFrame:
    area = way_area("way").alias("way_area")
    return project_tags(features, style, "way", col("id").alias("osm_id"), "way", area)


def line_table(
    features: DataFrame, routes: DataFrame, style: TagStyle = HIKING_STYLE
) -> DataFrame:
    """Union the lines from `classify_features` with `relation_lines`, with one column per style key."""
    return _way_table(
        features.filter("NOT is_polygon").drop("is_polygon").unionByName(routes), style
    )


def polygon_table(features: DataFrame, style: TagStyle = HIKING_STYLE) -> DataFrame:
    """Return the polygons from `classify_features`, with their area and one column per style key."""
    return _way_table(features.filter("is_polygon"), style)


def build_polygon_table(
    ways: DataFrame,
    nodes: DataFrame,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Build the polygon table directly from raw elements, assembling only the ways that have area tags."""
    candidates = filter_by_style(ways, style, "way").filter(has_area_tags(style))
    return polygon_table(classify_features(candidates, nodes, style, projection), style)
