"""Apply a change feed to an extract and its derived trail table.

Each change contains the element's full new state. The latest change per element is selected by highest
version, then highest `change_id`, so out-of-order or duplicate delivery does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, max_by, struct

from trailspark.functions.markings import TRACK_TAGS
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.functions.tags import HIKING_STYLE, TagStyle
from trailspark.operators.osm.extract import (
    Extract,
    member_refs,
    referenced_nodes,
    referencing_parent_ids,
    filter_by_ids,
)
from trailspark.operators.osm.importing import (
    classify_features,
    line_table,
    relation_parts,
    route_lines,
)
from trailspark.operators.trails.extraction import tracks_full
from trailspark.schemas import CHANGES, ELEMENT_TABLES, LINES
from trailspark.staging import stage_table, stage_tables

ELEMENT_KEY = ("element_id", "element_type")


def latest_change() -> Column:
    """Return an aggregate expression that selects an element's latest change as the `winner` struct."""
    value_cols = [name for name in CHANGES.schema.names if name not in ELEMENT_KEY]
    return max_by(struct(*value_cols), struct("version", "change_id")).alias("winner")


def effective_changes(extract: Extract, changes: DataFrame) -> DataFrame:
    """Return the latest change per element, unless the extract already has that version or a newer one."""
    latest = stage_table(
        changes.groupBy(*ELEMENT_KEY)
        .agg(latest_change())
        .select(*ELEMENT_KEY, "winner.*"),
        "edits",
    )
    stored = extract.stacked().selectExpr(
        "element_type", "id AS element_id", "version AS stored_version"
    )
    # An inner join lets Spark broadcast a small feed, so that the extract is scanned but not shuffled.
    stale = (
        stored.join(latest, list(ELEMENT_KEY))
        .filter("version <= stored_version")
        .select(*ELEMENT_KEY)
    )
    return latest.join(stale.distinct(), list(ELEMENT_KEY), "left_anti")


def as_elements(changes: DataFrame, element_type: str) -> DataFrame:
    """Project the changes for `element_type` onto its table schema, plus a `deleted` flag."""
    return (
        changes.filter(col("element_type") == element_type)
        .withColumnRenamed("element_id", "id")
        .selectExpr(
            *ELEMENT_TABLES[element_type].schema.names,
            "change_type = 'delete' AS deleted",
        )
    )


def apply_changes(extract: Extract, changes: DataFrame) -> Extract:
    """Apply the upserts and deletes from `effective_changes` to the extract. Deletes do not cascade."""

    def merge_changes(element_type: str, table: DataFrame) -> DataFrame:
        edits = as_elements(changes, element_type)
        return table.join(edits, "id", "left_anti").unionByName(
            edits.filter("NOT deleted").drop("deleted")
        )

    return extract.map(merge_changes)


def affected_ways(before: Extract, after: Extract, changes: DataFrame) -> DataFrame:
    """Return the `id` of every way whose trail row may be affected by `changes`.

    A trail row depends only on its way, that way's nodes, and the relations that reference the way.
    """

    def changes_for(element_type: str) -> DataFrame:
        return changes.filter(col("element_type") == element_type).selectExpr(
            "element_id AS id", "members"
        )

    relations = (
        filter_by_ids(before.relations, changes_for("relation"))
        .select("id", "members")
        .union(changes_for("relation"))
    )
    return (
        changes_for("way")
        .select("id")
        .union(referencing_parent_ids(after.ways, col("refs"), changes_for("node")))
        .union(relations.select(explode(member_refs("way"))))
        .distinct()
    )


def track_edits(
    tracks: DataFrame,
    after: Extract,
    affected_ids: DataFrame,
    style: TagStyle = HIKING_STYLE,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Compute the inserts, updates and deletes that make `tracks` match a full rebuild from `after`.

    Only the ways in `affected_ids`, the staged output of `affected_ways`, are reassembled. Inserts and
    updates contain the new values; deletes contain the old values.
    """
    relation_ids = referencing_parent_ids(
        after.relations, member_refs("way"), affected_ids
    )
    ways, relations = stage_tables(
        ways=after.ways.join(affected_ids, "id", "left_semi"),
        relations=filter_by_ids(after.relations, relation_ids),
    )
    nodes = referenced_nodes(ways, after.nodes)
    # A route that references one of these lines has an assembled member, so routes need no validation here.
    lines = line_table(
        classify_features(ways, nodes, style, projection),
        route_lines(relations, style),
        style,
    )
    lines = stage_table(lines.select(*LINES.schema.names), "lines")

    row = struct("way", *TRACK_TAGS)
    new = tracks_full(lines, relation_parts(relations)).select(
        "osm_id", row.alias("new")
    )
    old = tracks.join(
        affected_ids.selectExpr("id AS osm_id"), "osm_id", "left_semi"
    ).select("osm_id", row.alias("old"))
    return (
        old.join(new, "osm_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "osm_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS operation",
            "coalesce(new, old) AS row",
        )
        .select("osm_id", "operation", "row.*")
    )
