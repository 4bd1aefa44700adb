"""OSM extracts: the nodes, ways and relations of an area. Rows with the same id in a table are duplicates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from trailspark.functions.geometry import Box
from trailspark.operators.joins import join_lookup
from trailspark.staging import stage_table

ELEMENT_TYPES = ("node", "way", "relation")


class Extract(NamedTuple):
    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    def by_type(self) -> dict[str, DataFrame]:
        return dict(zip(ELEMENT_TYPES, self))

    def map(self, func: Callable[[str, DataFrame], DataFrame]) -> Extract:
        """Apply `func(element_type, table)` to each of the three tables."""
        return Extract(
            *(
                func(element_type, table)
                for element_type, table in self.by_type().items()
            )
        )

    def stacked(self) -> DataFrame:
        """Union the three tables with an `element_type` column, filling missing columns with null."""
        typed = self.map(
            lambda element_type, table: table.select(
                lit(element_type).alias("element_type"), "*"
            )
        )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    return elements.dropDuplicates(["id"])


def member_refs(member_type: str) -> Column:
    """Return the ids of a relation's `members` of the given type, preserving their order."""
    return expr(f"filter(members, member -> member.type = '{member_type}').ref")


def filter_by_ids(elements: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the elements whose `id` appears in `ids`."""
    return join_lookup(elements, ids.select("id").distinct(), "id", "left_semi")


def referenced_nodes(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes referenced by `ways`."""
    return filter_by_ids(nodes, ways.selectExpr("explode(refs) AS id"))


def referencing_parent_ids(
    parents: DataFrame, refs: Column, children: DataFrame
) -> DataFrame:
    """Return the `id` of each parent whose `refs` include any of `children`, one row per matching reference."""
    references = parents.select(col("id").alias("parent_id"), explode(refs).alias("id"))
    return filter_by_ids(references, children).selectExpr("parent_id AS id")


def in_area(bbox: Box) -> Column:
    """Check whether `lon` and `lat` fall within a bounding box given in degrees."""
    return col("lon").between(bbox.xmin, bbox.xmax) & col("lat").between(
        bbox.ymin, bbox.ymax
    )


def clip_to_area(extract: Extract, bbox: Box) -> Extract:
    """Clip an extract to a bounding box, keeping ways complete.

    Keeps the nodes inside `bbox`, the ways that reference them, and the relations that reference either.
    Nodes outside `bbox` are also kept if they belong to one of those ways.
    """
    inside = extract.nodes.filter(in_area(bbox))
    ways = filter_by_ids(
        deduplicate_elements(extract.ways),
        referencing_parent_ids(extract.ways, col("refs"), inside),
    )
    ways = stage_table(ways, "clipped_ways")
    outside = referenced_nodes(ways, extract.nodes.filter(~in_area(bbox)))
    relation_ids = referencing_parent_ids(
        extract.relations, member_refs("node"), inside
    ).unionByName(referencing_parent_ids(extract.relations, member_refs("way"), ways))
    return Extract(
        deduplicate_elements(inside.unionByName(outside)),
        ways,
        filter_by_ids(deduplicate_elements(extract.relations), relation_ids),
    )
