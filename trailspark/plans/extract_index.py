"""Indexes on an OSM extract, so that a small incremental update reads only the relevant elements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode

from trailspark.operators.osm.extract import member_refs
from trailspark.plans.stages import resume_or_build
from trailspark.schemas import ELEMENT_TABLES, RELATIONS, WAYS, Table
from trailspark.sources.folder import TableFolder
from trailspark.sources.keyed import KeyedFiles, KeyedTable

INDEX = "extract_index"


class ExtractIndex:
    """Copies of the source element tables sorted by id, plus node-to-way and way-to-relation reverse indexes.

    Each is written to the target on first use and reused by later runs until the source changes.
    Every lookup takes a single-column DataFrame of ids.
    """

    def __init__(self, source: TableFolder, target: TableFolder) -> None:
        self._source, self._target = source, target
        self._tables: dict[str, KeyedFiles] = {}
        self._derived: dict[str, KeyedTable] = {}

    def elements(self, element_type: str, ids: DataFrame) -> DataFrame:
        return self._keyed(
            f"{element_type}s", ELEMENT_TABLES[element_type], lambda df: df
        ).lookup(ids)

    def ways_through(self, node_ids: DataFrame) -> DataFrame:
        """Return the ids of the ways that reference any of the given nodes."""
        return self._parents("node_ways", WAYS, col("refs"), node_ids)

    def relations_listing(self, way_ids: DataFrame) -> DataFrame:
        """Return the ids of the relations that have any of the given ways as a member."""
        return self._parents("way_relations", RELATIONS, member_refs("way"), way_ids)

    def derived_rows(self, name: str, way_ids: DataFrame) -> DataFrame:
        """Look up the current rows for the given ways in a target table whose merge key is `osm_id`."""
        return self._derived.setdefault(
            name, KeyedTable(self._target, name, "osm_id")
        ).lookup(way_ids)

    def _parents(
        self, name: str, table: Table, refs: Column, ids: DataFrame
    ) -> DataFrame:
        def explode_refs(parents: DataFrame) -> DataFrame:
            return parents.select(
                col("id").alias("parent_id"), explode(array_distinct(refs)).alias("id")
            )

        return self._keyed(name, table, explode_refs).lookup(ids).select("parent_id")

    def _keyed(
        self, name: str, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> KeyedFiles:
        def build_index(properties: dict) -> DataFrame:
            df = transform(self._source.read(table))
            # The secondary sort on `parent_id` lets the rows of a skewed id span multiple files.
            sorted_df = df.orderBy(
                [column for column in ("id", "parent_id") if column in df.columns]
            )
            return self._target.replace(
                f"{INDEX}/{name}", sorted_df, properties=properties
            )

        if name not in self._tables:
            index_df = resume_or_build(
                self._target,
                f"{INDEX}/{name}",
                self._source.fingerprint([table]),
                build_index,
            )
            self._tables[name] = KeyedFiles(index_df, "id")
        return self._tables[name]
