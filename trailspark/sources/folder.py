"""A directory of named tables that supports atomic overwrites and upserts.

Input tables are plain Parquet, at `<name>.parquet` or `<name>/`. Spark's overwrite mode deletes a table
before writing the new one, so each job write goes to a new subdirectory instead. A small manifest file,
created last, commits the write by listing the subdirectories that make up the table:

    planet_osm_track/rows-3f9a.../                base snapshot
    planet_osm_track/changes-77c0.../             upserts and deletes on top of the snapshot
    planet_osm_track/_versions/0000000002.json    manifest; the highest version is current

Each table supports one writer at a time. Files are never deleted, so readers of older versions are
unaffected; `superseded` lists the paths that a retention job may expire.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from trailspark.schemas import Table
from trailspark.sources.files import Files

DELETED = "_deleted"

# Each merge writes only a change batch. Once this many accumulate, they are compacted into one.
MAX_PENDING_MERGES = 16
# Compaction rewrites the whole table, sorted by key, only if the batches reach this fraction of its size in bytes.
COMPACTION_THRESHOLD = 0.25


class _Version(NamedTuple):
    number: int
    rows: str
    file_format: str
    schema: dict[str, Any]
    properties: dict[str, Any]
    keys: Sequence[str] = ()
    changes: Sequence[str] = ()


class TableFolder:
    """Reads and writes the tables stored under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = Files(spark, self.path)

    def read(self, table: Table | str) -> DataFrame:
        """Read the declared columns of a `Table`, which must all exist, or all columns if given a table name."""
        if isinstance(table, str):
            version = self._current(table)
            return (
                self._rows(table, version)
                if version
                else self.spark.read.parquet(self.location(table))
            )
        version = self._current(table.name)
        if version:
            df = self._rows(table.name, version)
            return df.select(*table.schema_among(df.columns).names)
        path = self._plain_location(table.name)
        return self.spark.read.schema(
            table.schema_among(self.spark.read.parquet(path).columns)
        ).parquet(path)

    def read_stream(self, table: Table, **options: str | int) -> DataFrame:
        """Read a plain Parquet table as a stream of its existing and newly arriving files."""
        path = self._plain_location(table.name)
        if not self._files.is_folder(path):
            # The file source accepts only directories and globs, so use a glob that matches just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            self.spark.readStream.schema(table.schema).options(**options).parquet(path)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame that reads the written data."""
        snapshot_dir = self._write(name, "rows", df, file_format, partition_by)
        current = self._current(name)
        version_number = current.number + 1 if current else 1
        version = _Version(
            version_number,
            snapshot_dir,
            file_format,
            df.schema.jsonValue(),
            dict(properties or {}),
        )
        self._commit(name, version)
        return self._rows(name, version)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert one row per key, or delete the key if the optional `DELETED` column is true.

        Keys must not be null. The merge is idempotent: reapplying the same changes yields the same rows.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        current = self._current(name)
        if current is None:
            self.replace(
                name, changes.filter(~col(DELETED)).drop(DELETED), properties=properties
            )
            return
        columns = StructType.fromJson(current.schema).names
        version = current._replace(
            number=current.number + 1,
            properties={**current.properties, **(properties or {})},
            keys=list(keys),
            changes=[
                *current.changes,
                self._write(name, "changes", changes.select(*columns, DELETED)),
            ],
        )
        if len(version.changes) < MAX_PENDING_MERGES:
            self._commit(name, version)
        elif self._size(name, *version.changes) < COMPACTION_THRESHOLD * self._size(
            name, version.rows
        ):
            compacted_dir = self._write(
                name, "changes", self._latest_changes(name, version).orderBy(*keys)
            )
            self._commit(name, version._replace(changes=[compacted_dir]))
        else:
            self.replace(
                name,
                self._rows(name, version).orderBy(*keys),
                properties=version.properties,
            )

    def with_merges(self, name: str, base_df: DataFrame) -> DataFrame:
        """Apply all pending merges to `base_df`, a subset of the base snapshot at the table's `location`."""
        return self._merged(name, self._current(name), base_df)

    def is_published(self, name: str) -> bool:
        """Return whether the table has at least one committed version."""
        return self._current(name) is not None

    def properties(self, name: str) -> dict[str, Any]:
        """Return the properties recorded by the table's writer, or an empty dict if there is no such table."""
        version = self._current(name)
        return version.properties if version else {}

    def location(self, name: str) -> str:
        """Return the directory of the last `replace`. It excludes later merges; `exports.export` includes them."""
        version = self._current(name)
        return (
            f"{self.path}/{name}/{version.rows}"
            if version
            else self._plain_location(name)
        )

    def unused_path(self, name: str) -> str:
        """Return a unique path under `name` for a non-table artifact, such as a model."""
        return f"{self.path}/{name}/{uuid.uuid4().hex}"

    def superseded(self, name: str) -> list[str]:
        """List the subdirectories left by older versions and aborted runs. Do not call during a write."""
        version = self._current(name)
        if version is None:
            return []
        table_dir = f"{self.path}/{name}"
        data_dirs = (
            subdir
            for subdir in self._files.names(table_dir)
            if subdir.startswith(("rows-", "changes-"))
        )
        return [
            f"{table_dir}/{subdir}"
            for subdir in data_dirs
            if subdir not in (version.rows, *version.changes)
        ]

    def fingerprint(self, tables: Sequence[Table | str], *parameters: object) -> str:
        """Return a hash that changes when any table file or parameter changes. Only metadata is read."""
        names = (table if isinstance(table, str) else table.name for table in tables)
        versions = {name: self._current(name) for name in names}
        plain_paths = [
            self._plain_location(name)
            for name, version in versions.items()
            if version is None
        ]
        files_hash = None
        if plain_paths:
            files_df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(plain_paths)
            )
            files_hash = files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        return hashlib.sha256(
            repr((versions, files_hash, parameters)).encode()
        ).hexdigest()

    def _plain_location(self, name: str) -> str:
        for path in (f"{self.path}/{name}.parquet", f"{self.path}/{name}"):
            if self._files.exists(path):
                return path
        raise FileNotFoundError(f"There is no table {name} in {self.path}.")

    def _write(
        self,
        name: str,
        kind: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        subdir = f"{kind}-{uuid.uuid4().hex}"
        df.write.save(
            f"{self.path}/{name}/{subdir}",
            format=file_format,
            partitionBy=list(partition_by) or None,
        )
        return subdir

    def _size(self, name: str, *parts: str) -> int:
        return sum(self._files.size(f"{self.path}/{name}/{subdir}") for subdir in parts)

    def _commit(self, name: str, version: _Version) -> None:
        path = f"{self.path}/{name}/_versions/{version.number:010d}.json"
        self._files.create_text(path, json.dumps(version._asdict()))

    def _current(self, name: str) -> _Version | None:
        manifest_path = self._files.last_match(f"{self.path}/{name}/_versions/*.json")
        return (
            _Version(**json.loads(self._files.read_text(manifest_path)))
            if manifest_path
            else None
        )

    def _rows(self, name: str, version: _Version) -> DataFrame:
        path = f"{self.path}/{name}/{version.rows}"
        schema = StructType.fromJson(version.schema)
        return self._merged(
            name,
            version,
            self.spark.read.load(path, format=version.file_format, schema=schema),
        )

    def _merged(self, name: str, version: _Version, base_df: DataFrame) -> DataFrame:
        if not version.changes:
            return base_df
        latest_changes_df = self._latest_changes(name, version)
        unchanged_df = base_df.join(
            latest_changes_df, list(version.keys), "left_anti"
        ).select(*base_df.columns)
        return unchanged_df.unionByName(
            latest_changes_df.filter(~col(DELETED)).select(*base_df.columns)
        )

    def _latest_changes(self, name: str, version: _Version) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        schema = StructType.fromJson(version.schema).add(DELETED, "boolean")
        batches = [
            self.spark.read.schema(schema).parquet(f"{self.path}/{name}/{subdir}")
            for subdir in version.changes
        ]
        if len(batches) == 1:
            return batches[0]
        changes = reduce(
            DataFrame.union,
            (batch.withColumn("_order", lit(i)) for i, batch in enumerate(batches)),
        )
        latest_row = max_by(struct(*schema.names), "_order").alias("_row")
        return changes.groupBy(*version.keys).agg(latest_row).select("_row.*")
