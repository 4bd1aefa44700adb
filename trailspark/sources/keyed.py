"""Tables sorted by key, so that lookups can skip files using each file's min/max key range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from trailspark.operators.joins import join_lookup
from trailspark.sources.folder import TableFolder
from trailspark.staging import stage_table


class KeyedFiles:
    """A min/max index over the Parquet files of `df`, which must be sorted by the integer column `key`.

    Only each file's min and max key are kept in memory, in addition to the file list Spark already holds.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        key_ranges = (
            df.dropna(subset=[key])
            .groupBy("_metadata.file_path")
            .agg(F.min(key), F.max(key))
            .collect()
        )
        self._rows, self._key = df, key
        self._files = sorted(
            (min_key, max_key, path) for path, min_key, max_key in key_ranges
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single-column `keys_df`."""
        keys_df = stage_table(
            keys_df.toDF(self._key).dropna().distinct(), "keys", self._rows.sparkSession
        )
        min_keys, max_keys = (
            np.array([file[i] for file in self._files], np.int64) for i in (0, 1)
        )

        @arrow_udf("first long, end long")
        def find_file_span(lookup_keys: pa.Array) -> pa.Array:
            bounds = [
                np.searchsorted(max_keys, lookup_keys, "left"),
                np.searchsorted(min_keys, lookup_keys, "right"),
            ]
            return pa.StructArray.from_arrays(bounds, ["first", "end"])

        df = self._rows
        if len(self._files) > 1:
            spans = (
                keys_df.select(find_file_span(self._key).alias("span"))
                .distinct()
                .collect()
            )
            paths = {
                path
                for (span,) in spans
                for *_, path in self._files[span.first : span.end]
            }
            df = df.filter(col("_metadata.file_path").isin(sorted(paths)))
        return join_lookup(df, keys_df, self._key, "left_semi")


class KeyedTable:
    """A published table that supports merges and lookups on the integer column `key`.

    The first lookup rewrites the table sorted by key, unless it is already sorted. Merges preserve the order.
    """

    def __init__(self, folder: TableFolder, name: str, key: str) -> None:
        self._folder = folder
        self._name = name
        self._key = key
        self._files: dict[str, KeyedFiles] = {}

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in the single-column `keys_df`."""
        folder = self._folder
        name = self._name
        key = self._key
        if (properties := folder.properties(name)).get("ordered_by") != key:
            folder.replace(
                name,
                folder.read(name).orderBy(key),
                properties=properties | {"ordered_by": key},
            )
        if (location := folder.location(name)) not in self._files:
            self._files = {
                location: KeyedFiles(folder.spark.read.parquet(location), key)
            }
        return folder.with_merges(name, self._files[location].lookup(keys_df)).join(
            keys_df.toDF(key), key, "left_semi"
        )
