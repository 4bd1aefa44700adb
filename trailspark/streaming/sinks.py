"""Sinks that write micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trailspark.operators.joins import join_lookup
from trailspark.schemas import Table
from trailspark.sources.folder import TableFolder
from trailspark.staging import stage_table, temporary_staging


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every `interval`, such as '1 minute', or by default process available data and stop.

    `batch_size` is the maximum input per micro-batch, in bytes. Remaining input is deferred to later batches.
    """

    interval: str | None = None
    batch_size: int = 64 * 2**30

    def read(self, source: TableFolder, table: Table) -> DataFrame:
        return source.read_stream(table, maxBytesPerTrigger=self.batch_size)


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column `key`, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated locally first.
    This limits skew: a heavily duplicated key does not overload the one task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start_table_stream(
    stream: DataFrame,
    target: TableFolder,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start the streaming query that maintains table `name`. The last batch may be replayed after a restart."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target.path}/_checkpoints/{name}")
        .trigger(**trigger_options)
        .foreachBatch(temporary_staging()(write_batch))
        .start()
    )


def start_upsert_stream(
    stream: DataFrame,
    target: TableFolder,
    name: str,
    keys: Sequence[str],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Upsert each batch's changed rows into the table. Upserts are idempotent, so batches are safe to replay."""
    return start_table_stream(
        stream,
        target,
        name,
        lambda batch_df, _batch_id: target.merge(name, batch_df, keys),
        trigger_config,
    )


def read_matching_rows(
    target: TableFolder, name: str, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match `staged_df` on `keys`.

    Tables are compacted in key order, so a range filter on the first key lets Parquet skip most of a large table.
    """
    min_key, max_key = (
        bound[0].as_py()
        for bound in staged_df.agg(F.min(keys[0]), F.max(keys[0])).toArrow()
    )
    rows_in_range = target.read(name).filter(col(keys[0]).between(min_key, max_key))
    return join_lookup(
        rows_in_range, staged_df.select(*keys).distinct(), keys, "left_semi"
    )


@dataclass(frozen=True)
class AggregateTable:
    """A stored table of running aggregates grouped by `keys`. `columns` maps each column to its aggregate function."""

    name: str
    keys: Sequence[str]
    columns: Mapping[str, Callable[[str], Column]]

    def of(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.columns.items())
        )

    def add(self, target: TableFolder, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate `batch_df`, merge it into the stored totals, and return the totals for this batch alone.

        The batch ID is committed atomically with the rows to prevent double counting on replay. An already
        committed batch is not merged again, but is still read because the stream needs that to advance its state.
        """
        last_batch_id = target.properties(self.name).get("last_batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"Table {self.name} ends at batch {last_batch_id}, but its stream is at {batch_id}."
            )
        updates = batch_totals = stage_table(
            self.of(batch_df), "batch_totals", target.spark
        )
        if batch_id > last_batch_id:
            if target.is_published(self.name):
                updates = self.of(
                    read_matching_rows(
                        target, self.name, batch_totals, self.keys
                    ).unionByName(batch_totals)
                )
            target.merge(
                self.name, updates, self.keys, properties={"last_batch": batch_id}
            )
        return batch_totals
