"""Helpers for partitioning data and running independent Spark actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")
Arrays = Mapping[str, np.ndarray]

ROWS_PER_TASK_SETTING = "spark.trailspark.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def compute_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for each partition of `df` to fit in memory. Triggers a count."""
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(1, math.ceil(df.count() / rows_per_task))


def partition_by_range(
    df: DataFrame, num_partitions: int, *sort_keys: Column | str
) -> DataFrame:
    """Range-partition `df` by `sort_keys`. For a single partition, coalesce to avoid sampling and a shuffle."""
    return (
        df.coalesce(1)
        if num_partitions == 1
        else df.repartitionByRange(num_partitions, *sort_keys)
    )


def as_arrays(table: pa.Table) -> Arrays:
    return {name: table[name].to_numpy() for name in table.column_names}


def map_partitions(
    df: DataFrame, func: Callable[[Arrays], Mapping], schema: str
) -> DataFrame:
    """Call `func` once on the column arrays of each non-empty partition. Size partitions with `compute_task_count`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from pa.table(
                func(as_arrays(pa.Table.from_batches(partition_batches)))
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, so expensive per-row work uses every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a fan-out. The explicit count stops AQE from coalescing the small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
