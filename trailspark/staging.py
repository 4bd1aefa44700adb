"""Stage intermediate tables in the cluster's shared storage.

Staging truncates lineage, survives executor loss, and gives the optimizer accurate size statistics. Jobs stage
a DataFrame when it is read more than once, is used in an iterative algorithm, or contains generated IDs.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from trailspark.parallel import run_concurrently
from trailspark.sources.files import Files

_staged_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "staged", default=None
)


def get_staging_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    return _get_local_staging_dir()


@cache
def _get_local_staging_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="trailspark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def make_staging_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/trailspark/{name}-{uuid.uuid4().hex}"


def stage_table(
    rows: DataFrame,
    name: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize `rows` as Parquet in the staging directory and read it back, using `spark` if provided."""
    spark = spark or rows.sparkSession
    path = make_staging_path(spark, name)
    if (tracked_paths := _staged_paths.get()) is not None:
        tracked_paths.append((spark, path))
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def stage_tables(**tables: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently with `stage_table`."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(stage_table, df, name) for name, df in tables.items())
    )


@contextmanager
def temporary_staging() -> Iterator[None]:
    """On exit, delete the tables that `stage_table` wrote within the block or decorated function."""
    tracked_paths: list[tuple[SparkSession, str]] = []
    token = _staged_paths.set(tracked_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for spark, path in tracked_paths:
            Files(spark, path).remove(path)
