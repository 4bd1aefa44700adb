"""File exports to a stable path, for renderers, web maps and other tools."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailspark.sources.files import Files


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces `path` on success. If the block fails, `path` is unchanged.

    Nothing is deleted: the previous contents move to a sibling `_exports` directory for a retention job to expire.
    """
    fs = Files(spark, path)
    parent, _, name = path.rpartition("/")
    run_dir = f"{parent}/_exports/{name}-{uuid.uuid4().hex}"
    yield f"{run_dir}/draft"
    if has_previous := fs.exists(path):
        fs.move(path, f"{run_dir}/previous")
    try:
        fs.move(f"{run_dir}/draft", path)
    except BaseException:
        if has_previous:
            fs.move(f"{run_dir}/previous", path)
        raise


def export(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite `path` with `df` via a staging directory (see `replacing`), and return the data read back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.save(staging_path, format=file_format)
    return df.sparkSession.read.load(path, format=file_format, schema=df.schema)
