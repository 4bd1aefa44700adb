"""Built-in queries. Each takes a SparkSession and a folder of input tables, and returns a flat DataFrame.

A query that wraps a job runs that job: it publishes the job's tables to `output` (by default a new
folder under `spark.checkpoint.dir`) and reports on what was written. Reports summarise geometry as
point counts, lengths and bounding boxes.

Each query has a `.sql` file of the same name next to its code that defines the same result in DuckDB SQL.
The SQL is written independently of the Spark code, and the tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trailspark.operators.terrain.grid import Grid
from trailspark.plans.terrain import read_grid_layout
from trailspark.schemas import DEM, Table
from trailspark.sources.folder import TableFolder
from trailspark.staging import make_staging_path


def read(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return TableFolder(spark, folder).read(table)


def read_grid(spark: SparkSession, folder: str) -> tuple[DataFrame, Grid]:
    """Read the DEM and its grid layout from a folder."""
    source = TableFolder(spark, folder)
    return source.read(DEM), read_grid_layout(source)


def get_output_folder(spark: SparkSession, output: str | None) -> TableFolder:
    return TableFolder(spark, output or make_staging_path(spark, "output"))


def render_definition_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `{{other}}` placeholder with `other.sql` as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_definition_sql(match[1])})",
        path.read_text(),
    )
