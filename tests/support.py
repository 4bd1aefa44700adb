"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailspark.queries import render_definition_sql
from trailspark.schemas import Table
from trailspark.session import build_session

LINE_TYPE = "array<struct<x:double,y:double>>"
SAMPLE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(checkpoint_dir),
        # One test loses executors far more often than Spark's default stage retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("trailspark-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def open_tables(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    # DuckDB 2.0.0 can fail with an internal error in caching operators when tables are very small.
    connection.execute("SET enable_caching_operators = false")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    return connection.sql(query).to_arrow_table().to_pylist(maps_as_pydicts="strict")


def run_reference_sql(connection: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    """Run the library's named SQL definition in DuckDB and return the rows."""
    return run_sql(connection, render_definition_sql(name))


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist(maps_as_pydicts="strict")


def make_line(*points: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in points]


def to_coordinates(points: Sequence[Mapping]) -> list[tuple[float, float]]:
    return [(point["x"], point["y"]) for point in points]


def create_arrow_table(
    schema: Table | str, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(spark_schema.names) for row in records)
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_input_file(
    data_dir: Path, table: Table, rows: Iterable[Mapping | Sequence]
) -> str:
    """Append rows to an input table as a new Parquet file and return `data_dir` as a string."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(frame: DataFrame) -> int:
    """Return the number of files selected by the plan's first scan after partition pruning."""
    scan = frame._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-4,
) -> None:
    """Assert that the rows are equal as multisets. Floats may differ by `tolerance` (absolute) or 1e-9 (relative)."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])

    def group_by_non_float_values(rows: list[dict]) -> dict[tuple, list[tuple]]:
        groups = defaultdict(list)
        for row in rows:
            values = [row[name] for name in sorted(row)]
            group_key = tuple(
                float if isinstance(value, float) else value for value in values
            )
            groups[group_key].append(
                tuple(value for value in values if isinstance(value, float))
            )
        return groups

    def all_close(a: tuple, b: tuple) -> bool:
        return all(
            math.isclose(x, y, rel_tol=1e-9, abs_tol=tolerance) for x, y in zip(a, b)
        )

    actual_groups = group_by_non_float_values(actual)
    expected_groups = group_by_non_float_values(expected)
    unexpected, missing = [], []
    for key in actual_groups.keys() | expected_groups.keys():
        unmatched = sorted(expected_groups[key])
        for float_values in sorted(actual_groups[key]):
            match = next(
                (
                    candidate
                    for candidate in unmatched
                    if all_close(float_values, candidate)
                ),
                None,
            )
            if match is None:
                unexpected.append((key, float_values))
            else:
                unmatched.remove(match)
        missing += [(key, float_values) for float_values in unmatched]
    assert not unexpected and not missing, (
        f"columns {sorted((actual or expected)[0])}: {len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )
