from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.support import create_local_session, open_tables
from trailspark.parallel import ROWS_PER_TASK_SETTING
from trailspark.sources.folder import TableFolder


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset", default="sf0.01", help="the subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data(request: pytest.FixtureRequest) -> str:
    """Return the path to the folder of sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")))


@pytest.fixture(scope="session")
def duck(data: str) -> duckdb.DuckDBPyConnection:
    return open_tables(data)


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "target"))


@pytest.fixture
def database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows per task so a few hundred rows exercise the same multi-pass code path as billions would."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "60")
    yield
    spark.conf.unset(ROWS_PER_TASK_SETTING)
