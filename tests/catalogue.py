"""Expected results for the built-in queries, from reference SQL or brute-force implementations."""

from __future__ import annotations

import inspect
from pathlib import Path

from duckdb import DuckDBPyConnection

from tests import brute_force
from tests.support import run_reference_sql
from trailspark.queries.catalogue import QUERIES

SQL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]
EXACT_QUERIES = SQL_QUERIES + BRUTE_FORCE_QUERIES


def expected_rows(duck: DuckDBPyConnection, name: str) -> list[dict]:
    return (
        run_reference_sql(duck, name)
        if name in SQL_QUERIES
        else getattr(brute_force, name)(duck)
    )
