"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from trailspark.queries import contours, extraction, maps, osm, streams, terrain, trails
from trailspark.sources.folder import TableFolder

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (extraction, trails, osm, terrain, contours, maps, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}


def describe_queries() -> str:
    """Format the name and docstring of every query, grouped by module."""
    name_width = max(map(len, QUERIES))
    queries_by_module = groupby(QUERIES.values(), inspect.getmodule)
    return "\n\n".join(
        "\n".join(
            [
                module.__doc__,
                *(
                    f"  {query.__name__:{name_width}}  {query.__doc__}"
                    for query in queries
                ),
            ]
        )
        for module, queries in queries_by_module
    )


def publish_report(
    name: str, source: TableFolder, target: TableFolder, file_format: str = "parquet"
) -> DataFrame:
    """Write a query's result to the table `reports/<name>`. Any tables the query publishes also go to `target`."""
    query = QUERIES[name]
    query_kwargs = (
        {"output": target.path}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return target.replace(
        f"reports/{name}",
        query(source.spark, source.path, **query_kwargs),
        file_format=file_format,
    )
