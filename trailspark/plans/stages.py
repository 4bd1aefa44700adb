"""Support for resuming multi-stage jobs by skipping up-to-date stages."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from trailspark.sources.folder import TableFolder


def resume_or_build(
    target: TableFolder,
    name: str,
    fingerprint: str,
    build: Callable[[dict[str, Any]], DataFrame],
) -> DataFrame:
    """Return the table `name` if it was built from the same inputs and parameters; otherwise call `build`.

    `build` receives the table properties to publish. They are committed atomically with the data,
    so a stage is marked as finished if and only if its table is complete.
    """
    if target.properties(name).get("built_from") == fingerprint:
        return target.read(name)
    return build({"built_from": fingerprint})
