"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trailspark.functions.geometry import n_items
from trailspark.plans.trails import TRACKS, export_tracks
from trailspark.queries import get_output_folder
from trailspark.queries.extraction import build_full_report
from trailspark.schemas import DEM
from trailspark.sources.folder import TableFolder
from trailspark.streaming import edits, mosaic, requests


def _run_stream_to_completion(
    start: Callable[[TableFolder, TableFolder], StreamingQuery],
    table: str,
    spark: SparkSession,
    folder: str,
    output: str | None,
) -> DataFrame:
    target = get_output_folder(spark, output)
    start(TableFolder(spark, folder), target).awaitTermination()
    return target.read(table)


def stream_element_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the latest state of each element in the change feed."""
    return _run_stream_to_completion(
        edits.follow_element_state, edits.ELEMENT_STATE, spark, folder, output
    ).select(
        "element_type",
        "element_id",
        "change_id",
        "version",
        (col("change_type") == "delete").alias("deleted"),
        "edited_at",
        "lon",
        "lat",
        n_items("tags").alias("n_tags"),
        "n_changes",
    )


def stream_track_candidates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the edited ways and routes that currently qualify as trails, with normalised colours."""
    return _run_stream_to_completion(
        edits.follow_track_candidates, edits.LIVE_CANDIDATES, spark, folder, output
    )


def stream_trail_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the extract's full trail table from the change feed and export it once the stream has caught up."""
    target = get_output_folder(spark, output)
    _run_stream_to_completion(edits.follow_tracks, TRACKS, spark, folder, target.path)
    return build_full_report(export_tracks(target, target))


def stream_expired_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the 1 km tiles invalidated by the change feed."""
    return _run_stream_to_completion(
        edits.follow_expired_tiles, edits.EXPIRED_TILES.name, spark, folder, output
    )


def stream_route_edits_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate edits to each route's ways by day, to help maintainers detect breaking changes."""
    return _run_stream_to_completion(
        edits.follow_route_edits, edits.ROUTE_EDITS, spark, folder, output
    )


def stream_window_contours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate the contour rendering load from map requests by hour and layer."""
    return _run_stream_to_completion(
        requests.follow_contour_load, requests.CONTOUR_LOAD.name, spark, folder, output
    )


def stream_dem_mosaic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a DEM mosaic incrementally from sample tiles, with the number of source tiles per cell."""
    return _run_stream_to_completion(
        mosaic.follow_mosaic, DEM.name, spark, folder, output
    )
