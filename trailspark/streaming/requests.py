"""Aggregate rendering load metrics from the stream of map requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from trailspark.functions.geometry import BOX_COLUMNS
from trailspark.operators.contours.styling import contours_in_windows
from trailspark.plans.stages import resume_or_build
from trailspark.schemas import CONTOURS, WINDOWS
from trailspark.sources.folder import TableFolder
from trailspark.sources.layout import covering_areas, read_area, replace_clustered
from trailspark.staging import stage_table
from trailspark.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    AggregateTable,
    deduplicate_stream,
    start_table_stream,
)

CONTOURS_BY_AREA = "contour_by_area"
CONTOUR_LOAD = AggregateTable(
    "contour_load_hourly",
    ["hour_start", "layer"],
    dict.fromkeys(("n_windows", "n_lines", "n_points"), F.sum),
)


def follow_contour_load(
    source: TableFolder, target: TableFolder, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain counts of rendered map windows, lines and points per UTC hour and contour layer.

    A spatially clustered copy of the contours is written to the target first, so batches read only requested regions.
    """

    def cluster_contours(properties: dict) -> DataFrame:
        return replace_clustered(
            target,
            CONTOURS_BY_AREA,
            source.read(CONTOURS),
            "the_geom",
            properties=properties,
        )

    resume_or_build(
        target, CONTOURS_BY_AREA, source.fingerprint([CONTOURS]), cluster_contours
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Identical viewports, such as the default view, are looked up once per hour and weighted by request count.
        viewports = batch_df.groupBy("hour_start", "map_scale", *BOX_COLUMNS).agg(
            F.min("window_id").alias("view_id"), count("*").alias("n_windows")
        )
        viewports = stage_table(viewports, "views", target.spark)
        candidate_contours = read_area(
            target, CONTOURS_BY_AREA, *covering_areas(viewports)
        ).select(*CONTOURS.schema.names)
        render_counts = (
            contours_in_windows(candidate_contours, viewports)
            .groupBy("hour_start", "layer", "view_id", "n_windows")
            .agg(
                expr("sum(n_windows) AS n_lines"),
                expr("sum(n_windows * n_points) AS n_points"),
            )
        )
        CONTOUR_LOAD.add(target, render_counts, batch_id)

    hour_start = expr(
        "timestamp_seconds(3600 * floor(unix_seconds(requested_at) / 3600))"
    )
    windows = deduplicate_stream(pace.read(source, WINDOWS), "window_id").withColumn(
        "hour_start", hour_start
    )
    return start_table_stream(windows, target, CONTOUR_LOAD.name, process_batch, pace)
