"""Incrementally build an elevation grid from a stream of sample tiles."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.operators.terrain.grid import (
    POST_KEY,
    SAMPLE_CELL_SIZE,
    Grid,
    samples_in_cells,
)
from trailspark.schemas import DEM, SAMPLES
from trailspark.sources.folder import TableFolder
from trailspark.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    AggregateTable,
    start_table_stream,
    read_matching_rows,
)

TILE_SUMS = AggregateTable(
    "dem_tile_sums", [*POST_KEY, "tile"], {"total": F.sum, "n_samples": F.sum}
)


def follow_mosaic(
    source: TableFolder,
    target: TableFolder,
    pace: TriggerConfig = AVAILABLE_NOW,
    projection: TransverseMercator = POLAND_1992,
    cell_size: float = SAMPLE_CELL_SIZE,
) -> StreamingQuery:
    """Maintain the target DEM with each cell's mean elevation and `n_tiles` over all samples so far.

    Each batch updates the stored sums per cell and tile, then recomputes only the affected cells. The
    stream is stateless, so its overhead does not grow with the grid, even at continental scale.
    """
    grid_properties = {
        "grid": asdict(Grid.of_cell_means(cell_size)),
        "srid": projection.srid,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = TILE_SUMS.add(target, batch_df, batch_id)
        cells = (
            read_matching_rows(target, TILE_SUMS.name, batch_totals, POST_KEY)
            .groupBy(*POST_KEY)
            .agg(
                expr("sum(total) / sum(n_samples) AS elevation"),
                F.sum("n_samples").alias("n_samples"),
                count("*").alias("n_tiles"),
            )
        )
        target.merge(DEM.name, cells, POST_KEY, properties=grid_properties)

    samples = samples_in_cells(pace.read(source, SAMPLES), projection, cell_size)
    increments = samples.selectExpr(
        *POST_KEY, "tile", "elevation AS total", "1L AS n_samples"
    )
    return start_table_stream(increments, target, DEM.name, process_batch, pace)
