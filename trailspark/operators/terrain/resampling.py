"""Resample a lon/lat elevation raster to a projected grid using bilinear interpolation.

Averaging samples per cell leaves gaps when the target grid is finer than the source raster, and each gap
breaks the contours. Instead, each grid point is interpolated from its four surrounding samples. Each source
cell generates the grid points it contains, so the target grid is never shuffled, regardless of resolution.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    cos,
    cosh,
    explode,
    floor,
    hypot,
    radians,
    rint,
    sequence,
)

from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
    unproject_coordinates,
)
from trailspark.operators.terrain.grid import (
    CORNERS,
    POST_KEY,
    SAMPLE_NO_DATA,
    Grid,
    bilinear,
    neighbourhoods,
)
from trailspark.staging import stage_table

# Accounts for the Earth's flattening and for scale variation within a cell.
_SEARCH_RADIUS_MARGIN = 1.02

_MEASURED_POSITIONS = 10_000
# Maximum rounding error in a sample's position, as a fraction of the raster spacing.
_RASTER_TOLERANCE = 0.05


class Spacing(NamedTuple):
    """Raster sample spacing and origin (the lon/lat of a reference sample), in arc seconds."""

    lon: float
    lat: float
    lon_origin: float = 0.0
    lat_origin: float = 0.0


def measure_spacing(samples: DataFrame) -> Spacing:
    """Infer the raster spacing and origin from the samples.

    Each axis is estimated from its lowest distinct values, then validated against all samples.
    Raises `ValueError` if the samples are unevenly spaced or span fewer than two rows or columns.
    """
    steps, origins = [], []
    for axis in ("lon", "lat"):
        arc_seconds = stage_table(
            samples.select(F.round(col(axis) * 3600, 3).alias("at"))
            .dropna()
            .distinct(),
            "axis",
        )
        positions = np.array(
            [
                row.at
                for row in arc_seconds.orderBy("at")
                .limit(_MEASURED_POSITIONS)
                .collect()
            ]
        )
        if len(positions) < 2:
            raise ValueError(
                f"The height samples have fewer than two values of {axis}, so they span no raster."
            )
        deltas = np.diff(positions)
        step = round(
            float(
                deltas.sum()
                / np.rint(deltas / np.quantile(deltas, 0.5, method="lower")).sum()
            ),
            6,
        )
        raster_index = (col("at") - positions[0]) / step
        if not arc_seconds.filter(
            F.abs(raster_index - rint(raster_index)) > _RASTER_TOLERANCE
        ).isEmpty():
            raise ValueError(
                f"The height samples are not evenly spaced in {axis}. Average them onto cells instead."
            )
        steps.append(step)
        origins.append(float(positions[0]))
    return Spacing(*steps, *origins)


def resample_dem(
    samples: DataFrame,
    cell_size: float,
    projection: TransverseMercator = POLAND_1992,
    no_data: float = SAMPLE_NO_DATA,
) -> DataFrame:
    """Interpolate `elevation` at each point of `Grid(cell_size)` surrounded by four valid samples.

    The source raster is inferred by `measure_spacing`. Samples at the same raster position, such as on a
    shared tile edge, are averaged. The result is empty if there are no valid samples.
    """
    valid_samples = samples.filter(col("elevation") != no_data).dropna(
        subset=["lon", "lat"]
    )
    spacing = Spacing(1.0, 1.0) if valid_samples.isEmpty() else measure_spacing(samples)
    lon_step, lat_step, lon_origin, lat_origin = (
        arc_seconds / 3600 for arc_seconds in spacing
    )
    raster_col = (col("lon") - lon_origin) / lon_step
    raster_row = (col("lat") - lat_origin) / lat_step
    raster_keys = (
        rint(index).cast("int").alias(name)
        for name, index in zip(POST_KEY, (raster_col, raster_row))
    )
    raster = valid_samples.groupBy(*raster_keys).agg(
        avg("elevation").alias("elevation")
    )
    cells = (
        neighbourhoods(raster, CORNERS, Grid(no_data=None))
        .withColumnsRenamed({"grid_col": "west", "grid_row": "south"})
        .withColumn("lon", lon_origin + (col("west") + 0.5) * lon_step)
        .withColumn("lat", lat_origin + (col("south") + 0.5) * lat_step)
    )
    candidate_points = _posts_near(
        project_coordinates(cells, projection),
        lon_step,
        lat_step,
        cell_size,
        projection,
    )
    east_offset = raster_col - col("west")
    north_offset = raster_row - col("south")
    return (
        unproject_coordinates(candidate_points, projection)
        .filter((floor(east_offset) == 0) & (floor(north_offset) == 0))
        .select(*POST_KEY, bilinear(east_offset, north_offset).alias("elevation"))
    )


def _posts_near(
    centres: DataFrame,
    lon_step: float,
    lat_step: float,
    cell_size: float,
    projection: TransverseMercator,
) -> DataFrame:
    """Explode each raster cell into the grid points it may contain, setting `x` and `y` to their coordinates."""
    radius = projection.metres_per_radian
    half_diagonal = (
        hypot(math.radians(lon_step) * cos(radians("lat")), math.radians(lat_step)) / 2
    )
    local_scale = cosh((col("x") - projection.false_easting) / radius)
    grid_points = centres.withColumn(
        "reach", half_diagonal * local_scale * (radius * _SEARCH_RADIUS_MARGIN)
    )
    for name, axis in zip(POST_KEY, "xy"):
        min_idx = ceil((col(axis) - col("reach")) / cell_size).cast("int")
        max_idx = floor((col(axis) + col("reach")) / cell_size).cast("int")
        grid_points = grid_points.filter(min_idx <= max_idx).withColumn(
            name, explode(sequence(min_idx, max_idx))
        )
    return grid_points.withColumns(
        {axis: col(name) * float(cell_size) for name, axis in zip(POST_KEY, "xy")}
    )
