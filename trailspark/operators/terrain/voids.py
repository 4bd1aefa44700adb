"""Fill DEM voids iteratively from their boundaries inward.

Each step fills every void adjacent to a known elevation with the mean of its known neighbours. Values
propagate one grid point per step, so a tile with a halo of n points can run n steps independently.
One shuffle therefore covers many steps, and only the voids and their current boundary are processed.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from trailspark.operators.joins import join_lookup
from trailspark.operators.terrain.grid import (
    MAP_GRID,
    POST_KEY,
    Grid,
    in_tiles,
    valid_posts,
)
from trailspark.parallel import as_arrays
from trailspark.staging import stage_table

_SCHEMA = "grid_col int, grid_row int, elevation double, fill_round int"


def fill_voids(
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    tile_size: int = 256,
    steps_per_pass: int = 32,
) -> DataFrame:
    """Return the distinct grid points with voids filled. Points absent from `dem` are neither filled nor used.

    `fill_round` is 0 for measured points, otherwise the step in which the point was filled. Both
    `fill_round` and `elevation` are null for voids not connected to any known elevation.
    """
    voids = dem.filter(~grid.is_valid()).select(*POST_KEY).distinct()
    neighbour_keys = voids
    for name in POST_KEY:
        neighbour_keys = neighbour_keys.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    boundary = valid_posts(
        join_lookup(dem, neighbour_keys.distinct(), POST_KEY, "left_semi"), grid
    )
    active_points = boundary.unionByName(voids, allowMissingColumns=True)

    results = [valid_posts(dem, grid).withColumn("fill_round", lit(0))]
    for steps_done in count(0, steps_per_pass):
        pass_result = stage_table(
            _run_fill_steps(active_points, tile_size, steps_done, steps_per_pass),
            "filled_voids",
        )
        # Only points filled in the last step can still have unfilled neighbours.
        is_new_boundary = F.col("fill_round") == steps_done + steps_per_pass
        if pass_result.filter(is_new_boundary).isEmpty():
            return reduce(DataFrame.unionByName, [*results, pass_result])
        results.append(pass_result.filter(isnotnull("fill_round")))
        active_points = pass_result.filter(is_new_boundary | isnull("fill_round")).drop(
            "fill_round"
        )


def _run_fill_steps(
    active_points: DataFrame, tile_size: int, steps_done: int, n_steps: int
) -> DataFrame:
    """Run `n_steps` more fill steps and return the points whose input elevation was null, filled or not."""
    padding = n_steps + 1
    width = tile_size + 2 * padding
    neighbour_offsets = np.array(
        [dy * width + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]
    )

    def fill_tile(tile_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        points = as_arrays(table)
        col, row = (
            points[name].astype(np.int64) - index.as_py() * tile_size
            for name, index in zip(POST_KEY, tile_key)
        )
        flat_indices = (row + padding) * width + col + padding
        elevations = np.full(width * width, np.nan)
        elevations[flat_indices] = points["elevation"]
        fill_rounds = np.zeros(width * width, np.int32)
        is_void = np.isnan(points["elevation"])
        pending_indices = flat_indices[is_void]
        for step in range(steps_done + 1, steps_done + n_steps + 1):
            neighbour_elevations = elevations[
                pending_indices[:, None] + neighbour_offsets
            ]
            is_fillable = ~np.isnan(neighbour_elevations).all(axis=1)
            if not is_fillable.any():
                break
            elevations[pending_indices[is_fillable]] = np.nanmean(
                neighbour_elevations[is_fillable], axis=1
            )
            fill_rounds[pending_indices[is_fillable]] = step
            pending_indices = pending_indices[~is_fillable]

        is_tile_void = (
            is_void & (np.minimum(col, row) >= 0) & (np.maximum(col, row) < tile_size)
        )
        is_unfilled = fill_rounds[flat_indices[is_tile_void]] == 0
        return pa.table(
            {
                **{name: points[name][is_tile_void] for name in POST_KEY},
                "elevation": pa.array(
                    elevations[flat_indices[is_tile_void]], mask=is_unfilled
                ),
                "fill_round": pa.array(
                    fill_rounds[flat_indices[is_tile_void]], mask=is_unfilled
                ),
            }
        )

    return (
        in_tiles(active_points, tile_size, n_steps)
        .groupBy("tile_col", "tile_row")
        .applyInArrow(fill_tile, _SCHEMA)
    )
