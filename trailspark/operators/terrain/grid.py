"""DEM grids stored as posts (rows of `grid_col`, `grid_row` and `elevation`). Identical posts are duplicates."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    format_string,
    isnotnull,
    raise_error,
    rint,
    when,
)

from trailspark.functions.geometry import Box
from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.operators.joins import join_lookup, prevent_broadcast
from trailspark.staging import stage_table

POST_KEY = ("grid_col", "grid_row")

# The NoData value of raw samples, and the cell size they are resampled to.
SAMPLE_NO_DATA = -32768
SAMPLE_CELL_SIZE = 100.0

# Coordinates stored as text are rounded, so they may deviate from their post by this fraction of a cell.
_POST_TOLERANCE = 0.01

# A cell's corner posts, as (east, north) offsets from the south-west post that serves as its key.
CORNERS = {"sw": (0, 0), "se": (1, 0), "ne": (1, 1), "nw": (0, 1)}


@dataclass(frozen=True)
class Grid:
    """A grid's cell size, origin and NoData value. Column indices increase eastward and row indices northward."""

    cell_size: float = 50.0
    origin_x: float = 0.0
    origin_y: float = 0.0
    no_data: float | None = -9999.0

    @classmethod
    def of_cell_means(cls, cell_size: float) -> Grid:
        """Return the grid produced by `warp_dem`, with each post at the centre of its cell."""
        return cls(cell_size, cell_size / 2, cell_size / 2, no_data=None)

    def posts_in(self, area: Box) -> Box:
        """Return the inclusive column and row bounds of the posts in `area`."""
        return Box(
            math.ceil((area.xmin - self.origin_x) / self.cell_size),
            math.ceil((area.ymin - self.origin_y) / self.cell_size),
            math.floor((area.xmax - self.origin_x) / self.cell_size),
            math.floor((area.ymax - self.origin_y) / self.cell_size),
        )

    def is_valid(self) -> Column:
        """Check that a post's `elevation` is neither null nor NoData."""
        is_not_null = isnotnull("elevation")
        return (
            is_not_null
            if self.no_data is None
            else is_not_null & (col("elevation") != self.no_data)
        )

    def fractional_post(self) -> dict[str, Column]:
        """Convert `x` and `y` to fractional column and row indices."""
        return {
            "grid_col": (col("x") - self.origin_x) / self.cell_size,
            "grid_row": (col("y") - self.origin_y) / self.cell_size,
        }


MAP_GRID = Grid()


def valid_posts(dem: DataFrame, grid: Grid = MAP_GRID) -> DataFrame:
    """Return the deduplicated posts that have a valid elevation."""
    return dem.filter(grid.is_valid()).select(*POST_KEY, "elevation").distinct()


def as_posts(points: DataFrame, grid: Grid) -> DataFrame:
    """Convert elevations at `x` and `y` to grid posts. An off-grid point fails the job."""
    off_grid_error = raise_error(
        format_string(f"%s %s is not on a grid of {grid.cell_size} m.", "x", "y")
    )

    def snap_to_grid(index: Column) -> Column:
        return (
            when(F.abs(index - rint(index)) < _POST_TOLERANCE, rint(index))
            .otherwise(off_grid_error)
            .cast("int")
        )

    return points.select(
        *(
            snap_to_grid(index).alias(name)
            for name, index in grid.fractional_post().items()
        ),
        "elevation",
    )


def crop_dem(dem: DataFrame, area: Box, grid: Grid = MAP_GRID) -> DataFrame:
    """Return the distinct posts in `area` with their offsets from its first post, replacing NoData with null."""
    first_col, first_row, last_col, last_row = grid.posts_in(area)
    return (
        dem.filter(
            col("grid_col").between(first_col, last_col)
            & col("grid_row").between(first_row, last_row)
        )
        .select(*POST_KEY, "elevation")
        .distinct()
        .select(
            *POST_KEY,
            (col("grid_col") - first_col).alias("col_offset"),
            (col("grid_row") - first_row).alias("row_offset"),
            when(grid.is_valid(), col("elevation")).alias("elevation"),
        )
    )


def samples_in_cells(
    samples: DataFrame,
    projection: TransverseMercator = POLAND_1992,
    cell_size: float = SAMPLE_CELL_SIZE,
    no_data: float = SAMPLE_NO_DATA,
) -> DataFrame:
    """Project the valid elevation samples and add the `grid_col` and `grid_row` of the containing cell."""
    projected = project_coordinates(
        samples.filter(col("elevation") != no_data), projection
    )
    return projected.withColumns(
        {
            name: floor(col(axis) / cell_size).cast("int")
            for name, axis in zip(POST_KEY, "xy")
        }
    )


def warp_dem(
    samples: DataFrame,
    projection: TransverseMercator = POLAND_1992,
    cell_size: float = SAMPLE_CELL_SIZE,
    no_data: float = SAMPLE_NO_DATA,
) -> DataFrame:
    """Project elevation samples and average them onto `Grid.of_cell_means`. Empty cells are omitted."""
    return (
        samples_in_cells(samples, projection, cell_size, no_data)
        .groupBy(*POST_KEY)
        .agg(avg("elevation").alias("elevation"), count("*").alias("n_samples"))
    )


def neighbourhoods(
    dem: DataFrame, stencil: Mapping[str, tuple[int, int]], grid: Grid = MAP_GRID
) -> DataFrame:
    """Return the elevation at each named (east, north) offset in `stencil`, for posts where all are valid.

    Each post is replicated to the neighbours that need it. This takes one aggregation instead of a join per
    offset: most of it happens map-side before the shuffle, and it also deduplicates the posts.
    """
    offsets_sql = ", ".join(
        f"{slot}, {east}, {north}"
        for slot, (east, north) in enumerate(stencil.values())
    )
    return (
        dem.filter(grid.is_valid())
        .selectExpr(
            *POST_KEY,
            "elevation",
            f"stack({len(stencil)}, {offsets_sql}) AS (slot, east, north)",
        )
        .groupBy(
            expr("grid_col - east AS grid_col"), expr("grid_row - north AS grid_row")
        )
        .agg(
            *(
                expr(f"max(if(slot = {slot}, elevation, NULL)) AS {name}")
                for slot, name in enumerate(stencil)
            )
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in stencil))
    )


def bilinear(east_fraction: Column, north_fraction: Column) -> Column:
    """Bilinearly interpolate the elevation between a cell's `CORNERS` at the given fractional offsets."""
    south_elevation = col("sw") + east_fraction * expr("se - sw")
    north_elevation = col("nw") + east_fraction * expr("ne - nw")
    return south_elevation + north_fraction * (north_elevation - south_elevation)


def drape(points: DataFrame, dem: DataFrame, grid: Grid = MAP_GRID) -> DataFrame:
    """Add `elevation_m`, bilinearly interpolated at `x` and `y`, or null if any corner of the cell has no data."""
    position = grid.fractional_post()
    keyed_points = points.withColumns(
        {name: floor(value).try_cast("int") for name, value in position.items()}
    )
    elevation = bilinear(*(position[name] - col(name) for name in POST_KEY))
    cells = prevent_broadcast(neighbourhoods(dem, CORNERS, grid))
    return join_lookup(keyed_points, cells, POST_KEY, "left").select(
        *points.columns, elevation.alias("elevation_m")
    )


def drape_sparse(points: DataFrame, dem: DataFrame, grid: Grid = MAP_GRID) -> DataFrame:
    """Filter the DEM to the posts around `points`, then `drape`. Use when there are far fewer points than posts."""
    points = stage_table(points, "points")
    required_posts = points
    for name, value in grid.fractional_post().items():
        lower_index = floor(value).try_cast("int")
        required_posts = required_posts.withColumn(
            name, explode(array(lower_index, lower_index + 1))
        )
    return drape(
        points,
        join_lookup(
            dem, required_posts.select(*POST_KEY).distinct(), POST_KEY, "left_semi"
        ),
        grid,
    )


def in_tiles(posts: DataFrame, tile_size: int, margin: int) -> DataFrame:
    """Add `tile_col` and `tile_row`, replicating each post to every tile that contains it when padded by `margin`."""
    for axis in ("col", "row"):
        first, last = (
            f"int(floor((grid_{axis} + {offset}L) / {tile_size}))"
            for offset in (-margin, margin)
        )
        posts = posts.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS tile_{axis}"
        )
    return posts
