"""Jobs that prepare digital elevation model (DEM) grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame

from trailspark.functions.geometry import Box
from trailspark.functions.projection import POLAND_1992, TransverseMercator
from trailspark.operators.terrain import relief
from trailspark.operators.terrain.grid import (
    MAP_GRID,
    SAMPLE_CELL_SIZE,
    SAMPLE_NO_DATA,
    Grid,
    as_posts,
    crop_dem,
    warp_dem,
)
from trailspark.operators.terrain.resampling import resample_dem
from trailspark.operators.terrain.voids import fill_voids
from trailspark.schemas import DEM, SAMPLES
from trailspark.sources.delimited import read_xyz
from trailspark.sources.folder import TableFolder
from trailspark.sources.srtm import read_hgt_folder
from trailspark.staging import temporary_staging

OVERVIEWS = "dem_overviews"


def read_grid_layout(folder: TableFolder) -> Grid:
    """Read the grid layout from the DEM's table properties, defaulting to `MAP_GRID`."""
    grid_params = folder.properties(DEM.name).get("grid")
    return Grid(**grid_params) if grid_params else MAP_GRID


def _get_grid_properties(source: TableFolder) -> dict[str, Any]:
    """Return table properties for a DEM with the source's layout and SRID that stores missing elevations as null."""
    return {
        "grid": asdict(replace(read_grid_layout(source), no_data=None)),
        "srid": source.properties(DEM.name).get("srid"),
    }


def import_samples(tiles_path: str, target: TableFolder) -> DataFrame:
    """Overwrite the elevation samples table with data from a folder of SRTM tiles."""
    return target.replace(SAMPLES.name, read_hgt_folder(target.spark, tiles_path))


def import_grid(
    xyz_path: str,
    target: TableFolder,
    cell_size: float,
    no_data: float = SAMPLE_NO_DATA,
    srid: int = POLAND_1992.srid,
) -> DataFrame:
    """Overwrite the DEM from XYZ files without resampling. The files must already be in the map's projection."""
    cells = read_xyz(target.spark, xyz_path)
    if (first_cell := cells.first()) is None:
        raise FileNotFoundError(f"There are no heights in .xyz files under {xyz_path}.")
    grid = Grid(cell_size, first_cell.x % cell_size, first_cell.y % cell_size, no_data)
    return target.replace(
        DEM.name, as_posts(cells, grid), properties={"grid": asdict(grid), "srid": srid}
    )


def prepare_grid(
    source: TableFolder,
    target: TableFolder,
    projection: TransverseMercator = POLAND_1992,
    cell_size: float = SAMPLE_CELL_SIZE,
    no_data: float = SAMPLE_NO_DATA,
    properties: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite the DEM with the mean sample elevation per cell, recording its grid layout and SRID."""
    dem_properties = {
        "grid": asdict(Grid.of_cell_means(cell_size)),
        "srid": projection.srid,
        **(properties or {}),
    }
    return target.replace(
        DEM.name,
        warp_dem(source.read(SAMPLES), projection, cell_size, no_data),
        properties=dem_properties,
    )


@temporary_staging()
def resample_grid(
    source: TableFolder,
    target: TableFolder,
    cell_size: float,
    projection: TransverseMercator = POLAND_1992,
    no_data: float = SAMPLE_NO_DATA,
) -> DataFrame:
    """Overwrite the DEM with a grid interpolated from the elevation samples, possibly at a finer resolution."""
    dem_properties = {
        "grid": asdict(Grid(cell_size, no_data=None)),
        "srid": projection.srid,
    }
    resampled_dem = resample_dem(source.read(SAMPLES), cell_size, projection, no_data)
    return target.replace(DEM.name, resampled_dem, properties=dem_properties)


def crop_grid(source: TableFolder, target: TableFolder, bbox: Box) -> DataFrame:
    """Write the DEM cropped to `bbox`. The `offset_origin` property holds the coordinates of offset (0, 0)."""
    grid = read_grid_layout(source)
    index_bounds = grid.posts_in(bbox)
    origin = [
        grid.origin_x + index_bounds.xmin * grid.cell_size,
        grid.origin_y + index_bounds.ymin * grid.cell_size,
    ]
    dem_properties = {**_get_grid_properties(source), "offset_origin": origin}
    return target.replace(
        DEM.name, crop_dem(source.read(DEM), bbox, grid), properties=dem_properties
    )


@temporary_staging()
def fill_grid(source: TableFolder, target: TableFolder) -> DataFrame:
    """Write the full DEM with its voids filled."""
    filled_dem = fill_voids(source.read(DEM), read_grid_layout(source))
    return target.replace(DEM.name, filled_dem, properties=_get_grid_properties(source))


def build_overviews(
    source: TableFolder,
    target: TableFolder,
    factors: Sequence[int] = relief.OVERVIEW_FACTORS,
) -> DataFrame:
    """Write DEM overviews, partitioned by downsampling factor."""
    overviews = relief.overviews(source.read(DEM), factors, read_grid_layout(source))
    return target.replace(OVERVIEWS, overviews, partition_by=["factor"])
