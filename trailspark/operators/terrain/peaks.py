"""Elevation tag validation and topographic isolation for mapped peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.functions.tags import tag, parse_elevation_tag
from trailspark.operators.spatial.nearest_higher import nearest_higher
from trailspark.operators.terrain.grid import MAP_GRID, Grid, drape_sparse


def mapped_peaks(
    nodes: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Return deduplicated peak nodes with `id`, `x`, `y`, the raw `ele` tag and its parsed value `ele_m`."""
    peaks = nodes.filter(tag("natural") == "peak").select(
        "id", "lon", "lat", tag("ele"), parse_elevation_tag().alias("ele_m")
    )
    return project_coordinates(peaks.distinct(), projection).drop("lon", "lat")


def check_heights(
    peaks: DataFrame, dem: DataFrame, grid: Grid = MAP_GRID, tolerance_m: float = 30.0
) -> DataFrame:
    """Validate the tagged elevations from `mapped_peaks` against the DEM elevation, `dem_m`."""
    return drape_sparse(peaks, dem, grid).selectExpr(
        "id",
        "ele_m",
        "elevation_m AS dem_m",
        f"""CASE
            WHEN ele IS NULL THEN 'no_ele'
            WHEN ele_m IS NULL THEN 'bad_ele'
            WHEN elevation_m IS NULL THEN 'no_dem'
            WHEN abs(ele_m - elevation_m) > {tolerance_m} THEN 'off'
            ELSE 'ok'
        END AS status""",
    )


def isolation(peaks: DataFrame) -> DataFrame:
    """Return the nearest higher peak and its distance for each row of `mapped_peaks` with a parsed elevation."""
    valid_peaks = peaks.filter("ele_m IS NOT NULL").selectExpr(
        "id", "x", "y", "ele_m AS height"
    )
    return nearest_higher(valid_peaks).selectExpr(
        "id", "height AS ele_m", "higher_id", "distance_m AS isolation_m"
    )
