"""Queries on digital elevation models (DEMs), elevation samples and peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailspark.functions.geometry import Box
from trailspark.operators.terrain import grid, peaks, prominence, relief
from trailspark.plans import terrain as jobs
from trailspark.queries import get_output_folder, read, read_grid
from trailspark.schemas import NODES, SAMPLES
from trailspark.sources.folder import TableFolder

# Bounding box in projected map coordinates (metres).
MAP_AREA = Box(250_400, 200_300, 700_000, 650_000)


def prepare_dem(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a DEM at 100 m resolution from unprojected elevation samples."""
    return jobs.prepare_grid(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )


def warp_dem(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean sample elevation per 100 m cell without publishing the result."""
    return grid.warp_dem(read(spark, folder, SAMPLES))


def resample_dem(
    spark: SparkSession, folder: str, output: str | None = None, cell_size: float = 25.0
) -> DataFrame:
    """Publish an upsampled, gap-free DEM for smooth contours at large map scales."""
    return jobs.resample_grid(
        TableFolder(spark, folder), get_output_folder(spark, output), cell_size
    )


def crop_dem(
    spark: SparkSession, folder: str, output: str | None = None, area: Box = MAP_AREA
) -> DataFrame:
    """Write the DEM cropped to `area`, with nulls for missing elevations."""
    return jobs.crop_grid(
        TableFolder(spark, folder), get_output_folder(spark, output), area
    )


def fill_dem_voids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the void-filled DEM and return the fill result for each void cell."""
    filled_dem = jobs.fill_grid(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )
    return filled_dem.filter("fill_round IS NULL OR fill_round > 0").select(
        *grid.POST_KEY, "fill_round", "elevation"
    )


def dem_overviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write DEM overviews downsampled by factors of 2, 4, 8 and 16, for small map scales."""
    blocks = jobs.build_overviews(
        TableFolder(spark, folder), get_output_folder(spark, output)
    )
    return blocks.select(
        "factor", "block_col", "block_row", "n_posts", "mean_m", "min_m", "max_m"
    )


def dem_hillshade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute slope and hillshade, lit from the north-west, for the map's background layer."""
    return relief.hillshade(*read_grid(spark, folder))


def approx_elevation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate elevation quantiles per 25 km map sheet, for choosing hypsometric tints and contour intervals."""
    return relief.sheet_percentiles(*read_grid(spark, folder))


def dem_survey_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the differences between new elevation samples and the existing DEM, per tile."""
    return relief.sample_differences(
        read(spark, folder, SAMPLES), *read_grid(spark, folder)
    )


def summit_prominence(spark: SparkSession, folder: str) -> DataFrame:
    """Find summits in the DEM and compute their prominence, for selecting spot heights."""
    return prominence.summit_prominence(*read_grid(spark, folder))


def peak_height_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate tagged peak elevations against the DEM, to catch labels that contradict the contours."""
    return peaks.check_heights(
        peaks.mapped_peaks(read(spark, folder, NODES)), *read_grid(spark, folder)
    )


def peak_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mapped peak's distance to the nearest higher peak, to rank peaks for labelling."""
    return peaks.isolation(peaks.mapped_peaks(read(spark, folder, NODES)))
