"""DEM-derived products: hillshade, overviews, elevation percentiles and validation of other elevation data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    atan,
    avg,
    col,
    count,
    count_if,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    median,
    nullif,
    percentile_approx,
    sqrt,
    struct,
)

from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.operators.joins import join_lookup
from trailspark.operators.terrain.grid import (
    MAP_GRID,
    POST_KEY,
    SAMPLE_NO_DATA,
    Grid,
    drape,
    neighbourhoods,
    valid_posts,
)
from trailspark.staging import stage_table

OVERVIEW_FACTORS = (2, 4, 8, 16)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

_CROSS_STENCIL = {
    "centre": (0, 0),
    "east_m": (1, 0),
    "west_m": (-1, 0),
    "north_m": (0, 1),
    "south_m": (0, -1),
}

# The rank error of an approximate percentile is at most the sheet's post count divided by this value.
_PERCENTILE_ACCURACY = 2000


def hillshade(
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    azimuth: float = 315.0,
    altitude: float = 45.0,
) -> DataFrame:
    """Compute slope in degrees and brightness from 0 to 1 for each post with four valid neighbours.

    The light source is `azimuth` degrees clockwise from north and `altitude` degrees above the horizon.
    """
    light_horizontal = math.cos(math.radians(altitude))
    light_z = math.sin(math.radians(altitude))
    light_x = light_horizontal * math.sin(math.radians(azimuth))
    light_y = light_horizontal * math.cos(math.radians(azimuth))
    dz_dx, dz_dy = (
        expr(rise) / (2 * grid.cell_size)
        for rise in ("east_m - west_m", "north_m - south_m")
    )
    gradient_squared = dz_dx * dz_dx + dz_dy * dz_dy
    return neighbourhoods(dem, _CROSS_STENCIL, grid).select(
        *POST_KEY,
        degrees(atan(sqrt(gradient_squared))).alias("slope_deg"),
        greatest(
            (light_z - light_x * dz_dx - light_y * dz_dy) / sqrt(1 + gradient_squared),
            lit(0.0),
        ).alias("shade"),
    )


def overviews(
    dem: DataFrame, factors: Sequence[int] = OVERVIEW_FACTORS, grid: Grid = MAP_GRID
) -> DataFrame:
    """Downsample the DEM by each factor, returning the post count and mean, min and max elevation per block.

    All factors are rolled up from blocks of their greatest common divisor, so the posts are aggregated once.
    """
    base_factor = math.gcd(*factors)
    base_blocks = (
        valid_posts(dem, grid)
        .groupBy(*(floor(col(name) / base_factor).alias(name) for name in POST_KEY))
        .agg(
            *(
                expr(f"{function}(elevation) AS {function}_m")
                for function in ("count", "sum", "min", "max")
            )
        )
    )
    return (
        base_blocks.withColumn("factor", explode(lit(list(factors))))
        .groupBy(
            "factor",
            *(
                expr(
                    f"int(floor(grid_{axis} * {base_factor} / factor)) AS block_{axis}"
                )
                for axis in ("col", "row")
            ),
        )
        .agg(
            expr("sum(count_m) AS n_posts"),
            expr("sum(sum_m) / sum(count_m) AS mean_m"),
            expr("min(min_m) AS min_m"),
            expr("max(max_m) AS max_m"),
        )
    )


def sheet_percentiles(
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    sheet_posts: int = 500,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate elevation percentiles for each map sheet of `sheet_posts` by `sheet_posts` posts."""
    sheet_keys = [
        floor(col(name) / sheet_posts).cast("int").alias(f"sheet_{axis}")
        for name, axis in zip(POST_KEY, "xy")
    ]
    estimates = percentile_approx(
        "elevation", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        valid_posts(dem, grid)
        .groupBy(*sheet_keys)
        .agg(count("*").alias("n_posts"), estimates.alias("estimates"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
                "pct", "elevation"
            ),
        )
        .select("sheet_x", "sheet_y", "pct", "n_posts", "elevation")
    )


def sample_differences(
    samples: DataFrame,
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    spike_threshold_m: float = 50.0,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Compare elevation samples with the DEM, returning error metrics and void and spike counts per tile."""
    cleaned_samples = samples.withColumn(
        "elevation", nullif("elevation", lit(SAMPLE_NO_DATA))
    )
    return (
        drape(
            project_coordinates(cleaned_samples, projection).drop("lon", "lat"),
            dem,
            grid,
        )
        .withColumn("error", expr("abs(elevation - elevation_m)"))
        .groupBy("tile")
        .agg(
            count("*").alias("n_samples"),
            count_if(isnull("elevation")).alias("n_void"),
            count("error").alias("n_compared"),
            count_if(col("error") > spike_threshold_m).alias("n_spikes"),
            avg("error").alias("mean_abs_m"),
            expr("sqrt(avg(error * error)) AS rmse_m"),
        )
    )


def contour_differences(
    contours: DataFrame,
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    tolerance_m: float = 5.0,
    mad_multiplier: float = 6.0,
    district_size_m: float = 4000.0,
) -> DataFrame:
    """Compute the elevation error (contour minus DEM) for each non-empty contour line that has a height.

    Two surveys always differ, so each line is compared with the others in its square district. `is_off` flags
    outliers whose signed `mean_m` or `mean_abs_m` deviates from the district median by more than both
    `mad_multiplier` median absolute deviations (about four standard deviations by default) and `tolerance_m`
    (half a contour interval). Both metrics are quantised to decimetres to bound the median's memory use.
    """
    points = contours.filter("height IS NOT NULL").select(
        "gid", "height", inline("the_geom")
    )
    line_errors = (
        drape(points, dem, grid)
        .withColumn("error", expr("height - elevation_m"))
        .groupBy("gid", "height")
        .agg(
            count("error").alias("n_compared"),
            avg("error").alias("mean_m"),
            avg(F.abs("error")).alias("mean_abs_m"),
            struct(
                *(floor(F.min(axis) / district_size_m).alias(axis) for axis in "xy")
            ).alias("district"),
        )
    )
    line_errors = stage_table(line_errors, "contour_differences").selectExpr(
        "*",
        "floor(10 * mean_m + 1e-6) AS signed",
        "floor(10 * mean_abs_m + 1e-6) AS absolute",
    )
    district_medians = line_errors.groupBy("district").agg(
        median("signed").alias("_signed"), median("absolute").alias("_absolute")
    )
    line_errors = join_lookup(
        line_errors, district_medians, "district", "left"
    ).selectExpr(
        "*",
        "abs(signed - _signed) AS shifted",
        "abs(absolute - _absolute) AS scattered",
    )
    thresholds = (
        greatest(mad_multiplier * median(name), lit(10 * tolerance_m)).alias(f"_{name}")
        for name in ("shifted", "scattered")
    )
    return join_lookup(
        line_errors,
        line_errors.groupBy("district").agg(*thresholds),
        "district",
        "left",
    ).selectExpr(
        "gid",
        "height",
        "n_compared",
        "mean_m",
        "mean_abs_m",
        "_signed / 10 AS district_mean_m",
        "shifted > _shifted OR absolute - _absolute > _scattered AS is_off",
    )
