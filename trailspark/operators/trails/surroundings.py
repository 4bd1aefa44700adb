"""Spatial analysis of trails against terrain, contours, points of interest and nature reserves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from trailspark.functions.geometry import distance
from trailspark.functions.markings import KCT_COLUMNS, collect_colours
from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.functions.tags import tag
from trailspark.operators.contours.styling import drawn_contours
from trailspark.operators.joins import join_lookup
from trailspark.operators.spatial.lines import count_crossings, nearest_line
from trailspark.operators.spatial.rings import length_in_rings
from trailspark.operators.terrain.grid import MAP_GRID, Grid, drape
from trailspark.operators.trails.extraction import get_track_pieces
from trailspark.operators.trails.network import build_sections
from trailspark.staging import stage_table, stage_tables

# Tag keys that identify a node as a point of interest, in priority order.
POI_KEYS = ("tourism", "amenity", "historic", "natural")

# Tag keys that identify a line as an obstacle to trails.
OBSTACLE_KEYS = ("waterway", "railway")

# Elevation differences below this are rounding noise on flat ground.
_MIN_STEP_M = 1e-6

# Tobler's hiking function: speed peaks at 100 m/min on a slight descent and decays exponentially on either side.
_TOP_SPEED = 100.0
_EASIEST_GRADE = -0.05
_SLOWDOWN = 3.5

# Maximum walkable grade. Steeper values indicate stairs or a data error.
MAX_GRADE = 1.0

# A way's length inside a reserve must exceed this for the way to be counted.
_MIN_INSIDE_LENGTH_M = 0.01


def _with_piece_id(pieces: DataFrame) -> DataFrame:
    """Add a surrogate key, `piece`, which is stable only after the rows are staged."""
    return pieces.withColumn("piece", monotonically_increasing_id())


def _compute_elevation_steps(
    pieces: DataFrame, dem: DataFrame, grid: Grid
) -> DataFrame:
    """Explode each piece's `way` into points with `elevation_m` and the `run` and `rise` from the previous point."""
    points = (
        stage_table(_with_piece_id(pieces), "pieces")
        .selectExpr("*", "posexplode(way) AS (pos, point)")
        .select(
            "*",
            "point.*",
            distance(expr("get(way, pos - 1)"), col("point")).alias("run"),
        )
        .drop("way", "point")
    )
    previous_elevation = lag("elevation_m").over(
        Window.partitionBy("piece").orderBy("pos")
    )
    return drape(points, dem, grid).withColumn(
        "rise", col("elevation_m") - previous_elevation
    )


def _sum_ascent(rise: Column) -> Column:
    """Sum the ascent in metres over rows from `_compute_elevation_steps`."""
    return F.sum(when(rise >= _MIN_STEP_M, rise).otherwise(0.0))


def _sum_walking_minutes(rise: Column, steepest_grade: float) -> Column:
    """Sum walking time over elevation steps using Tobler's hiking function (1993). Unknown slopes count as flat."""
    grade = coalesce(try_divide(rise, "run"), lit(0.0))
    clamped_grade = least(greatest(grade, lit(-steepest_grade)), lit(steepest_grade))
    return F.sum(
        col("run") / _TOP_SPEED * exp(_SLOWDOWN * F.abs(clamped_grade - _EASIEST_GRADE))
    )


def _sum_unknown_slope_length() -> Column:
    """Sum the length of the steps that have a null elevation at either endpoint."""
    return expr("sum(if(rise IS NULL, run, 0D)) AS unknown_m")


def compute_walking_times(
    tracks: DataFrame,
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    steepest_grade: float = MAX_GRADE,
) -> DataFrame:
    """Compute each trail way's forward and backward walking time in minutes, and its maximum grade.

    `unknown_m` is the length with unknown slope, timed as flat. For timing, grades are clamped to `steepest_grade`.
    """
    return (
        _compute_elevation_steps(get_track_pieces(tracks), dem, grid)
        .groupBy("osm_id")
        .agg(
            F.sum("run").alias("length_m"),
            _sum_unknown_slope_length(),
            _sum_walking_minutes(col("rise"), steepest_grade).alias("forward_min"),
            _sum_walking_minutes(-col("rise"), steepest_grade).alias("backward_min"),
            F.max(F.abs(try_divide("rise", "run"))).alias("max_grade"),
        )
    )


def compute_signpost_times(
    tracks: DataFrame,
    dem: DataFrame,
    grid: Grid = MAP_GRID,
    steepest_grade: float = MAX_GRADE,
) -> DataFrame:
    """Compute the destination, distance and walking time of each trail section leaving a junction or dead end.

    Isolated loops have no junction or dead end, so they produce no rows. See `compute_walking_times` for
    `unknown_m` and `steepest_grade`.
    """
    coordinates = struct("x", "y")
    sort_key = struct("part", "pos")
    first_point = min_by(coordinates, sort_key)
    last_point = max_by(coordinates, sort_key)

    def aggregate_direction(start: Column, end: Column, rise: Column) -> Column:
        endpoints = (
            point[axis].alias(f"{name}_{axis}")
            for name, point in (("from", start), ("to", end))
            for axis in "xy"
        )
        return struct(
            *endpoints,
            _sum_ascent(rise).alias("ascent_m"),
            _sum_walking_minutes(rise, steepest_grade).alias("minutes"),
        )

    return (
        _compute_elevation_steps(
            build_sections(tracks)
            .filter("NOT closed")
            .select("line_id", "part", "way", *KCT_COLUMNS),
            dem,
            grid,
        )
        .groupBy("line_id")
        .agg(
            array(
                aggregate_direction(first_point, last_point, col("rise")),
                aggregate_direction(last_point, first_point, -col("rise")),
            ).alias("walks"),
            F.sum("run").alias("length_m"),
            _sum_unknown_slope_length(),
            collect_colours().alias("colours"),
        )
        .select(inline("walks"), "length_m", "unknown_m", "colours")
    )


def compute_climbs(
    tracks: DataFrame, dem: DataFrame, grid: Grid = MAP_GRID
) -> DataFrame:
    """Compute each trail way's ascent, descent and elevation range by sampling the DEM at its points."""
    return (
        _compute_elevation_steps(get_track_pieces(tracks), dem, grid)
        .groupBy("osm_id")
        .agg(
            count("*").alias("n_points"),
            count_if(isnull("elevation_m")).alias("n_unknown"),
            _sum_ascent(col("rise")).alias("ascent_m"),
            _sum_ascent(-col("rise")).alias("descent_m"),
            F.min("elevation_m").alias("min_m"),
            F.max("elevation_m").alias("max_m"),
        )
    )


def find_unbridged_crossings(
    tracks: DataFrame, lines: DataFrame, ways: DataFrame
) -> DataFrame:
    """Find trail ways that cross a waterway or railway with no bridge, tunnel or ford on either, and no shared point.

    `lines` is the imported line table, with one row per way. Fords are not rendered, so only the raw
    `ways` have that tag. A ford mapped as a node counts as a shared point.
    """
    fords = ways.filter(tag("ford") != "no").select(col("id").alias("osm_id"))
    at_grade_lines = lines.filter(
        "coalesce(bridge, 'no') = 'no' AND coalesce(tunnel, 'no') = 'no'"
    )
    at_grade_lines = at_grade_lines.join(fords, "osm_id", "left_anti")
    obstacle_tag = coalesce(*(concat(lit(f"{key}="), key) for key in OBSTACLE_KEYS))
    trails, obstacles = stage_tables(
        trails=at_grade_lines.join(tracks, "osm_id", "left_semi").select(
            "osm_id", "way"
        ),
        obstacles=at_grade_lines.filter(obstacle_tag.isNotNull()).select(
            col("osm_id").alias("obstacle_id"), obstacle_tag.alias("obstacle"), "way"
        ),
    )
    return count_crossings(trails, obstacles, eligible=expr("osm_id != obstacle_id"))


def count_contour_crossings(tracks: DataFrame, contours: DataFrame) -> DataFrame:
    """Return each trail way's crossing count, number of rendered contours crossed, and their elevation range."""
    distinct_contours = (
        drawn_contours(contours)
        .groupBy("rounded_height", col("the_geom").alias("way"))
        .agg(F.min("gid").alias("gid"), count("*").alias("copies"))
    )
    pieces, distinct_contours = stage_tables(
        track_pieces=_with_piece_id(get_track_pieces(tracks)),
        contour_shapes=distinct_contours,
    )
    return (
        count_crossings(pieces, distinct_contours)
        .groupBy("osm_id", "gid", "rounded_height", "copies")
        .agg(expr("sum(n_crossings * copies) AS n_crossings"))
        .unionByName(
            pieces.selectExpr("osm_id", "0L AS n_crossings", "0L AS copies"),
            allowMissingColumns=True,
        )
        .groupBy("osm_id")
        .agg(
            F.sum("n_crossings").alias("n_crossings"),
            F.sum("copies").alias("n_contours"),
            F.min("rounded_height").alias("min_height"),
            F.max("rounded_height").alias("max_height"),
        )
    )


def find_points_of_interest(
    tracks: DataFrame,
    nodes: DataFrame,
    radius: float = 100.0,
    projection: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """Match points of interest (huts, springs, viewpoints, etc.) to the nearest trail within `radius`."""
    kind = coalesce(*(concat(lit(f"{key}="), tag(key)) for key in POI_KEYS))
    pois = nodes.select(
        col("id").alias("node_id"), kind.alias("kind"), "lon", "lat"
    ).filter("kind IS NOT NULL")
    # Deduplicate ways by geometry before the spatial join, since ties always resolve to the smallest id.
    pois, distinct_tracks = stage_tables(
        sights=project_coordinates(pois.distinct(), projection).drop("lon", "lat"),
        track_shapes=tracks.groupBy("way").agg(F.min("osm_id").alias("line_id")),
    )
    return nearest_line(pois, distinct_tracks, radius).selectExpr(
        "node_id", "kind", "line_id AS osm_id", "distance_m"
    )


def compute_length_in_reserves(tracks: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute the count and length in metres of trail ways inside each nature reserve in the imported `polygons`."""
    reserves = polygons.filter("leisure = 'nature_reserve'").selectExpr(
        "osm_id AS reserve_id", "name", "way AS ring"
    )
    reserves, pieces = stage_tables(
        reserves=reserves, track_pieces=get_track_pieces(tracks)
    )
    # Deduplicate rings so that each geometry is measured once.
    rings = reserves.groupBy("ring").agg(F.min("reserve_id").alias("ring_id"))
    ring_totals = (
        length_in_rings(pieces, rings)
        .groupBy("ring_id")
        .agg(
            count_if(col("length_m") > _MIN_INSIDE_LENGTH_M).alias("n_ways"),
            F.sum("length_m").alias("length_m"),
        )
    )
    reserve_totals = join_lookup(
        reserves, rings.join(ring_totals, "ring_id"), "ring", "left"
    )
    return reserve_totals.select("reserve_id", "name", "n_ways", "length_m").fillna(
        0, ["n_ways", "length_m"]
    )
