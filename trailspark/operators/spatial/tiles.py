"""Split lines at square tile boundaries, row by row and therefore without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.geometry import line_length, point, position_along, segments

TILE_SIZE = 1000.0

# Lengths up to this threshold are slivers, where a line only touches the corner of a tile.
_SLIVER_M = 0.001


def tile_of(x: Column, y: Column, tile_size: Column | float) -> Column:
    """Return a struct of `tile_x` and `tile_y`. Boundary points are assigned to the tile to the east or north."""
    return struct(
        floor(x / tile_size).alias("tile_x"), floor(y / tile_size).alias("tile_y")
    )


def cut_into_tiles(
    lines: DataFrame, geometry: str, tile_size: float = TILE_SIZE
) -> DataFrame:
    """Return one row per contiguous part of `geometry` in a tile, with `tile_x`, `tile_y` and `length_m`."""
    other_columns = [column for column in lines.columns if column != geometry]

    # With a vertex inserted at every boundary crossing, each segment's midpoint determines its tile.
    segment_points = transform(
        segments(geometry), lambda segment: _points_after_start(segment, tile_size)
    )
    points = concat(F.slice(geometry, 1, 1), flatten(segment_points))
    tiles = transform(
        segments("_points"),
        lambda segment: tile_of(*position_along(segment, lit(0.5)), tile_size),
    )
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines.filter(size(geometry) >= 2), _points=points),
        _tiles=tiles,
    )

    breaks_sql = "filter(sequence(0, size(_tiles)), i -> NOT get(_tiles, i) <=> get(_tiles, i - 1))"
    parts_sql = f"""transform(slice(_breaks, 2, size(_breaks)), (last, i) -> struct(
        _tiles[_breaks[i]] AS _tile,
        slice(_points, _breaks[i] + 1, last - _breaks[i] + 1) AS {geometry}
    ))"""
    df = with_columns_evaluated_once(df, _breaks=expr(breaks_sql)).select(
        *other_columns, inline(expr(parts_sql))
    )
    df = with_columns_evaluated_once(
        df.select("_tile.*", *other_columns, geometry), length_m=line_length(geometry)
    )
    return df.filter("length_m > 0")


def length_per_tile(tiled_lines: DataFrame, *keys: str) -> DataFrame:
    """Sum `length_m` from `cut_into_tiles` by tile and `keys`, excluding slivers."""
    totals = tiled_lines.groupBy("tile_x", "tile_y", *keys).agg(
        F.sum("length_m").alias("length_m")
    )
    return totals.filter(col("length_m") > _SLIVER_M)


def _points_after_start(segment: Column, tile_size: float) -> Column:
    """Return a segment's tile boundary crossings in order, followed by its end point."""
    end = array(point(segment["x1"], segment["y1"]))
    first_tile, last_tile = (
        tile_of(segment[f"x{i}"], segment[f"y{i}"], tile_size) for i in (0, 1)
    )
    crossings = sort_array(
        concat(*(_crossings(segment, axis, tile_size) for axis in "xy"))
    )
    return when(first_tile == last_tile, end).otherwise(concat(crossings["point"], end))


def _crossings(segment: Column, axis: str, tile_size: float) -> Column:
    """Return the `fraction` and `point` of each tile boundary crossing on one axis, excluding the endpoints."""
    start = segment[f"{axis}0"]
    end = segment[f"{axis}1"]

    def compute_crossing(boundary: Column) -> Column:
        fraction = (boundary - start) / (end - start)
        x, y = position_along(segment, fraction)
        snapped_point = point(boundary, y) if axis == "x" else point(x, boundary)
        return struct(fraction.alias("fraction"), snapped_point.alias("point"))

    boundaries = transform(
        sequence(floor(start / tile_size), floor(end / tile_size)),
        lambda tile: tile * float(tile_size),
    )
    crossed_boundaries = F.filter(
        boundaries,
        lambda boundary: (least(start, end) < boundary)
        & (boundary < greatest(start, end)),
    )
    return transform(crossed_boundaries, compute_crossing)
