"""Planar geometry functions for lines (arrays of `(x, y)` points) and their segments."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    expr,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from trailspark.functions.expressions import as_column, bind_once

BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Shoelace terms are rounded to multiples of this power of two, so that their sum is exact in any order.
_AREA_QUANTUM = 2.0**-24


class Box(NamedTuple):
    """An axis-aligned bounding box with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


def point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def n_items(collection: Column | str) -> Column:
    """Return the size of a line, array or map, or 0 if it is null."""
    return greatest(size(collection), lit(0))


def first_point(line: Column | str) -> Column:
    return get(line, 0)


def last_point(line: Column | str) -> Column:
    return try_element_at(line, lit(-1))


def _norm(dx: Column, dy: Column) -> Column:
    # `hypot` is several times slower because it guards against overflow, which map coordinates cannot cause.
    return sqrt(F.pow(dx, 2.0) + F.pow(dy, 2.0))


def distance(a: Column, b: Column) -> Column:
    return _norm(b["x"] - a["x"], b["y"] - a["y"])


def is_ring(line: Column | str) -> Column:
    """Check whether a line is closed and has at least four points."""
    return (n_items(line) >= 4) & (first_point(line) == last_point(line))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _sum_over_segments(
    line: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term(start, end)` over the segments of a line bound with `bind_once`. Return 0 if it has none."""
    total = aggregate(
        sequence(lit(1), size(line) - 1),
        lit(0.0),
        lambda acc, i: acc + term(line[i - 1], line[i]),
    )
    return when(size(line) >= 2, total).otherwise(0.0)


def segments(line: Column | str) -> Column:
    """Return a line's segments as an array of `(x0, y0, x1, y1)` structs."""
    n_segments = greatest(size(line) - 1, lit(0))
    starts = F.slice(line, 1, n_segments)
    ends = F.slice(line, 2, n_segments)
    return arrays_zip(
        starts["x"].alias("x0"),
        starts["y"].alias("y0"),
        ends["x"].alias("x1"),
        ends["y"].alias("y1"),
    )


def explode_segments(
    lines_df: DataFrame, geometry_col: str, name: str = "segment"
) -> DataFrame:
    """Explode lines into one row per segment, replacing `geometry_col` with `name` and its index `<name>_pos`.

    Unlike exploding `segments`, this builds no intermediate segment arrays.
    """
    start = f"{geometry_col}[{name}_pos]"
    end = f"{geometry_col}[{name}_pos + 1]"
    return (
        lines_df.filter(size(geometry_col) >= 2)
        .selectExpr(
            "*", f"explode(sequence(0, size({geometry_col}) - 2)) AS {name}_pos"
        )
        .selectExpr(
            "*",
            f"struct({start}.x AS x0, {start}.y AS y0, {end}.x AS x1, {end}.y AS y1) AS {name}",
        )
        .drop(geometry_col)
    )


def segment_length(segment: Column) -> Column:
    return _norm(segment["x1"] - segment["x0"], segment["y1"] - segment["y0"])


def line_length(line: Column | str) -> Column:
    """Return the planar length of a line, or 0 if it is null or has fewer than two points."""
    return bind_once(line, lambda points: _sum_over_segments(points, distance))


def measures(line: Column | str) -> list[Column]:
    """Return the `n_points` and `length_m` columns, which reports use in place of the geometry."""
    return [n_items(line).alias("n_points"), line_length(line).alias("length_m")]


def bounding_box(line: Column | str) -> dict[str, Column]:
    """Return a line's bounds, keyed by `BOX_COLUMNS`. They are null if the line has no points."""
    xs = as_column(line)["x"]
    ys = as_column(line)["y"]
    return dict(
        zip(BOX_COLUMNS, (array_min(xs), array_min(ys), array_max(xs), array_max(ys)))
    )


def segment_box(segment: Column) -> dict[str, Column]:
    xs = (segment["x0"], segment["x1"])
    ys = (segment["y0"], segment["y1"])
    return dict(
        zip(BOX_COLUMNS, (least(*xs), least(*ys), greatest(*xs), greatest(*ys)))
    )


def box_around(x: Column, y: Column, radius: float = 0.0) -> dict[str, Column]:
    return dict(zip(BOX_COLUMNS, (x - radius, y - radius, x + radius, y + radius)))


def enclosing_box() -> list[Column]:
    """Return aggregate expressions for the `BOX_COLUMNS` that enclose all boxes in a group."""
    return [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.min, F.min, F.max, F.max), BOX_COLUMNS)
    ]


def signed_area(ring: Column | str) -> Column:
    """Compute a ring's signed area with the shoelace formula. Anticlockwise rings are positive.

    Coordinates are taken relative to the ring's south-west corner to keep the products small. The
    magnitude is bit-identical for any orientation and starting point, so equal rings have equal areas.
    """

    def sum_quantised_terms(bound: Column) -> Column:
        x, y = bound["x"], bound["y"]

        def shoelace_term(start: Column, end: Column) -> Column:
            return rint(
                ((start["x"] - x) * (end["y"] - y) - (end["x"] - x) * (start["y"] - y))
                / _AREA_QUANTUM
            )

        return bind_once(
            bound["ring"], lambda points: _sum_over_segments(points, shoelace_term)
        )

    box = bounding_box(ring)
    ring_with_origin = struct(
        as_column(ring).alias("ring"), box["xmin"].alias("x"), box["ymin"].alias("y")
    )
    return bind_once(ring_with_origin, sum_quantised_terms) * (_AREA_QUANTUM / 2)


def way_area(line: Column | str) -> Column:
    """Return the area of a ring, or null for an open line."""
    return when(is_ring(line), F.abs(signed_area(line)))


def side_of(segment: Column, x: Column, y: Column) -> Column:
    """Return the cross product: positive if `(x, y)` is left of the segment, negative if right, 0 if collinear."""
    x0, y0 = segment["x0"], segment["y0"]
    return (segment["x1"] - x0) * (y - y0) - (segment["y1"] - y0) * (x - x0)


def segments_cross(a: Column, b: Column) -> Column:
    """Check whether each segment's endpoints lie strictly on opposite sides of the other's line."""

    def straddles(segment: Column, other: Column) -> Column:
        start_side = side_of(segment, other["x0"], other["y0"])
        end_side = side_of(segment, other["x1"], other["y1"])
        return signum(start_side) * signum(end_side) < 0

    return straddles(a, b) & straddles(b, a)


def fraction_along(segment: Column, x: Column, y: Column) -> Column:
    """Project `(x, y)` onto the segment's line, as a fraction: 0 at its start, 1 at its end, null for zero length."""
    x0, y0 = segment["x0"], segment["y0"]
    dx, dy = segment["x1"] - x0, segment["y1"] - y0
    return try_divide((x - x0) * dx + (y - y0) * dy, dx * dx + dy * dy)


def position_along(segment: Column, fraction: Column) -> tuple[Column, Column]:
    """Interpolate `x` and `y` at `fraction` of the distance from the segment's start to its end."""
    x0, y0 = segment["x0"], segment["y0"]
    return x0 + fraction * (segment["x1"] - x0), y0 + fraction * (segment["y1"] - y0)


def clamp_fraction(fraction: Column) -> Column:
    """Clamp a value to [0, 1], treating null as 0."""
    return least(greatest(fraction, lit(0.0)), lit(1.0))


def distance_to_segment(segment: Column, x: Column, y: Column) -> Column:
    nearest_x, nearest_y = position_along(
        segment, clamp_fraction(fraction_along(segment, x, y))
    )
    return _norm(x - nearest_x, y - nearest_y)


def z_curve_key(cell_x: str, cell_y: str, bits: int = 20) -> Column:
    """Interleave the low bits of grid cell indices into a Z-order (Morton) key that clusters neighbouring cells.

    `cell_x` and `cell_y` are SQL expressions of an integer type.
    """

    def spread_bits(index: str) -> str:
        # Parsing binary digits as base 4 puts them in every second bit.
        return f"CAST(conv(bin(({index}) & {2**bits - 1}), 4, 10) AS BIGINT)"

    return expr(f"{spread_bits(cell_x)} + 2 * {spread_bits(cell_y)}")


def spatial_sort_key(x: str, y: str) -> Column:
    """Return a sort key that clusters nearby points. `x` and `y` are SQL expressions in metres."""
    return z_curve_key(f"floor(({x}) / 64)", f"floor(({y}) / 64)")
