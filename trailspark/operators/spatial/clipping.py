"""Clip lines to a bounding box and rings to tiles. The clipping itself is row-wise and needs no shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from trailspark.functions.expressions import bind_once, with_columns_evaluated_once
from trailspark.functions.geometry import (
    Box,
    line_length,
    point,
    position_along,
    segments,
    signed_area,
)
from trailspark.operators.joins import join_lookup
from trailspark.operators.spatial.tiles import TILE_SIZE
from trailspark.staging import stage_table


def clip_lines(lines: DataFrame, geometry: str, bbox: Box) -> DataFrame:
    """Return one row per continuous part of `geometry` inside `bbox` or on its boundary, with its `length_m`."""

    def clip_segment(segment: Column) -> Column:
        entry_fractions = [lit(0.0)]
        exit_fractions = [lit(1.0)]
        for axis, low, high in (
            ("x", bbox.xmin, bbox.xmax),
            ("y", bbox.ymin, bbox.ymax),
        ):
            start, delta = (
                segment[f"{axis}0"],
                segment[f"{axis}1"] - segment[f"{axis}0"],
            )
            edge_fractions = [try_divide(edge - start, delta) for edge in (low, high)]
            entry_fractions.append(
                when((delta == 0) & ~start.between(low, high), 1.0).otherwise(
                    least(*edge_fractions)
                )
            )
            exit_fractions.append(greatest(*edge_fractions))
        t_entry = greatest(*entry_fractions)
        t_exit = least(*exit_fractions)
        end = when(t_exit == 1, point(segment["x1"], segment["y1"])).otherwise(
            point(*position_along(segment, t_exit))
        )
        return when(
            t_entry < t_exit,
            struct(
                point(*position_along(segment, t_entry)).alias("start"),
                end.alias("end"),
            ),
        )

    clipped = with_columns_evaluated_once(
        lines, _inside=array_compact(transform(segments(geometry), clip_segment))
    )
    breaks_expr = "filter(sequence(0, size(_inside)), i -> NOT get(_inside, i).start <=> get(_inside, i - 1).end)"
    parts_expr = """transform(slice(_breaks, 2, size(_breaks)), (last, i) ->
        array_prepend(slice(_inside, _breaks[i] + 1, last - _breaks[i]).end, _inside[_breaks[i]].start))"""
    clipped = with_columns_evaluated_once(
        clipped.filter("size(_inside) > 0"), _breaks=expr(breaks_expr)
    )
    clipped = clipped.withColumn(geometry, explode(expr(parts_expr))).select(
        *lines.columns
    )
    return with_columns_evaluated_once(clipped, length_m=line_length(geometry)).filter(
        "length_m > 0"
    )


def cut_rings_into_tiles(rings: DataFrame, tile_size: float = TILE_SIZE) -> DataFrame:
    """Clip each ring `way` to the tiles it overlaps, returning `tile_x`, `tile_y`, the closed `way` and `area_m2`.

    In a self-intersecting ring, lobes wound against the overall direction contribute negative area.
    """
    clipped = _clip_to_tiles(
        with_columns_evaluated_once(
            rings, _direction=_winding_direction(signed_area("way"))
        ),
        tile_size,
    )
    return _with_nonzero_area(clipped)


def cut_parts_into_tiles(
    parts: DataFrame, ring_keys: Sequence[str], tile_size: float = TILE_SIZE
) -> DataFrame:
    """Like `cut_rings_into_tiles`, for rings that may span several rows, keyed by `ring_keys` and ordered by `part`.

    Each part of a multipart ring is closed through the ring's first point and clipped independently. The resulting
    sectors are concatenated into one outline per tile, in which their shared edges cancel out.
    """
    multipart_rings = stage_table(
        parts.filter("part > 0").select(*ring_keys).distinct(), "long_rings"
    )
    single_part_tiles = cut_rings_into_tiles(
        parts.join(multipart_rings, list(ring_keys), "left_anti").drop("part"),
        tile_size,
    )
    if multipart_rings.isEmpty():
        return single_part_tiles
    parts = parts.join(multipart_rings, list(ring_keys), "left_semi")
    first_points = parts.filter("part = 0").select(
        *ring_keys, F.slice("way", 1, 1).alias("_hub")
    )
    sectors = (
        join_lookup(parts, first_points, ring_keys)
        .withColumn("way", concat("_hub", "way", "_hub"))
        .drop("_hub", "part")
    )
    directions = sectors.groupBy(*ring_keys).agg(
        _winding_direction(F.sum(signed_area("way"))).alias("_direction")
    )
    clipped = _clip_to_tiles(join_lookup(sectors, directions, ring_keys), tile_size)
    outline_expr = (
        "flatten(transform(_sectors, sector -> array_append(sector, _sectors[0][0])))"
    )
    sectors_per_tile = clipped.groupBy(*clipped.drop("way").columns).agg(
        sort_array(collect_list("way")).alias("_sectors")
    )
    return single_part_tiles.unionByName(
        _with_nonzero_area(
            sectors_per_tile.withColumn("way", expr(outline_expr)).drop("_sectors")
        )
    )


def _winding_direction(area: Column) -> Column:
    return when(area < 0, -1).otherwise(1)


def _with_nonzero_area(clipped: DataFrame) -> DataFrame:
    return (
        with_columns_evaluated_once(
            clipped, area_m2=signed_area("way") * col("_direction")
        )
        .filter("area_m2 != 0")
        .drop("_direction")
    )


def _clip_to_tiles(rings: DataFrame, tile_size: float) -> DataFrame:
    """Apply Sutherland-Hodgman clipping, to vertical strips first so that each tile processes only its own strip."""
    for axis in "xy":
        tile = col(f"tile_{axis}")
        tile_range = (
            floor(bound_func(col("way")[axis]) / tile_size)
            for bound_func in (array_min, array_max)
        )
        rings = with_columns_evaluated_once(
            rings, _tiles=sequence(*tile_range)
        ).withColumn(f"tile_{axis}", explode("_tiles"))
        lower_clipped = _clip_to_half_plane(
            col("way"), axis, operator.ge, tile * float(tile_size)
        )
        strip = _clip_to_half_plane(
            lower_clipped, axis, operator.le, (tile + 1) * float(tile_size)
        )
        rings = with_columns_evaluated_once(
            rings, way=when(size("_tiles") == 1, col("way")).otherwise(strip)
        )
        rings = rings.filter("size(way) >= 4").drop("_tiles")
    return rings


def _clip_to_half_plane(
    ring: Column,
    axis: str,
    is_inside: Callable[[Column, Column], Column],
    boundary: Column,
) -> Column:
    """Clip a ring to one side of `boundary` and close the result."""

    def clip_edge(edge: Column) -> Column:
        start, end = edge[f"{axis}0"], edge[f"{axis}1"]
        x, y = position_along(edge, try_divide(boundary - start, end - start))
        return array(
            when(is_inside(start, boundary), point(edge["x0"], edge["y0"])),
            when(
                is_inside(start, boundary) != is_inside(end, boundary),
                point(boundary, y) if axis == "x" else point(x, boundary),
            ),
        )

    points = array_compact(flatten(transform(segments(ring), clip_edge)))
    return bind_once(points, lambda outline: concat(outline, F.slice(outline, 1, 1)))
