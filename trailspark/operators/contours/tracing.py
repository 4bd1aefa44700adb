"""Trace contour lines from an elevation grid using marching squares.

A corner is high if its elevation is at least the contour height. Segments are oriented with higher ground
on the left. They are linked by shared cell side, never by coordinates, so lines that only touch at a
grid post are not merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    xxhash64,
)

from trailspark.operators.graph.chains import (
    SEGMENTS_PER_PART,
    merge_lines,
    order_pieces,
)
from trailspark.operators.terrain.grid import (
    CORNERS,
    MAP_GRID,
    POST_KEY,
    Grid,
    neighbourhoods,
)
from trailspark.parallel import as_arrays

CONTOUR_INTERVAL = 10

# Cell sides in anticlockwise order. Side i runs from corner i of `CORNERS` to the next corner.
SIDES = ("S", "E", "N", "W")

# Midpoint of each side, as east and north offsets from the cell's first post in half-cell units.
_SIDE_EAST = np.array([1, 2, 1, 0])
_SIDE_NORTH = np.array([0, 1, 2, 1])

_FRAGMENT_SCHEMA = """
    level long, head struct<east:long,north:long>, tail struct<east:long,north:long>,
    the_geom array<struct<x:double,y:double>>
"""


def _segment_sides(case: int) -> list[tuple[int, int]]:
    """Return the `(from, to)` sides of a cell's segments. Bits 0-3 of `case` flag high corners, bit 4 a high centre."""
    is_high = [bool(case >> corner & 1) for corner in range(4)]
    falling = [
        side for side in range(4) if is_high[side] and not is_high[(side + 1) % 4]
    ]
    rising = [
        side for side in range(4) if not is_high[side] and is_high[(side + 1) % 4]
    ]
    if len(falling) < 2:
        return list(zip(falling, rising))
    # Saddle case: the segments isolate the low corners if the centre is high, otherwise the high corners.
    side_step = 1 if case >> 4 else -1
    return [(side, (side + side_step) % 4) for side in falling]


def _crossing_point(side: str, grid: Grid) -> tuple[Column, Column]:
    """Interpolate the point where `height` crosses a side. Both adjacent cells compute identical coordinates."""

    def fraction_sql(start: str, end: str) -> str:
        return f"(height - {start}) / ({end} - {start})"

    east = f"CASE {side} WHEN 0 THEN {fraction_sql('sw', 'se')} WHEN 1 THEN 1 WHEN 2 THEN {fraction_sql('nw', 'ne')} ELSE 0 END"
    north = f"CASE {side} WHEN 0 THEN 0 WHEN 1 THEN {fraction_sql('se', 'ne')} WHEN 2 THEN 1 ELSE {fraction_sql('sw', 'nw')} END"
    return (
        expr(f"grid_col + {east}") * grid.cell_size + grid.origin_x,
        expr(f"grid_row + {north}") * grid.cell_size + grid.origin_y,
    )


def contour_segments(
    dem: DataFrame, interval: float = CONTOUR_INTERVAL, grid: Grid = MAP_GRID
) -> DataFrame:
    """Return one row per contour segment in each cell, where `height` is `level` times `interval`.

    Each segment runs from `x0`, `y0` on `from_side` to `x1`, `y1` on `to_side`; sides are indices into `SIDES`.
    Cells with a void (no-data) corner are skipped.
    """
    if interval <= 0:
        raise ValueError("The contour interval must be positive.")
    cases = ", ".join(
        f"array({', '.join(str(4 * a + b) for a, b in _segment_sides(case))})"
        for case in range(32)
    )
    high_corners = " + ".join(
        f"if({corner} >= height, {1 << bit}, 0)" for bit, corner in enumerate(CORNERS)
    )
    high_centre = "if((sw + se + ne + nw) / 4 >= height - 1e-9, 16, 0)"
    (x0, y0), (x1, y1) = _crossing_point("from_side", grid), _crossing_point(
        "to_side", grid
    )
    return (
        neighbourhoods(dem, CORNERS, grid)
        .withColumn("lowest", ceil(least(*CORNERS) / interval))
        .withColumn("highest", floor(greatest(*CORNERS) / interval))
        .filter("lowest <= highest")
        .withColumn("level", explode(sequence("lowest", "highest")))
        .withColumn("height", col("level") * float(interval))
        .withColumn(
            "sides", expr(f"explode(array({cases})[{high_corners} + {high_centre}])")
        )
        .withColumns(
            {"from_side": expr("int(sides div 4)"), "to_side": expr("sides & 3")}
        )
        .withColumns({"x0": x0, "y0": y0, "x1": x1, "y1": y1})
        .select(
            *POST_KEY, "level", "height", "from_side", "to_side", "x0", "y0", "x1", "y1"
        )
    )


def stitch_contours(
    segments: DataFrame,
    interval: float = CONTOUR_INTERVAL,
    tile_size: int = 128,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Link `contour_segments` into complete lines: `gid`, `height`, `the_geom`, `line_id`, `part`, `closed`.

    Segments are first linked within each tile, which leaves about one fragment per hundred segments for
    `merge_lines` to merge across tiles.
    """
    tile_keys = [floor(col(name) / tile_size) for name in POST_KEY]
    fragments = (
        segments.drop("height")
        .groupBy(*tile_keys)
        .applyInArrow(_link_tile, _FRAGMENT_SCHEMA)
    )
    lines = merge_lines(
        fragments,
        "the_geom",
        same=["level"],
        rank=xxhash64("head"),
        ends=(col("head"), col("tail")),
        finished_rings=col("head") == col("tail"),
        segments_per_part=segments_per_part,
    )
    lines_with_ids = lines.withColumns(
        {"gid": col("part_id") + 1, "height": col("level") * float(interval)}
    )
    return lines_with_ids.select(
        "gid", "height", "the_geom", "line_id", "part", "closed"
    )


def trace_contours(
    dem: DataFrame,
    interval: float = CONTOUR_INTERVAL,
    grid: Grid = MAP_GRID,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Trace the contour lines of an elevation grid. See `stitch_contours` for the output columns."""
    return stitch_contours(
        contour_segments(dem, interval, grid),
        interval,
        segments_per_part=segments_per_part,
    )


def _link_tile(rows: pa.Table) -> pa.Table:
    """Link one tile's segments into fragments, recording the cell sides where each starts and ends."""
    sort_keys = [(name, "ascending") for name in ("level", *POST_KEY, "from_side")]
    segments = as_arrays(rows.sort_by(sort_keys))
    level = segments["level"]
    sides = np.stack([segments["from_side"], segments["to_side"]])
    east = 2 * segments["grid_col"].astype(np.int64) + _SIDE_EAST[sides]
    north = 2 * segments["grid_row"].astype(np.int64) + _SIDE_NORTH[sides]
    local_coords = [
        values - values.min() for values in (np.stack([level, level]), east, north)
    ]
    head, tail = np.ravel_multi_index(
        local_coords, [values.max() + 1 for values in local_coords]
    )

    ordering = order_pieces(head, tail, np.ones_like(head))
    traversal_order = np.lexsort((ordering.offset, ordering.leader))
    starts = np.flatnonzero(ordering.offset[traversal_order] == 0)
    first = traversal_order[starts]
    last = traversal_order[np.append(starts[1:], len(traversal_order)) - 1]
    points = [
        np.insert(
            segments[f"{axis}1"][traversal_order], starts, segments[f"{axis}0"][first]
        )
        for axis in "xy"
    ]
    offsets = np.append(starts + np.arange(len(starts)), len(points[0])).astype(
        np.int32
    )
    return pa.table(
        {
            "level": level[first],
            "head": pa.StructArray.from_arrays(
                [east[0, first], north[0, first]], ["east", "north"]
            ),
            "tail": pa.StructArray.from_arrays(
                [east[1, last], north[1, last]], ["east", "north"]
            ),
            "the_geom": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(points, ["x", "y"])
            ),
        }
    )
