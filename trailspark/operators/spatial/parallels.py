"""Parallel offset curves of lines, computed row by row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    expr,
    flatten,
    get,
    isnotnull,
    size,
    struct,
    transform,
    when,
)

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.geometry import (
    first_point,
    is_ring,
    last_point,
    point,
    segment_length,
    segments,
)
from trailspark.operators.spatial.loops import remove_false_loops
from trailspark.schemas import LINE


def offset_lines(lines: DataFrame, mitre_limit: float = 2.0) -> DataFrame:
    """Offset each `way` to the left by `offset_m`, or to the right if it is negative.

    Corners are mitred, or bevelled where the mitre would exceed `mitre_limit` times the offset. Inside a
    tight bend the offset curve would reverse and loop, so reversed points are dropped and loops are trimmed at
    the self-intersection. Rings stay closed, and parts of a longer line (rows with a `point_before` or
    `point_after`) stay connected. Zero-length lines have no normal and are dropped.
    """
    df = with_columns_evaluated_once(
        lines, way=expr("filter(way, (p, i) -> NOT p <=> get(way, i - 1))")
    )
    df = with_columns_evaluated_once(
        df.filter(size("way") >= 2), _normals=transform(segments("way"), _left_normal)
    )

    def build_corner(bend: Column, index: Column) -> Column:
        # A bevel between two consecutive parts is assigned to the first part.
        points = _offset_corner(bend, mitre_limit)
        return when(
            (index == 0) & isnotnull("point_before"), F.slice(points, -1, 1)
        ).otherwise(points)

    df = with_columns_evaluated_once(
        df, _corners=flatten(transform(_bends(), build_corner))
    )
    trimmed = arrow_udf(_trim_loops, LINE)(
        F.filter("_corners", _runs_forward), "offset_m"
    )
    return df.withColumn("way", trimmed).select(*lines.columns)


def _trim_loops(corners: pa.Array, offsets: pa.Array) -> pa.Array:
    offset_points, vertices = (
        corners.flatten().field(name).field("x").to_numpy()
        + 1j * corners.flatten().field(name).field("y").to_numpy()
        for name in ("moved", "vertex")
    )
    points, line_indices = remove_false_loops(
        offset_points,
        vertices,
        corners.value_parent_indices().to_numpy(),
        offsets.to_numpy(),
    )
    list_offsets = np.searchsorted(line_indices, np.arange(len(corners) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])
    )


def _left_normal(segment: Column) -> Column:
    length = segment_length(segment)
    return point(
        (segment["y0"] - segment["y1"]) / length,
        (segment["x1"] - segment["x0"]) / length,
    )


def _bends() -> Column:
    """Pair each `vertex` with the normals `before` and `after` it. At the ends, rings wrap and lines go straight."""
    first_normal = first_point("_normals")
    last_normal = last_point("_normals")
    is_closed = is_ring("way")
    incoming_normal = _left_normal(
        segments(array("point_before", first_point("way")))[0]
    )
    outgoing_normal = _left_normal(segments(array(last_point("way"), "point_after"))[0])
    before = (
        when(isnotnull("point_before"), incoming_normal)
        .when(is_closed, last_normal)
        .otherwise(first_normal)
    )
    after = (
        when(isnotnull("point_after"), outgoing_normal)
        .when(is_closed, first_normal)
        .otherwise(last_normal)
    )
    before = concat(array(before), "_normals")
    after = concat("_normals", array(after))
    return arrays_zip(
        col("way").alias("vertex"), before.alias("before"), after.alias("after")
    )


def _offset_corner(bend: Column, mitre_limit: float) -> Column:
    """Return the offset (`moved`) points for a `vertex` from `_bends`: one for a mitre, two for a bevel."""
    vertex = bend["vertex"]
    before = bend["before"]
    after = bend["after"]

    def offset_vertex(dx: Column, dy: Column) -> Column:
        offset_point = point(
            vertex["x"] + col("offset_m") * dx, vertex["y"] + col("offset_m") * dy
        )
        return struct(vertex.alias("vertex"), offset_point.alias("moved"))

    # 1 + cos(turn angle): 2 for a straight line, 0 for a 180-degree turn.
    one_plus_cos = 1 + before["x"] * after["x"] + before["y"] * after["y"]
    mitre = array(
        offset_vertex(
            (before["x"] + after["x"]) / one_plus_cos,
            (before["y"] + after["y"]) / one_plus_cos,
        )
    )
    bevel = array(
        offset_vertex(before["x"], before["y"]), offset_vertex(after["x"], after["y"])
    )
    return when(one_plus_cos >= 2 / mitre_limit**2, mitre).otherwise(bevel)


def _runs_forward(corner: Column, index: Column) -> Column:
    """Check whether the offset segment ending at this corner follows the line's direction. Endpoints always pass."""
    previous = get("_corners", index - 1)
    dot_x, dot_y = (
        (corner["vertex"][axis] - previous["vertex"][axis])
        * (corner["moved"][axis] - previous["moved"][axis])
        for axis in "xy"
    )
    return (index == 0) | (index == size("_corners") - 1) | (dot_x + dot_y >= 0)
