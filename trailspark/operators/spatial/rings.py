"""Point and line containment in polygon rings, using the even-odd rule.

A point-in-polygon test depends only on the edges that span the point's y coordinate. Rings are therefore
split into horizontal bands of a few dozen edges, making the cost of a test independent of ring size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    size,
    transform,
    try_divide,
)

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.geometry import (
    array_sum,
    bounding_box,
    box_around,
    clamp_fraction,
    explode_segments,
    fraction_along,
    position_along,
    segment_box,
    segment_length,
    segments,
    side_of,
)
from trailspark.operators.spatial.boxes import box_join
from trailspark.staging import stage_table

EDGES_PER_BAND = 32
_CELL_SIZE = 256.0


def ring_bands(rings: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Split each `ring` into bands covering [`south`, `north`), each with its `edges` and bounding box.

    `parts` holds additional rings, each split across rows that share the same values in all other columns.
    """
    key_columns = [column for column in rings.columns if column != "ring"]
    is_small = size("ring") <= EDGES_PER_BAND + 1
    small_ring_bands = rings.filter(is_small).select(
        *key_columns,
        lit(-math.inf).alias("south"),
        lit(math.inf).alias("north"),
        segments("ring").alias("edges"),
    )

    # The mean edge height sets a minimum band height, so edges are not replicated into many bands.
    # Rounding down to a power of two keeps band boundaries exact.
    box = bounding_box("ring")
    total_edge_height = array_sum(
        transform(segments("ring"), lambda edge: F.abs(edge["y1"] - edge["y0"]))
    )

    def compute_band_height(
        south: Column, north: Column, total_dy: Column, n_points: Column
    ) -> Column:
        target_height = greatest((north - south) * EDGES_PER_BAND, total_dy) / n_points
        return F.pow(2.0, floor(log2(greatest(target_height, lit(1e-3)))))

    large_rings = with_columns_evaluated_once(
        rings.filter(~is_small),
        _height=compute_band_height(
            box["ymin"], box["ymax"], total_edge_height, size("ring")
        ),
    )
    if parts is not None:
        shared_height = compute_band_height(
            F.min(box["ymin"]),
            F.max(box["ymax"]),
            F.sum(total_edge_height),
            F.sum(size("ring")),
        )
        large_rings = large_rings.unionByName(
            parts.join(
                parts.groupBy(*key_columns).agg(shared_height.alias("_height")),
                key_columns,
            )
        )
    large_ring_bands = (
        explode_segments(large_rings, "ring", "edge")
        .selectExpr(
            "*",
            "explode(sequence(floor(edge.y0 / _height), floor(edge.y1 / _height))) AS _band",
        )
        .groupBy(
            *key_columns,
            expr("_band * _height AS south"),
            expr("(_band + 1) * _height AS north"),
        )
        .agg(collect_list("edge").alias("edges"))
    )
    return small_ring_bands.unionByName(large_ring_bands).selectExpr(
        "*",
        "array_min(concat(edges.x0, edges.x1)) AS xmin",
        "greatest(array_min(concat(edges.y0, edges.y1)), south) AS ymin",
        "array_max(concat(edges.x0, edges.x1)) AS xmax",
        "least(array_max(concat(edges.y0, edges.y1)), north) AS ymax",
    )


def _odd_crossings(x: Column, y: Column) -> Column:
    """Check whether a ray cast east from the point crosses an odd number of the band's `edges`."""

    def crosses_ray(edge: Column) -> Column:
        ends_above = edge["y1"] > y
        return ((edge["y0"] > y) != ends_above) & (
            (side_of(edge, x, y) > 0) == ends_above
        )

    return size(F.filter("edges", crosses_ray)) % 2 == 1


def _on_boundary(x: Column, y: Column) -> Column:
    def contains_point(edge: Column) -> Column:
        box = segment_box(edge)
        in_box = y.between(box["ymin"], box["ymax"]) & x.between(
            box["xmin"], box["xmax"]
        )
        return in_box & (side_of(edge, x, y) == 0)

    return exists("edges", contains_point)


def points_in_rings(
    points: DataFrame,
    rings: DataFrame,
    eligible: Column | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Join each point (`x`, `y`) to every closed `ring` that strictly contains it.

    The other columns of `rings` must form a unique key. `eligible` is an optional filter on candidate pairs.
    For `parts`, see `ring_bands`.
    """
    x, y = col("x"), col("y")
    bands = stage_table(ring_bands(rings, parts), "ring_bands")
    pairs = box_join(points.withColumns(box_around(x, y)), bands, _CELL_SIZE).filter(
        "south <= y AND y < north"
    )
    if eligible is not None:
        pairs = pairs.filter(eligible)
    return pairs.filter(_odd_crossings(x, y) & ~_on_boundary(x, y)).drop(
        "south", "north", "edges"
    )


def length_in_rings(lines: DataFrame, rings: DataFrame) -> DataFrame:
    """Sum the `length_m` of `way` inside or on each nearby `ring`, grouped by all other columns of both inputs."""
    group_columns = [
        column
        for column in (*lines.columns, *rings.columns)
        if column not in ("way", "ring")
    ]
    segment = col("segment")
    boxes = explode_segments(lines, "way").withColumns(segment_box(segment))
    pairs = box_join(boxes, stage_table(ring_bands(rings), "ring_bands"), _CELL_SIZE)
    # A horizontal segment on the boundary between two bands is assigned to the northern band.
    subsegments = _split_at_edges(
        pairs.filter("segment.y0 < north OR segment.y1 < north")
    )

    midpoint = expr("(start + end) / 2")
    is_on_edge = exists(
        "along", lambda span: midpoint.between(array_min(span), array_max(span))
    )
    is_inside = is_on_edge | _odd_crossings(*position_along(segment, midpoint))
    return (
        subsegments.filter(expr("end > start") & is_inside)
        .groupBy(*group_columns)
        .agg(F.sum(expr("end - start") * segment_length(segment)).alias("length_m"))
    )


def _split_at_edges(pairs: DataFrame) -> DataFrame:
    """Clip `segment` to the band and split it at every edge intersection.

    Each output row is a subsegment, from fraction `start` to `end`, entirely inside or outside the ring.
    `along` holds the spans of the segment that overlap an edge.
    """
    segment = col("segment")

    def get_endpoint_sides(edge: Column) -> tuple[Column, Column]:
        return side_of(segment, edge["x0"], edge["y0"]), side_of(
            segment, edge["x1"], edge["y1"]
        )

    def is_collinear(edge: Column) -> Column:
        start_side, end_side = get_endpoint_sides(edge)
        return (start_side == 0) & (end_side == 0)

    def intersects_line(edge: Column) -> Column:
        start_side, end_side = get_endpoint_sides(edge)
        return signum(start_side) != signum(end_side)

    def project_edge(edge: Column) -> Column:
        return array(
            *(fraction_along(segment, edge[f"x{end}"], edge[f"y{end}"]) for end in "01")
        )

    def get_intersection_fraction(edge: Column) -> Column:
        start_side = side_of(edge, segment["x0"], segment["y0"])
        return try_divide(
            start_side, start_side - side_of(edge, segment["x1"], segment["y1"])
        )

    def get_boundary_fraction(boundary: str, horizontal_default: float) -> Column:
        fraction = try_divide(
            col(boundary) - segment["y0"], segment["y1"] - segment["y0"]
        )
        return clamp_fraction(coalesce(fraction, lit(horizontal_default)))

    boundary_fractions = get_boundary_fraction("south", 0.0), get_boundary_fraction(
        "north", 1.0
    )
    with_intersections = with_columns_evaluated_once(
        pairs,
        enter=least(*boundary_fractions),
        leave=greatest(*boundary_fractions),
        along=transform(F.filter("edges", is_collinear), project_edge),
        meetings=transform(
            F.filter("edges", intersects_line), get_intersection_fraction
        ),
    )
    inner_cuts_sql = (
        "filter(concat(meetings, flatten(along)), t -> enter < t AND t < leave)"
    )
    with_cuts = with_columns_evaluated_once(
        with_intersections,
        cuts=expr(f"sort_array(concat(array(enter, leave), {inner_cuts_sql}))"),
    )
    return with_cuts.selectExpr(
        "*", "posexplode(slice(cuts, 2, size(cuts))) AS (pos, end)"
    ).withColumn("start", expr("cuts[pos]"))
