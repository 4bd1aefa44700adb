"""Contour geometry operations: merging, simplification, ring nesting and crossing detection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    greatest,
    least,
    size,
    struct,
    xxhash64,
)

from trailspark.functions.geometry import is_ring, signed_area, way_area
from trailspark.operators.graph.chains import SEGMENTS_PER_PART, merge_lines
from trailspark.operators.spatial.lines import count_crossings
from trailspark.operators.spatial.rings import points_in_rings
from trailspark.staging import stage_table

# The width of a 0.28 mm pixel at 1:50,000.
SIMPLIFY_TOLERANCE = 14.0

# A ring must be this much larger than another to enclose it, so duplicates do not enclose each other.
_ENCLOSING_MARGIN_M2 = 1.0


def merge_pieces(
    contours: DataFrame, segments_per_part: int = SEGMENTS_PER_PART
) -> DataFrame:
    """Merge pieces of equal height that share endpoints into complete lines, identified by their minimum `gid`."""
    pieces = contours.filter("height IS NOT NULL AND size(the_geom) >= 2")
    lines = merge_lines(
        pieces,
        "the_geom",
        same=["height"],
        rank=col("gid"),
        segments_per_part=segments_per_part,
    )
    return lines.selectExpr(
        "line_rank AS gid", "part", "height", "closed", "n_pieces", "the_geom"
    )


def simplify(contours: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """Simplify each line with the Douglas-Peucker algorithm. `kept` holds the indices of the retained points."""

    @arrow_udf("array<int>")
    def find_retained_indices(xs: pa.Array, ys: pa.Array) -> pa.Array:
        sizes = xs.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        points = xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy()
        retained = np.flatnonzero(
            _douglas_peucker(points, starts, starts + sizes - 1, tolerance)
        )
        offsets = np.append(np.searchsorted(retained, starts), len(retained)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, (retained - np.repeat(starts, np.diff(offsets))).astype(np.int32)
        )

    return (
        contours.filter(size("the_geom") >= 2)
        .withColumns(
            {
                "n_points": size("the_geom"),
                "kept": find_retained_indices("the_geom.x", "the_geom.y"),
            }
        )
        .withColumn("the_geom", expr("transform(kept, pos -> the_geom[pos])"))
    )


def _douglas_peucker(
    points: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the complex-valued `points` to retain. Each iteration splits the pending spans of all lines.

    Ties for the farthest point go to the most central one, so a regular zigzag is halved on each iteration.
    """
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_inner_points := last - first > 1).any():
        first = first[has_inner_points]
        last = last[has_inner_points]
        n_inner = last - first - 1
        span_start = np.cumsum(n_inner) - n_inner
        span_idx = np.repeat(np.arange(len(first)), n_inner)
        inner_idx = np.arange(len(span_idx)) + (first + 1 - span_start)[span_idx]

        chord = (points[last] - points[first])[span_idx]
        offset = points[inner_idx] - points[first][span_idx]
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real
        within_chord = (projection > 0) & (projection < 1)
        distance = np.abs(offset - (projection >= 1) * chord)
        np.divide(
            np.abs((offset * chord.conj()).imag),
            np.abs(chord),
            out=distance,
            where=within_chord,
        )
        needs_split = np.maximum.reduceat(distance, span_start) > tolerance
        is_farthest = distance == np.maximum.reduceat(distance, span_start)[span_idx]
        centre_offset = np.where(
            is_farthest, np.abs(2 * inner_idx - (first + last)[span_idx]), len(points)
        )
        split_idx = np.minimum.reduceat(
            centre_offset * len(points) + inner_idx, span_start
        )[needs_split] % len(points)

        keep_mask[split_idx] = True
        first = np.append(first[needs_split], split_idx)
        last = np.append(split_idx, last[needs_split])
    return keep_mask


def _group_duplicate_shapes(
    contours: DataFrame, *group_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return distinct geometries with their minimum gid as `shape`, and each line's `gid`, `height` and `shape`.

    Duplicate lines would all match each other in a spatial join, so they are deduplicated beforehand.
    """
    # A compact join key maps each line to its shape without shuffling the geometry a second time.
    join_key = struct(
        *group_cols, size("the_geom"), expr("the_geom[0]"), xxhash64("the_geom")
    ).alias("key")
    shapes = (
        contours.groupBy(*group_cols, "the_geom")
        .agg(F.min("gid").alias("shape"))
        .select("*", join_key)
    )
    shapes = stage_table(shapes, "contour_shapes")
    line_to_shape = (
        contours.select("gid", "height", join_key)
        .join(shapes.select("key", "shape"), "key")
        .drop("key")
    )
    return shapes.drop("key"), line_to_shape


def _rings_in_parts(contours: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows outside multi-part rings, and the ring parts (if any) with their ring's `shape` and `area_m2`."""
    if "part" not in contours.columns:
        return contours, None
    multipart_ids = stage_table(
        contours.filter("closed AND part > 0").select("line_id").distinct(),
        "long_rings",
    )
    if multipart_ids.isEmpty():
        return contours, None
    parts = contours.join(multipart_ids, "line_id", "left_semi")
    first_parts = parts.filter("part = 0").selectExpr(
        "line_id", "gid AS shape", "slice(the_geom, 1, 1) AS hub"
    )
    # Each part forms a sector with the ring's first point; the signed sector areas sum to the ring's area.
    sector_area = signed_area(concat("hub", "the_geom", "hub"))
    areas = (
        parts.join(first_parts, "line_id")
        .groupBy("line_id", "shape")
        .agg(F.abs(F.sum(sector_area)).alias("area_m2"))
    )
    return contours.join(multipart_ids, "line_id", "left_anti"), stage_table(
        parts.join(areas, "line_id"), "ring_parts"
    )


def ring_nesting(contours: DataFrame) -> DataFrame:
    """Find each closed contour's smallest enclosing ring and classify the contour as hill, hollow or level.

    A multi-part ring is treated as a single ring, identified by the `gid` of its first part.
    """
    other_contours, parts = _rings_in_parts(contours.filter("height IS NOT NULL"))
    shapes, rings = _group_duplicate_shapes(other_contours.filter(is_ring("the_geom")))
    single_part_shapes = shapes = shapes.withColumn("area_m2", way_area("the_geom"))
    parent_exprs = ["shape AS parent_gid", "area_m2 AS parent_m2", "the_geom AS ring"]
    if parts is not None:
        shapes = shapes.unionByName(parts.filter("gid = shape").select(*shapes.columns))
        rings = rings.unionByName(parts.filter("gid = shape").select(*rings.columns))
    enclosed = points_in_rings(
        shapes.selectExpr(
            "shape", "area_m2", "the_geom[0].x AS x", "the_geom[0].y AS y"
        ),
        single_part_shapes.selectExpr(*parent_exprs),
        eligible=expr("parent_m2 - area_m2") > _ENCLOSING_MARGIN_M2,
        parts=None if parts is None else parts.selectExpr(*parent_exprs),
    )
    parents = (
        enclosed.groupBy("shape")
        .agg(expr("min(struct(parent_m2, parent_gid)).parent_gid AS parent_gid"))
        .join(
            contours.selectExpr("gid AS parent_gid", "height AS parent_height"),
            "parent_gid",
        )
    )
    return rings.join(
        shapes.select("shape", "area_m2").join(parents, "shape", "left"), "shape"
    ).selectExpr(
        "gid",
        "area_m2",
        "parent_gid",
        """CASE
            WHEN height > parent_height THEN 'hill'
            WHEN height < parent_height THEN 'hollow'
            WHEN height = parent_height THEN 'level'
        END AS kind""",
    )


def crossing_pairs(contours: DataFrame) -> DataFrame:
    """Return pairs of crossing lines of different heights (`gid_a` < `gid_b`) with their crossing counts."""
    shapes, lines = _group_duplicate_shapes(
        contours.filter("height IS NOT NULL AND size(the_geom) >= 2"), "height"
    )
    lower, upper = (
        shapes.selectExpr(
            f"shape AS {side}", f"height AS {side}_height", "the_geom AS way"
        )
        for side in ("low", "high")
    )
    pairs = count_crossings(lower, upper, eligible=expr("low_height < high_height"))
    for side in ("low", "high"):
        pairs = pairs.join(
            lines.selectExpr(f"shape AS {side}", f"struct(gid, height) AS {side}_line"),
            side,
        )
    ordered = pairs.withColumns(
        {"a": least("low_line", "high_line"), "b": greatest("low_line", "high_line")}
    )
    return ordered.selectExpr(
        "a.gid AS gid_a",
        "b.gid AS gid_b",
        "a.height AS height_a",
        "b.height AS height_b",
        "n_crossings",
    )
