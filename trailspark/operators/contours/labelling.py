"""Place elevation labels along index contours, computed once for the whole map.

Per-tile placement clips labels at tile boundaries and repeats them unpredictably. Instead, complete
lines are split into slots one label wide. A slot is a candidate if the line is straight enough there
and the label fits within one tile. Candidates are then filtered to enforce a minimum spacing between
labels at each scale, while every rejected candidate has a label not much further away than that spacing.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lag,
    length,
    min_by,
    pmod,
    radians,
    regexp_replace,
    struct,
    when,
)

from trailspark.functions.contour_style import (
    HIKING_CONTOURS,
    ContourStyle,
    LabelStyle,
    height_to_int,
)
from trailspark.functions.expressions import any_of
from trailspark.functions.geometry import (
    explode_segments,
    position_along,
    segment_length,
)
from trailspark.operators.contours.shapes import merge_pieces
from trailspark.operators.contours.styling import contour_map
from trailspark.operators.graph.chains import SEGMENTS_PER_PART, with_part_context
from trailspark.operators.spatial.tiles import tile_of
from trailspark.staging import stage_table

# Standard rendering pixel size in metres on paper, and digit width as a fraction of the font size.
_PIXEL_SIZE_M = 0.00028
_DIGIT_WIDTH = 0.64

# Minimum ratio of chord length to arc length for the line under a label. Rejects gradual U-turns.
_MIN_STRAIGHTNESS = 0.95

_LABEL_COLUMNS = (
    "gid",
    "map_scale",
    "layer",
    "layer_order",
    "height",
    "text",
    "width_m",
    "height_m",
)

_BLOCK_SPACINGS = 16
_CELLS_PER_SPACING = 4


def place_labels(
    contours: DataFrame,
    scales: Sequence[int],
    spacing_mm: float = 25.0,
    tile_pixels: int = 256,
    style: ContourStyle = HIKING_CONTOURS,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Return one row per label and scale, with its line's `gid`, `text`, centre, upright `angle_deg` and size.

    `spacing_mm` is the minimum distance on paper between label centres. Tiles are `tile_pixels` wide at
    every scale and aligned to the map origin.
    """
    labelled_layers = {rule.layer for rule in style.rules if rule.labelled}
    is_labelled = any_of(
        style.layer(name).takes(height_to_int("height"))
        for name in sorted(labelled_layers)
    )
    # Deduplicate first: a duplicate line creates a three-way junction that prevents its neighbours from merging.
    pieces = (
        contours.filter(is_labelled)
        .groupBy("height", "the_geom")
        .agg(F.min("gid").alias("gid"))
    )
    merged = with_part_context(
        stage_table(merge_pieces(pieces, segments_per_part), "lines"), "the_geom", "gid"
    )
    lines = contour_map(merged, scales, style).filter("labelled")
    return _enforce_label_spacing(
        _label_candidates(lines, tile_pixels, style.label), spacing_mm
    ).drop("layer_order")


def _label_candidates(
    lines: DataFrame, tile_pixels: int, label_style: LabelStyle
) -> DataFrame:
    """Return the slots along styled lines that are straight enough and where the label fits within one tile."""
    pixel_size = col("map_scale") * _PIXEL_SIZE_M
    halo_padding = 2 * label_style.halo_radius
    sized = lines.withColumn(
        "text", regexp_replace(col("height").cast("string"), r"\.0$", "")
    ).withColumns(
        {
            "width_m": (
                length("text") * (_DIGIT_WIDTH * label_style.font_size) + halo_padding
            )
            * pixel_size,
            "height_m": (label_style.font_size + halo_padding) * pixel_size,
        }
    )
    tile_size = pixel_size * tile_pixels
    x, y, width, height = map(col, ("x", "y", "width_m", "height_m"))
    cos = F.abs(F.cos(radians("angle_deg")))
    sin = F.abs(F.sin(radians("angle_deg")))
    half_dx = (width * cos + height * sin) / 2
    half_dy = (width * sin + height * cos) / 2
    return (
        _split_into_slots(sized)
        .filter(col("bend_deg") <= label_style.max_char_angle)
        .filter(
            f"hypot(last_x - first_x, last_y - first_y) >= {_MIN_STRAIGHTNESS} * width_m"
        )
        .withColumn(
            "angle_deg",
            expr(
                "pmod(degrees(atan2(last_y - first_y, last_x - first_x)) + 90, 180) - 90"
            ),
        )
        .filter(
            tile_of(x - half_dx, y - half_dy, tile_size)
            == tile_of(x + half_dx, y + half_dy, tile_size)
        )
        .select(*_LABEL_COLUMNS, "x", "y", "angle_deg", "bend_deg")
    )


def _split_into_slots(lines: DataFrame) -> DataFrame:
    """Split lines into slots of length `width_m`, each with its start, midpoint, end and maximum turn angle."""
    segment = col("segment")
    line_window = Window.partitionBy(*_LABEL_COLUMNS, "part").orderBy("segment_pos")
    heading = expr("degrees(atan2(segment.y1 - segment.y0, segment.x1 - segment.x0))")
    entry_heading = expr(
        "degrees(atan2(segment.y0 - point_before.y, segment.x0 - point_before.x))"
    )
    turn_angle = F.abs(
        pmod(
            heading - coalesce(lag(heading).over(line_window), entry_heading) + 180, 360
        )
        - 180
    )

    def interpolate_point(prefix: str, fraction: float) -> list[Column]:
        distance = (col("slot") + fraction) * col("width_m")
        on_segment = distance.between(col("start"), col("end"))
        coordinates = position_along(segment, (distance - col("start")) / col("length"))
        return [
            F.max(when(on_segment, value)).alias(prefix + axis)
            for axis, value in zip("xy", coordinates)
        ]

    return (
        explode_segments(
            lines.select(
                *_LABEL_COLUMNS, "part", "length_before", "point_before", "the_geom"
            ),
            "the_geom",
        )
        .withColumn("length", segment_length(segment))
        .filter("length > 0")
        .withColumns(
            {
                "end": col("length_before") + F.sum("length").over(line_window),
                "turn": turn_angle,
            }
        )
        .withColumn("start", coalesce(lag("end").over(line_window), "length_before"))
        .withColumn(
            "slot",
            expr("explode(sequence(floor(start / width_m), floor(end / width_m)))"),
        )
        .groupBy(*_LABEL_COLUMNS, "slot")
        .agg(
            *interpolate_point("first_", 0.0),
            *interpolate_point("", 0.5),
            *interpolate_point("last_", 1.0),
            expr("max(if(start > slot * width_m, turn, 0D)) AS bend_deg"),
        )
    )


def _enforce_label_spacing(candidates: DataFrame, spacing_mm: float) -> DataFrame:
    """Enforce the minimum label spacing, prioritising higher layers and then straighter slots.

    The map is partitioned into blocks. Non-adjacent blocks cannot conflict, so each pass selects labels in a
    quarter of the blocks in parallel and drops conflicting candidates nearby. Four passes cover all blocks.
    """
    spacing = col("map_scale") * (spacing_mm / 1000)
    priority = struct(-col("layer_order"), "bend_deg", "x", "y", "gid")
    # The best candidate per small cell is sufficient, and caps the rows per block regardless of line density.
    remaining = (
        candidates.withColumns(
            {"east": col("x") / spacing, "north": col("y") / spacing}
        )
        .select("*", struct("*").alias("label"))
        .groupBy(
            "map_scale",
            *(floor(col(axis) * _CELLS_PER_SPACING) for axis in ("east", "north")),
        )
        .agg(min_by("label", priority).alias("label"))
        .select("label.*")
    )
    block_x = col("east") / _BLOCK_SPACINGS
    block_y = col("north") / _BLOCK_SPACINGS
    for x_parity, y_parity in product((0, 1), repeat=2):
        is_active = (pmod(floor(block_x), 2) == x_parity) & (
            pmod(floor(block_y), 2) == y_parity
        )
        # Each group is one active block plus a half-block buffer on every side.
        keys = [
            floor((block_x - x_parity + 0.5) / 2),
            floor((block_y - y_parity + 0.5) / 2),
            "map_scale",
        ]
        remaining = (
            remaining.withColumn("chooses", is_active)
            .groupBy(*keys)
            .applyInArrow(_select_labels_in_block, remaining.schema)
        )
    return remaining.drop("east", "north")


def _select_labels_in_block(rows: pa.Table) -> pa.Table:
    sort_keys = [
        ("layer_order", "descending"),
        *((name, "ascending") for name in ("bend_deg", "x", "y", "gid")),
    ]
    rows = rows.sort_by(sort_keys)
    positions = rows["east"].to_numpy() + 1j * rows["north"].to_numpy()
    keep_mask = np.ones(len(rows), bool)
    for label_idx in np.flatnonzero(rows["chooses"].to_numpy()):
        if keep_mask[label_idx]:
            keep_mask &= np.abs(positions - positions[label_idx]) >= 1
            keep_mask[label_idx] = True
    return rows.filter(keep_mask).drop_columns("chooses")
