"""Assign contour lines to layers and style them for each map scale.

The style is a small set of constants, so it is embedded in the query plan as literals. A single scan covers
all layers and scales, without a join or a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    when,
)

from trailspark.functions.contour_style import (
    HIKING_CONTOURS,
    ContourStyle,
    Rule,
    height_to_int,
)
from trailspark.functions.expressions import any_of
from trailspark.functions.geometry import BOX_COLUMNS, n_items
from trailspark.operators.spatial.boxes import features_in_windows

_RULES_TYPE = """array<struct<
    layer:string, min_scale:int, max_scale:int, width:double, linejoin:string, labelled:boolean, stroke:string>>"""


def _rules_literal(style: ContourStyle) -> Column:
    return from_json(
        lit(json.dumps([rule._asdict() for rule in style.rules])), _RULES_TYPE
    )


def contours_in_layer(
    contours: DataFrame, layer: str, style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Filter contours to a single layer, such as `contours_50`."""
    return contours.filter(style.layer(layer).takes(height_to_int("height")))


def drawn_contours(
    contours: DataFrame, style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Return one row per line that belongs to at least one layer, with its `rounded_height`."""
    rounded = contours.withColumn("rounded_height", height_to_int("height"))
    return rounded.filter(
        any_of(layer.takes(col("rounded_height")) for layer in style.layers)
    )


def contour_layers(
    contours: DataFrame, style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Return one row per line and `layer` matching its `rounded_height`, with a 1-based `layer_order`."""
    height = col("rounded_height")
    layers = array(*(when(layer.takes(height), layer.name) for layer in style.layers))
    return (
        contours.withColumn("rounded_height", height_to_int("height"))
        .select("*", posexplode(layers).alias("layer_order", "layer"))
        .filter("layer IS NOT NULL")
        .withColumn("layer_order", col("layer_order") + 1)
    )


def style_contours(
    layered: DataFrame, style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Expand each `contour_layers` row to one row per rule for its layer, adding the rule's scale range and stroke."""
    return (
        layered.withColumn("rule", explode(_rules_literal(style)))
        .filter("rule.layer = layer")
        .select(
            *layered.columns,
            *(f"rule.{field}" for field in Rule._fields if field != "layer"),
        )
    )


def contours_at_scale(styled: DataFrame, scales: Sequence[int]) -> DataFrame:
    """Expand each `style_contours` row to one row per `map_scale` in `scales` at which its rule applies."""
    map_scale = explode(lit(sorted(set(scales))).cast("array<int>"))
    return styled.withColumn("map_scale", map_scale).filter(
        "min_scale <= map_scale AND map_scale < max_scale"
    )


def contour_map(
    contours: DataFrame, scales: Sequence[int], style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Return the styled features to render at each of the given `scales`."""
    return contours_at_scale(
        style_contours(contour_layers(contours, style), style), scales
    )


def contour_labels(
    styled: DataFrame, style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Return the `style_contours` rows that have an elevation label, adding the label's text attributes."""
    return styled.filter("labelled").withColumns(
        {name: lit(value) for name, value in style.label._asdict().items()}
    )


def group_windows_by_view(
    windows: DataFrame, max_ids_per_group: int = 4096
) -> DataFrame:
    """Collect `window_ids` by bounding box and scale, so windows with the same view can share a lookup."""
    id_bucket = expr(f"window_id div {max_ids_per_group}")
    grouped = windows.groupBy("map_scale", *BOX_COLUMNS, id_bucket).agg(
        collect_set("window_id").alias("window_ids")
    )
    return grouped.select("map_scale", *BOX_COLUMNS, "window_ids")


def contours_in_windows(
    contours: DataFrame, windows: DataFrame, style: ContourStyle = HIKING_CONTOURS
) -> DataFrame:
    """Join each window to the lines visible in it at its `map_scale`, adding the style rule and `n_points`.

    The layer is part of the join key, so a zoomed-out view is never compared against its hidden detail layers.
    """
    views = windows.select("*", inline(_rules_literal(style))).filter(
        "min_scale <= map_scale AND map_scale < max_scale"
    )
    lines = contour_layers(contours.withColumn("n_points", n_items("the_geom")), style)
    return features_in_windows(lines, "the_geom", views, on=["layer"])
