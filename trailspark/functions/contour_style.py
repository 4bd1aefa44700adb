"""Contour map styling: layer definitions by elevation, and rendering rules for each scale."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import rint

CONTOUR_BROWN = "#b58000"


class Layer(NamedTuple):
    """A contour layer of heights that are multiples of `step`, excluding multiples of `except_step`."""

    name: str
    step: int
    except_step: int | None = None

    def takes(self, rounded_height: Column) -> Column:
        is_step_multiple = rounded_height % self.step == 0
        return (
            is_step_multiple
            if self.except_step is None
            else is_step_multiple & (rounded_height % self.except_step != 0)
        )


class Rule(NamedTuple):
    """Rendering rule for a layer from `min_scale` (inclusive) to `max_scale` (exclusive)."""

    layer: str
    min_scale: int
    max_scale: int
    width: float
    linejoin: str | None
    labelled: bool
    stroke: str = CONTOUR_BROWN


class LabelStyle(NamedTuple):
    """Text attributes for height labels."""

    face_name: str = "DejaVu Sans Book"
    font_size: int = 8
    fill: str = CONTOUR_BROWN
    halo_radius: int = 1
    placement: str = "line"
    max_char_angle: int = 40


@dataclass(frozen=True)
class ContourStyle:
    """Contour layers in drawing order, with their scale rules and label style."""

    layers: tuple[Layer, ...]
    rules: tuple[Rule, ...]
    label: LabelStyle = LabelStyle()

    def __post_init__(self) -> None:
        unknown_layers = {rule.layer for rule in self.rules} - {
            layer.name for layer in self.layers
        }
        if unknown_layers:
            raise ValueError(
                f"Rules name layers that the style lacks: {', '.join(sorted(unknown_layers))}"
            )

    def layer(self, name: str) -> Layer:
        return {layer.name: layer for layer in self.layers}[name]


# Layers and scale rules for the hiking map.
HIKING_CONTOURS = ContourStyle(
    layers=(
        Layer("contours_10", 10, except_step=50),
        Layer("contours_20", 20, except_step=100),
        Layer("contours_50", 50, except_step=100),
        Layer("contours_100", 100),
    ),
    rules=(
        Rule("contours_10", 5_000, 25_000, width=0.5, linejoin=None, labelled=False),
        Rule(
            "contours_20", 25_000, 50_000, width=0.5, linejoin="round", labelled=False
        ),
        Rule("contours_50", 5_000, 25_000, width=0.6, linejoin="round", labelled=True),
        Rule(
            "contours_50", 50_000, 200_000, width=0.6, linejoin="round", labelled=False
        ),
        Rule("contours_100", 5_000, 50_000, width=1.2, linejoin="round", labelled=True),
        Rule(
            "contours_100", 50_000, 200_000, width=1.0, linejoin="round", labelled=True
        ),
    ),
)


def height_to_int(height: Column | str) -> Column:
    """Round a height to whole metres (half to even), returning null on 32-bit integer overflow."""
    return rint(height).try_cast("int")
