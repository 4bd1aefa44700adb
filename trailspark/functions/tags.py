"""Map style configuration: which OpenStreetMap tags to keep and how to parse them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, translate, when

from trailspark.functions.expressions import (
    sql_identifier,
    sql_in,
    sql_literal,
    sql_lookup,
)

# Keys that mark a closed way as an area. Kept on all element types.
_POLYGON_KEYS = """
    addr:housenumber aeroway amenity building denomination heritage historic information landuse leisure
    man_made military natural power shop sport tourism waterway wetland
""".split()

# Other keys kept on all element types.
_COMMON_KEYS = """
    admin_level aerialway area barrier bicycle boundary bridge construction disused highway mountain_pass
    name oneway place railway ref religion route smoothness surface tunnel type wood
""".split()

# Keys kept on nodes only.
_NODE_KEYS = "capital ele population".split()

# Keys kept on ways and relations only: the track grade and the trail tags of all conventions.
_WAY_KEYS = """
    tracktype kct_yellow kct_red kct_green kct_blue kct_black complete abandoned marked_trail
    marked_trail_yellow marked_trail_red marked_trail_green marked_trail_blue marked_trail_black colour
    osmc:symbol network iwn
""".split()

# The weight each tag adds to a feature's z-order (drawing order).
_Z_WEIGHTS = (
    ("highway", "primary", 7),
    ("highway", "secondary", 6),
    ("highway", "tertiary", 4),
    ("highway", "residential", 3),
    ("highway", "unclassified", 3),
    ("railway", "rail", 5),
    ("bridge", "yes", 10),
    ("tunnel", "yes", -10),
)

# Columns computed during import. Tag columns must not collide with them.
_RESERVED_COLUMNS = {
    "osm_id",
    "way",
    "x",
    "y",
    "z_order",
    "way_area",
    "n_style_tags",
    "srid",
}


def column_name(key: str) -> str:
    """Return the column name for a tag key, such as `osmc_symbol` for `osmc:symbol`."""
    return key.replace(":", "_")


@dataclass(frozen=True)
class TagStyle:
    """Tag configuration for a map. Relations use the same keys as ways."""

    node_keys: tuple[str, ...] = (*_POLYGON_KEYS, *_COMMON_KEYS, *_NODE_KEYS)
    way_keys: tuple[str, ...] = (*_POLYGON_KEYS, *_COMMON_KEYS, *_WAY_KEYS)
    polygon_keys: tuple[str, ...] = tuple(_POLYGON_KEYS)
    integer_keys: tuple[str, ...] = ("population",)
    z_weights: tuple[tuple[str, str, int], ...] = _Z_WEIGHTS

    def __post_init__(self) -> None:
        reserved = _RESERVED_COLUMNS.intersection(
            map(column_name, (*self.node_keys, *self.way_keys))
        )
        if reserved:
            raise ValueError(
                f"The import computes these columns itself: {', '.join(sorted(reserved))}"
            )

    def keys(self, element_type: str) -> tuple[str, ...]:
        return self.node_keys if element_type == "node" else self.way_keys

    def keys_by_column(self) -> dict[str, str]:
        """Map each of the style's column names to its tag key."""
        return {column_name(key): key for key in (*self.node_keys, *self.way_keys)}


HIKING_STYLE = TagStyle()


def _is_style_tag_sql(key: str, value: str, allowed_keys: Iterable[str]) -> str:
    # Exclude natural=coastline because coastlines come from a separate dataset.
    return f"{sql_in(key, allowed_keys)} AND NOT ({key} = 'natural' AND {value} = 'coastline')"


def is_style_tag(style: TagStyle) -> Column:
    """Check whether the style includes a row's `tag_key` and `tag_value` for its `element_type`."""
    node_sql, way_sql = (
        _is_style_tag_sql("tag_key", "tag_value", style.keys(kind))
        for kind in ("node", "way")
    )
    return expr(f"if(element_type = 'node', {node_sql}, {way_sql})")


def is_polygon_key(style: TagStyle) -> Column:
    """Check whether a row's `tag_key` marks a closed way as an area."""
    return expr(sql_in("tag_key", style.polygon_keys))


def filter_style_tags(style: TagStyle, element_type: str) -> Column:
    """Filter the `tags` map to the entries included in the style."""
    return expr(
        f"map_filter(tags, (k, v) -> {_is_style_tag_sql('k', 'v', style.keys(element_type))})"
    )


def has_area_tags(style: TagStyle) -> Column:
    """Check whether `tags`, already filtered by the style, mark a closed way as an area."""
    has_polygon_key = f"exists(map_keys(tags), k -> {sql_in('k', style.polygon_keys)})"
    return expr(f"coalesce({has_polygon_key} OR tags['area'] IN ('yes', '1'), false)")


def tag(key: str) -> Column:
    """Return `tags[key]` aliased to its column name, or null if the key is missing."""
    return expr(f"tags[{sql_literal(key)}] AS {sql_identifier(column_name(key))}")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def tag_columns(style: TagStyle, element_type: str) -> list[Column]:
    """Extract one typed column per style key from `tags`."""
    return [
        (
            parse_integer(tag(key)).alias(column_name(key))
            if key in style.integer_keys
            else tag(key)
        )
        for key in style.keys(element_type)
    ]


def z_order(weights: Iterable[tuple[str, str, int]]) -> Column:
    """Compute an element's drawing order by summing the `(key, value, weight)` entries that match its `tags`."""
    weights_by_key: dict[str, dict[str, int]] = defaultdict(dict)
    for key, value, weight in weights:
        weights_by_key[key][value] = weight
    lookups = (
        sql_lookup(value_weights, f"tags[{sql_literal(key)}]")
        for key, value_weights in weights_by_key.items()
    )
    return expr(" + ".join(f"coalesce({weight}, 0)" for weight in lookups) or "0")


def parse_elevation_tag() -> Column:
    """Parse the `ele` tag as metres. Accepts forms like '812', '-3.5', '812,4' or '812 m'; others return null."""
    number = regexp_extract(tag("ele"), r"\A *(-?[0-9]+(?:[.,][0-9]+)?)(?: ?m)? *\z", 1)
    return translate(number, ",", ".").try_cast("double")
