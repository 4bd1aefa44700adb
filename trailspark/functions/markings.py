"""Normalise trail markings from four regional tagging conventions into one marking per colour.

All matching is whole-string, case-sensitive and untrimmed. Empty strings are not treated as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, lit, struct

from trailspark.functions.expressions import sql_in, sql_lookup

COLOURS = ("yellow", "red", "green", "blue", "black")
KCT_COLUMNS = tuple(f"kct_{colour}" for colour in COLOURS)
IDENTITY_TAGS = ("route", "name", "ref", "network")
TRACK_DESCRIPTION_TAGS = (*IDENTITY_TAGS, "complete", "abandoned")
TRACK_TAGS = (*TRACK_DESCRIPTION_TAGS, *KCT_COLUMNS)
MARKING_COLUMNS = (
    *KCT_COLUMNS,
    "marked_trail",
    *(f"marked_trail_{colour}" for colour in COLOURS),
    "osmc_symbol",
    "colour",
)

# Route types and networks that make a line a trail even when it has no colour.
TRAIL_ROUTES = ("foot", "hiking", "horse", "ski", "bicycle")
TRAIL_NETWORKS = ("e-road", "iwn", "rwn", "icn", "ncn", "rcn", "lcn")

# Networks whose routes propagate their route type, name, ref and network to their member ways.
IDENTITY_NETWORKS = ("e-road", "iwn", "rwn")

# Hiking trail grades that the map renders identically.
GRADES = ("major", "local")

# Hex codes accepted in the `colour` tag instead of a name, in all uppercase or all lowercase.
COLOUR_CODES = {
    "yellow": "#FFFF00",
    "red": "#FF0000",
    "green": "#00FF00",
    "blue": "#0000FF",
    "black": "#000000",
}

# Trail kind for each osmc:symbol shape on a white background.
SHAPE_KINDS = {
    "bar": "yes",
    "circle": "yes",
    "corner": "yes",
    "backslash": "learning",
    "L": "ruin",
    "triangle": "peak",
    "bowl": "spring",
    "turned_T": "interesting_object",
    "dot": "horse",
}

# Trail kind for a bar on each coloured background.
BACKGROUND_KINDS = {"orange": "bicycle", "yellow": "ski"}


def symbol_kinds(colour: str) -> dict[str, str]:
    """Map a colour's eleven symbols to trail kinds. Yellow trails use white on coloured backgrounds."""
    bar_colour = "white" if colour == "yellow" else colour
    return {
        **{
            f"{colour}:white:{colour}_{shape}": kind
            for shape, kind in SHAPE_KINDS.items()
        },
        **{
            f"{bar_colour}:{background}:{bar_colour}_bar": kind
            for background, kind in BACKGROUND_KINDS.items()
        },
    }


def has_trail_tag() -> Column:
    """Check whether a raw line has any marking tag other than `marked_trail_black`.

    Unlike a `coalesce`, this chain of null checks can be pushed down to Parquet to skip row groups.
    """
    return F.expr(
        " OR ".join(
            f"{name} IS NOT NULL"
            for name in MARKING_COLUMNS
            if name != "marked_trail_black"
        )
    )


def is_network_route() -> Column:
    """Check whether a line is a walking, riding, skiing or cycling route in a recognised network."""
    return F.expr(
        f"{sql_in('route', TRAIL_ROUTES)} AND {sql_in('network', TRAIL_NETWORKS)}"
    )


def is_track() -> Column:
    """Check whether a normalised line is a trail, meaning it has a colour or is a network route."""
    return (
        F.expr(f"coalesce({', '.join(KCT_COLUMNS)}) IS NOT NULL") | is_network_route()
    )


def is_identity_source() -> Column:
    """Check whether a route is in a network that propagates identity tags to member ways."""
    return F.expr(sql_in("network", IDENTITY_NETWORKS))


def _convention_exprs(colour: str) -> dict[str, str]:
    """Build SQL for a colour's marking under each tagging convention, highest precedence first."""
    # Tags that only give a colour take their kind from the route type, and yield null without one.
    route_kind = "CASE WHEN route = 'bicycle' THEN 'bicycle' WHEN route IS NOT NULL THEN 'yes' END"
    marked_kind = f"nullif({route_kind}, 'bicycle')" if colour == "red" else route_kind
    colour_aliases = dict.fromkeys(
        (colour, COLOUR_CODES[colour], COLOUR_CODES[colour].lower())
    )
    return {
        "kct": f"kct_{colour}",
        "marked_trail_colour": f"marked_trail_{colour}",
        "marked_trail": f"if(marked_trail = '{colour}', {marked_kind}, NULL)",
        "osmc_symbol": sql_lookup(symbol_kinds(colour), "osmc_symbol"),
        "colour": f"if({sql_in('colour', colour_aliases)}, {route_kind}, NULL)",
    }


def _applicable_convention_exprs(colour: str) -> dict[str, str]:
    """Return `_convention_exprs`, ignoring the `colour` tag when any symbol is set, even an unknown one."""
    conventions = _convention_exprs(colour)
    return {
        **conventions,
        "colour": f"if(osmc_symbol IS NULL, {conventions['colour']}, NULL)",
    }


def explicit_marking(colour: str) -> Column:
    """Return the value of the colour-specific Czech or Slovak tag."""
    return F.expr(
        "coalesce({kct}, {marked_trail_colour})".format_map(_convention_exprs(colour))
    )


def marked_trail_marking(colour: str) -> Column:
    """Return the marking from `marked_trail=<colour>`. This tag never produces a red cycle route."""
    return F.expr(_convention_exprs(colour)["marked_trail"])


def osmc_symbol_marking(colour: str) -> Column:
    """Return the marking from the German `osmc:symbol` tag."""
    return F.expr(_convention_exprs(colour)["osmc_symbol"])


def colour_marking(colour: str) -> Column:
    """Return the marking from the generic `colour` tag."""
    return F.expr(_convention_exprs(colour)["colour"])


def marking(colour: str) -> Column:
    """Return the marking from the highest-precedence convention that applies."""
    return F.expr(
        f"coalesce({', '.join(_applicable_convention_exprs(colour).values())})"
    )


def deciding_convention(colour: str) -> Column:
    """Return the name of the convention used by `marking(colour)`, or null if none applies."""
    cases = (
        f"WHEN {expr} IS NOT NULL THEN '{name}'"
        for name, expr in _applicable_convention_exprs(colour).items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def strip_grade(kct_column: str) -> Column:
    """Return the marking with hiking grades normalised to 'yes'."""
    return F.expr(f"if({sql_in(kct_column, GRADES)}, 'yes', {kct_column})")


def per_colour(**fields: Callable[[str], Column]) -> Column:
    """Build an array with one struct per colour, holding `colour` and each field computed for it."""
    return array(
        *(
            struct(
                lit(colour).alias("colour"),
                *(func(colour).alias(name) for name, func in fields.items()),
            )
            for colour in COLOURS
        )
    )


def present_markings() -> Column:
    """Return a normalised line's non-null markings as `(colour, kind)` structs, in `COLOURS` order."""
    pairs = ", ".join(
        f"struct('{colour}' AS colour, kct_{colour} AS kind)" for colour in COLOURS
    )
    return F.expr(f"filter(array({pairs}), marking -> marking.kind IS NOT NULL)")


def max_markings() -> list[Column]:
    """Return aggregate expressions for the maximum marking of each colour in a group."""
    return [F.expr(f"max({name}) AS {name}") for name in KCT_COLUMNS]


def collect_colours() -> Column:
    """Aggregate the colours present in a group into a comma-separated string."""
    return concat_ws(
        ",",
        *(
            F.expr(f"if(count(kct_{colour}) > 0, '{colour}', NULL)")
            for colour in COLOURS
        ),
    )
