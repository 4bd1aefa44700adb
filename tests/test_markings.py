"""Tests for normalizing the four trail tagging conventions, with hand-computed expected results."""

from tests.support import create_df, rows_of
from trailspark.functions.markings import COLOURS
from trailspark.operators.trails.extraction import (
    normalize_markings,
    select_track_candidates,
)
from trailspark.schemas import LINES

# Each case is (input tags, expected colours, whether the line is a trail).
CASES = [
    ({"kct_red": "major", "marked_trail_red": "yes"}, {"red": "major"}, True),
    (
        {"marked_trail_blue": "ruin", "marked_trail": "blue", "route": "hiking"},
        {"blue": "ruin"},
        True,
    ),
    ({"marked_trail": "green", "route": "hiking"}, {"green": "yes"}, True),
    ({"marked_trail": "green", "route": "bicycle"}, {"green": "bicycle"}, True),
    ({"marked_trail": "green"}, {}, False),
    ({"colour": "#00ff00", "route": "bus"}, {"green": "yes"}, True),
    ({"colour": "red", "route": ""}, {"red": "yes"}, True),
    ({"marked_trail": "red", "route": "bicycle"}, {}, False),
    (
        {"marked_trail": "red", "route": "bicycle", "colour": "red"},
        {"red": "bicycle"},
        True,
    ),
    (
        {"osmc_symbol": "red:white:red_bar", "colour": "blue", "route": "hiking"},
        {"red": "yes"},
        True,
    ),
    (
        {
            "osmc_symbol": "red:white:red_bar:A:black",
            "colour": "red",
            "route": "hiking",
        },
        {},
        False,
    ),
    ({"osmc_symbol": "", "colour": "red", "route": "hiking"}, {}, False),
    ({"osmc_symbol": "white:orange:white_bar"}, {"yellow": "bicycle"}, True),
    ({"osmc_symbol": "white:yellow:white_bar"}, {"yellow": "ski"}, True),
    ({"osmc_symbol": "yellow:orange:yellow_bar"}, {}, False),
    ({"colour": "#FFff00", "route": "hiking"}, {}, False),
    ({"colour": "Red", "route": "hiking"}, {}, False),
    ({"marked_trail_black": "yes"}, {"black": "yes"}, False),
    ({"marked_trail_black": "yes", "colour": "pink"}, {"black": "yes"}, True),
    (
        {"marked_trail_black": "yes", "route": "foot", "network": "rwn"},
        {"black": "yes"},
        True,
    ),
    ({"route": "bicycle", "network": "lcn"}, {}, True),
    ({"route": "hiking", "network": "nwn"}, {}, False),
    ({"kct_black": ""}, {"black": ""}, True),
    (
        {
            "kct_red": "no",
            "marked_trail": "blue",
            "osmc_symbol": "green:yellow:green_bar",
            "route": "ski",
        },
        {"red": "no", "green": "ski", "blue": "yes"},
        True,
    ),
]


def _create_lines_df(spark, tag_sets):
    return create_df(
        spark,
        LINES,
        [{"osm_id": osm_id, **tags} for osm_id, tags in enumerate(tag_sets)],
    )


def _collect_colours(spark, tag_sets):
    rows = rows_of(
        normalize_markings(_create_lines_df(spark, tag_sets)).orderBy("osm_id")
    )
    return [
        {
            colour: row[f"kct_{colour}"]
            for colour in COLOURS
            if row[f"kct_{colour}"] is not None
        }
        for row in rows
    ]


def test_first_matching_convention_takes_precedence(spark):
    assert _collect_colours(spark, [tags for tags, _, _ in CASES]) == [
        colours for _, colours, _ in CASES
    ]


def test_select_track_candidates_keeps_only_trails(spark):
    selected_ids = {
        row["osm_id"]
        for row in rows_of(
            select_track_candidates(
                _create_lines_df(spark, [tags for tags, _, _ in CASES])
            )
        )
    }
    assert [index in selected_ids for index in range(len(CASES))] == [
        is_trail for _, _, is_trail in CASES
    ]


def test_normalizes_all_supported_osmc_symbols(spark):
    shapes = "bar circle corner backslash L triangle bowl turned_T dot".split()
    kinds = "yes yes yes learning ruin peak spring interesting_object horse".split()
    expected = {
        f"{c}:white:{c}_{shape}": {c: kind}
        for c in COLOURS
        for shape, kind in zip(shapes, kinds)
    }
    for colour in ("red", "green", "blue", "black"):
        expected[f"{colour}:orange:{colour}_bar"] = {colour: "bicycle"}
        expected[f"{colour}:yellow:{colour}_bar"] = {colour: "ski"}
    assert _collect_colours(
        spark, [{"osmc_symbol": symbol} for symbol in expected]
    ) == list(expected.values())


def test_normalizes_colour_names_and_hex_codes(spark):
    aliases = {
        "yellow": "yellow #FFFF00 #ffff00",
        "red": "red #FF0000 #ff0000",
        "green": "green #00FF00 #00ff00",
        "blue": "blue #0000FF #0000ff",
        "black": "black #000000",
    }
    expected = {
        alias: {colour: "yes"}
        for colour, values in aliases.items()
        for alias in values.split()
    }
    assert _collect_colours(
        spark, [{"colour": alias, "route": "hiking"} for alias in expected]
    ) == list(expected.values())
