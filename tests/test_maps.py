"""Tests for polygon tiling, map views, name label selection and bulk-load files."""

import math
import random
import struct

import pytest

from tests import brute_force
from tests.support import (
    LINE_TYPE,
    assert_same_rows,
    to_coordinates,
    append_input_file,
    create_df,
    make_line,
    open_tables,
    rows_of,
)
from trailspark.functions.geometry import Box
from trailspark.operators.osm.names import select_names
from trailspark.operators.spatial.clipping import clip_lines, cut_parts_into_tiles
from trailspark.queries import maps as queries
from trailspark.schemas import NODES, RELATIONS, WAYS


def test_lines_are_clipped_to_bounding_box(spark):
    ways = [
        make_line((-5, 5), (15, 5), (15, 10), (5, 10), (5, 10), (5, 8)),
        make_line((-1, 1), (1, -1)),
        make_line((3, 3)),
        None,
    ]
    rows = rows_of(
        clip_lines(
            create_df(spark, f"way {LINE_TYPE}", zip(ways)), "way", Box(0, 0, 10, 10)
        )
    )
    assert [to_coordinates(row["way"]) for row in rows] == [
        [(0, 5), (10, 5)],
        [(10, 10), (5, 10), (5, 10), (5, 8)],
    ]


def test_whole_and_split_rings_cover_the_same_tiles(spark):
    star = [
        complex(3, 4) + (40 if step % 2 else 17) * 1j ** (-step / 3)
        for step in (*range(12), 0)
    ]
    ring = [(point.real, point.imag) for point in star]
    rows = [
        (0, 0, make_line(*ring)),
        *((1, part, make_line(*ring[4 * part : 4 * part + 5])) for part in range(3)),
    ]
    tile_rows = rows_of(
        cut_parts_into_tiles(
            create_df(spark, f"id int, part int, way {LINE_TYPE}", rows),
            ["id"],
            tile_size=10.0,
        )
    )
    expected = {
        tile: area
        for tile, area in brute_force.compute_area_per_tile(ring, 10.0).items()
        if area > 0.01
    }
    assert expected[0, 0] == pytest.approx(100) and all(
        row["way"][0] == row["way"][-1] for row in tile_rows
    )
    for ring_id in (0, 1):
        area_by_tile = {
            (row["tile_x"], row["tile_y"]): row["area_m2"]
            for row in tile_rows
            if row["id"] == ring_id
        }
        assert {
            tile: area for tile, area in area_by_tile.items() if abs(area) > 0.01
        } == pytest.approx(expected, abs=1e-3)


def test_chained_and_clustered_label_conflicts_resolve_across_blocks(
    spark, tmp_path, small_tasks
):
    rng = random.Random(0)
    chain = [(n, 19 + n / 1000, 52.0, {"name": "Post"}) for n in range(1, 31)]
    cluster = [
        (
            n,
            rng.gauss(19.01, 0.001),
            rng.gauss(52.0, 0.001),
            {"name": "Stall", "ele": str(n % 3 or "?")},
        )
        for n in range(100, 900)
    ]
    for table, rows in ((NODES, chain + cluster + chain), (WAYS, []), (RELATIONS, [])):
        append_input_file(tmp_path, table, rows)
    expected = brute_force.select_name_labels(open_tables(tmp_path))
    assert_same_rows(
        select_names(create_df(spark, NODES, chain + cluster + chain), block_cells=8),
        expected,
    )
