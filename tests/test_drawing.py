"""Tests for trail rendering geometry: tile clipping, offset strokes and GeoJSON export."""

import json
import math
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import brute_force
from tests.support import LINE_TYPE, to_coordinates, create_df, make_line, rows_of
from trailspark.functions.projection import project_coordinates
from trailspark.operators.spatial.tiles import cut_into_tiles
from trailspark.operators.trails.drawing import merge_strokes, offset_strokes
from trailspark.plans import trails as jobs
from trailspark.queries import trails as queries
from trailspark.schemas import LINES
from trailspark.sources.folder import TableFolder


def _collect_tile_pieces(spark, *points):
    rows = rows_of(
        cut_into_tiles(
            create_df(spark, f"way {LINE_TYPE}", [(make_line(*points),)]),
            "way",
            tile_size=10.0,
        )
    )
    return [(row["tile_x"], row["tile_y"], to_coordinates(row["way"])) for row in rows]


def test_clipping_includes_crossed_tiles_without_vertices(spark):
    assert _collect_tile_pieces(spark, (15, 5), (-5, 5), (-5, 6), (5, 6)) == [
        (1, 0, [(15, 5), (10, 5)]),
        (0, 0, [(10, 5), (0, 5)]),
        (-1, 0, [(0, 5), (-5, 5), (-5, 6), (0, 6)]),
        (0, 0, [(0, 6), (5, 6)]),
    ]


def test_clipping_assigns_boundaries_to_east_or_north_tile_and_ignores_corner_touches(
    spark,
):
    assert [
        piece[:2]
        for piece in _collect_tile_pieces(spark, (5, 5), (10, 5), (10, 8), (5, 8))
    ] == [(0, 0), (1, 0), (0, 0)]
    assert [piece[:2] for piece in _collect_tile_pieces(spark, (5, 15), (15, 5))] == [
        (0, 1),
        (1, 0),
    ]


def _collect_offset_lines(spark, *ways):
    rows = [
        {"osm_id": i, "kct_red": "yes", "kct_blue": "ski", "way": make_line(*way)}
        for i, way in enumerate(ways)
    ]
    strokes = offset_strokes(
        merge_strokes(create_df(spark, LINES, rows)), lane_width=2.0
    )
    lines = [
        [(round(x, 9), round(y, 9)) for x, y in to_coordinates(row["way"])]
        for row in rows_of(strokes)
    ]
    return sorted(min(points, points[::-1]) for points in lines)


def test_colours_stay_on_same_side_across_ways_with_opposite_directions(spark):
    assert _collect_offset_lines(
        spark, [(0, 0), (0, 0), (10, 0)], [(10, 10), (10, 0)]
    ) == [
        [(0, -1), (11, -1), (11, 10)],
        [(0, 1), (9, 1), (9, 10)],
    ]


def test_offset_lines_of_ring_are_closed(spark):
    outer, inner = _collect_offset_lines(
        spark, [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], [(50, 50), (50, 50)]
    )
    assert outer == [(-1, -1), (-1, 11), (11, 11), (11, -1), (-1, -1)]
    assert inner == [(1, 1), (1, 9), (9, 9), (9, 1), (1, 1)]


def test_offset_lines_of_hairpin_have_no_spikes(spark):
    hairpin = [(0, 0), (100, 0), (0, 1), (100, 1), (0, 1.5)]
    for offset_line in _collect_offset_lines(spark, hairpin):
        assert all(
            min(
                brute_force.distance_to_segment(p, *segment)
                for segment in pairwise(hairpin)
            )
            <= 2
            for p in offset_line
        )


def _is_self_intersecting(points):
    def cross_product(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    return any(
        cross_product(a, b, c) * cross_product(a, b, d) < -1e-9
        and cross_product(c, d, a) * cross_product(c, d, b) < -1e-9
        for (a, b), (c, d) in combinations(pairwise(points), 2)
    )


def test_bend_radius_smaller_than_offset_causes_no_self_intersection(spark):
    bend = [
        (0.3 * math.sin(step / 4), 0.3 - 0.3 * math.cos(step / 4)) for step in range(11)
    ]
    for offset_line in _collect_offset_lines(
        spark,
        [
            *((x, 0) for x in range(-20, 0)),
            *bend,
            *((-0.8 * k, 0.6 + 0.6 * k) for k in range(1, 20)),
        ],
    ):
        assert not _is_self_intersecting(offset_line)


def test_offset_lines_stay_connected_across_parts(spark):
    corners = [(0, 0), (20, 0), (20, 20), (0, 20), (0, 0)]
    rows = [
        {"osm_id": 1, "kct_red": "yes", "kct_blue": "ski", "way": make_line(*segment)}
        for segment in pairwise(corners)
    ]
    parts = rows_of(
        offset_strokes(
            merge_strokes(create_df(spark, LINES, rows), segments_per_part=1),
            lane_width=2.0,
        )
    )
    assert len(parts) == 8
    assert {
        value
        for part in parts
        for point in to_coordinates(part["way"])
        for value in point
    } == {-1, 1, 19, 21}


def test_sample_offset_lines_self_intersect_only_if_source_lines_do(
    spark, data, target
):
    tracks = jobs.extract_full(TableFolder(spark, data), target)
    self_intersecting_ids = {
        row["min_osm_id"]
        for row in rows_of(merge_strokes(tracks))
        if _is_self_intersecting(to_coordinates(row["way"]))
    }
    strokes = rows_of(jobs.publish_colour_strokes(tracks, target))
    assert {
        row["min_osm_id"]
        for row in strokes
        if _is_self_intersecting(to_coordinates(row["way"]))
    } <= self_intersecting_ids


def test_geojson_export_writes_one_feature_per_line(spark, target):
    properties = {
        "osm_id": 2**53 + 1,
        "name": 'a "b"\n\\ Żleb ',
        "ref": "",
        "route": None,
    }
    rows = [
        {
            **properties,
            "way": make_line((500_000, 459_309.209), (637_253.161, 461_197.243)),
        },
        {"osm_id": 2},
    ]
    for _ in range(2):
        jobs.export_geojson(
            create_df(spark, LINES, rows).select(*properties, "way"), target
        )
    with pytest.raises(PySparkException, match="stopped"):
        jobs.export_geojson(
            create_df(spark, LINES, rows).withColumn(
                "name", raise_error("stopped").cast("string")
            ),
            target,
        )
    files = Path(target.path, jobs.TRACK_FEATURES).rglob("part-*")
    (feature,) = (
        json.loads(line) for file in files for line in file.read_text().splitlines()
    )
    expected_coordinates = [
        pytest.approx([19, 52], abs=1e-7),
        pytest.approx([21, 52], abs=1e-7),
    ]
    geometry = {"type": "LineString", "coordinates": expected_coordinates}
    assert feature == {
        "type": "Feature",
        "geometry": geometry,
        "properties": properties,
    }
