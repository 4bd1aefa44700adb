"""Tests for tracing, loading, styling, simplifying and labelling contour lines."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_coordinates,
    append_input_file,
    count_scanned_files,
    create_df,
    make_line,
    rows_of,
    run_sql,
)
from trailspark.functions.geometry import Box
from trailspark.operators.contours import styling
from trailspark.operators.contours.labelling import place_labels
from trailspark.operators.contours.shapes import simplify
from trailspark.operators.contours.tracing import (
    SIDES,
    contour_segments,
    stitch_contours,
    trace_contours,
)
from trailspark.operators.terrain.grid import Grid
from trailspark.operators.terrain.relief import contour_differences
from trailspark.plans import contours as jobs
from trailspark.queries import contours as queries
from trailspark.schemas import CONTOUR_TEXT, CONTOURS, DEM, SAMPLES
from trailspark.sources.folder import TableFolder

TEN_METRE_GRID = Grid(cell_size=10)


def _make_random_terrain():
    rng = random.Random(1)
    return [
        (col, row, float(rng.randrange(-10, 30, 5)))
        for col, row in product(range(-7, 8), repeat=2)
    ]


def test_peak_produces_single_anticlockwise_ring(spark):
    dem = create_df(
        spark,
        DEM,
        [
            (col, row, 15.0 if col == row == 1 else 5.0)
            for col, row in product(range(3), repeat=2)
        ],
    )
    (ring,) = rows_of(trace_contours(dem, grid=TEN_METRE_GRID))
    assert (ring["height"], ring["closed"]) == (10, True)
    anticlockwise_ring = [(5, 10), (10, 5), (15, 10), (10, 15), (5, 10)]
    assert set(pairwise(to_coordinates(ring["the_geom"]))) == set(
        pairwise(anticlockwise_ring)
    )


@pytest.mark.parametrize(
    ("corners", "expected"),
    [
        ((16.0, 6.0, 6.0, 16.0), {"SE", "NW"}),
        ((14.0, 6.0, 6.0, 14.0), {"SE", "NW"}),
        ((12.0, 6.0, 6.0, 12.0), {"SW", "NE"}),
        ((10.0, 6.0, 6.0, 6.0), {"SW"}),
        ((10.0, 10.0, 10.0, 10.0), set()),
        ((16.0, 6.0, 6.0, None), set()),
    ],
)
def test_single_cell_segments_connect_expected_sides(spark, corners, expected):
    dem = create_df(
        spark,
        DEM,
        [(*grid_point, z) for grid_point, z in zip(product((0, 1), repeat=2), corners)],
    )
    assert {
        SIDES[s["from_side"]] + SIDES[s["to_side"]]
        for s in rows_of(contour_segments(dem))
    } == expected


def test_stitching_is_independent_of_tile_size_and_partitioning(spark, small_tasks):
    segments = contour_segments(
        create_df(spark, DEM, _make_random_terrain()), interval=12.5
    )

    def collect_stitched_lines(tile_size):
        rows = rows_of(stitch_contours(segments, 12.5, tile_size))
        return sorted(
            (
                row["height"],
                row["closed"],
                sorted(pairwise(to_coordinates(row["the_geom"]))),
            )
            for row in rows
        )

    baseline = collect_stitched_lines(tile_size=1000)
    assert collect_stitched_lines(tile_size=3) == baseline
    assert Counter(
        (height, *a, *b)
        for height, _, line_segments in baseline
        for a, b in line_segments
    ) == Counter(
        (s["height"], s["x0"], s["y0"], s["x1"], s["y1"]) for s in rows_of(segments)
    )


def test_generated_contours_round_trip_through_wkt(spark, tmp_path, target):
    source = TableFolder(
        spark, append_input_file(tmp_path, DEM, _make_random_terrain())
    )
    jobs.generate_contours(source, target)
    contours, quarantine = jobs.load_contours(target.read(CONTOUR_TEXT), target)
    assert (
        quarantine.isEmpty()
        and contours.select("gid").distinct().count() == contours.count()
    )
    select_exprs = ("height", "string(the_geom) AS points")
    assert_same_rows(
        contours.selectExpr(*select_exprs),
        trace_contours(source.read(DEM)).selectExpr(*select_exprs),
    )


def test_invalid_rows_are_quarantined_with_original_wkt(spark, tmp_path, target):
    # Synthetic WKT; the first three values are deliberately invalid.
    wkt_values = [
        None,
        "LINESTRING (1 2,3",
        "LINESTRING (1 2,3 1e999)",
        "MULTILINESTRING ((1 2,3 4),(5 6,7 8))",
    ]
    source = TableFolder(
        spark,
        append_input_file(
            tmp_path, CONTOUR_TEXT, [(i, None, wkt) for i, wkt in enumerate(wkt_values)]
        ),
    )
    contours, quarantine = jobs.load_contours(source.read(CONTOUR_TEXT), target)
    rejected = rows_of(quarantine.orderBy("fid"))
    assert [row["wkt"] for row in rejected] == wkt_values[:3] and len(
        {row["reason"] for row in rejected}
    ) == 3
    assert [(row["fid"], row["srid"]) for row in rows_of(contours)] == [
        (3, 2180),
        (3, 2180),
    ]


def test_assigns_layers_by_height_and_scale(spark):
    heights = [10.0, 9.6, 10.5, 20.0, -20.0, 50.0, 150.0, 0.0, 100.0, 15.0, 3e9, None]
    contours = create_df(spark, CONTOURS, enumerate(heights))
    features = rows_of(
        styling.contour_map(
            contours, [4_999, 5_000, 24_999, 25_000, 50_000, 199_999, 200_000]
        )
    )
    fine_counts = {10: 5, 50: 2, 100: 2}
    coarse_counts = {50: 2, 100: 2}
    expected_counts = {
        5_000: fine_counts,
        24_999: fine_counts,
        25_000: {20: 2, 100: 2},
        50_000: coarse_counts,
        199_999: coarse_counts,
    }
    assert Counter((row["map_scale"], row["layer"]) for row in features) == {
        (scale, f"contours_{interval}"): count
        for scale, layers in expected_counts.items()
        for interval, count in layers.items()
    }


def test_contour_map_resumes_after_last_completed_stage(
    spark, tmp_path, target, monkeypatch
):
    samples = [
        ("a", 19 + east / 2000, 52 + north / 2000, 7 * east)
        for east, north in product(range(20), repeat=2)
    ]
    source = TableFolder(spark, append_input_file(tmp_path, SAMPLES, samples))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "publish_features", lambda *_: 1 / 0)
        jobs.build_contour_map(source, target)
    dem_path = target.location(DEM.name)
    contours_path = target.location(CONTOURS.name)

    n_features = jobs.build_contour_map(source, target).count()
    assert n_features > 0 and (
        target.location(DEM.name),
        target.location(CONTOURS.name),
    ) == (dem_path, contours_path)
    assert jobs.build_contour_map(source, target).count() == n_features

    assert jobs.build_contour_map(source, target, interval=20).count() < n_features
    assert target.location(DEM.name) == dem_path


def test_simplified_lines_stay_within_tolerance(spark, data, duck):
    lines = {
        r["gid"]: to_coordinates(r["the_geom"])
        for r in run_sql(duck, "FROM contour WHERE len(the_geom) >= 2")
    }
    rows = rows_of(queries.simplify_contours(spark, data))
    assert sorted(row["gid"] for row in rows) == sorted(lines)
    for row in rows:
        points, indices = lines[row["gid"]], [
            int(pos) for pos in row["kept"].split(",")
        ]
        assert (indices[0], indices[-1] + 1, len(indices)) == (
            0,
            row["n_points"],
            row["n_kept"],
        ) and indices == sorted(set(indices))
        for start, end in pairwise(indices):
            assert all(
                brute_force.distance_to_segment(p, points[start], points[end]) <= 14
                for p in points[start:end]
            )
    assert sum(row["n_kept"] for row in rows) == sum(
        brute_force.douglas_peucker_count(line, 14) for line in lines.values()
    )


def test_simplify_handles_degenerate_lines(spark):
    spike = make_line((0, 0), (100, 0), (50, 0))
    ring = make_line((0, 0), (5, 0), (5, 5), (0, 0))
    contours = create_df(
        spark,
        CONTOURS,
        [
            (i, None, geometry)
            for i, geometry in enumerate([None, make_line((1, 1)), spike, ring])
        ],
    )
    assert [row["the_geom"] for row in rows_of(simplify(contours).orderBy("gid"))] == [
        spike,
        make_line((0, 0), (0, 0)),
    ]


def test_simplify_preserves_very_long_zigzag(spark):
    points = [(50 * i, 40 * (i & 1)) for i in range(100_000)]
    (row,) = rows_of(
        simplify(create_df(spark, CONTOURS, [(1, None, make_line(*points))]))
    )
    assert to_coordinates(row["the_geom"]) == points


def test_simplify_retains_only_corners_of_narrowing_zigzag(spark):
    corners = [
        (0, 0),
        *((60 * (i + 1), 0 if i % 2 else 3000 - 2 * i) for i in range(600)),
    ]
    points = [(0, 0)]
    for segment_index, ((x0, y0), (x1, y1)) in enumerate(pairwise(corners)):
        n_steps = 2 if segment_index % 2 else 20
        points += [
            (x0 + (x1 - x0) * k / n_steps, y0 + (y1 - y0) * k / n_steps)
            for k in range(1, n_steps + 1)
        ]
    (row,) = rows_of(
        simplify(create_df(spark, CONTOURS, [(1, None, make_line(*points))]))
    )
    assert to_coordinates(row["the_geom"]) == corners


def test_ring_nesting_treats_multipart_ring_as_single_ring(spark, tmp_path):
    cone = [
        (col, row, 45 - 4 * math.hypot(col - 12, row - 12))
        for col, row in product(range(25), repeat=2)
    ]
    # Centre the cone where four tiles meet so that its rings are stitched from multiple fragments.
    source = TableFolder(
        spark,
        append_input_file(
            tmp_path, DEM, [(col - 12, row - 12, height) for col, row, height in cone]
        ),
    )

    def compute_nesting(segments_per_part):
        target = TableFolder(spark, str(tmp_path / str(segments_per_part)))
        jobs.generate_contours(source, target, segments_per_part=segments_per_part)
        n_rows = (
            jobs.load_contours(target.read(CONTOUR_TEXT), target)
            .contours.filter("closed")
            .count()
        )
        rings = {
            row["gid"]: row
            for row in rows_of(queries.contour_ring_nesting(spark, target.path))
        }
        summaries = [
            {
                "area": ring["area_m2"],
                "kind": ring["kind"],
                "parent": rings.get(ring["parent_gid"], {}).get("area_m2"),
            }
            for ring in rings.values()
        ]
        return n_rows, summaries

    (n_unsplit_rows, unsplit_rings), (n_split_rows, split_rings) = compute_nesting(
        100_000
    ), compute_nesting(10)
    assert n_split_rows > n_unsplit_rows == len(unsplit_rings) == 5
    assert_same_rows(split_rings, unsplit_rings, tolerance=0.01)


def test_labels_cover_all_scales_and_are_independent_of_line_splits(spark):
    wave = [(50 * i, 9000 + 400 * math.sin(i / 30)) for i in range(2001)]
    contours = create_df(
        spark,
        CONTOURS,
        [(i, 1200.0, make_line(*wave[i : i + 11])) for i in range(0, 2000, 10)],
    )
    labels = rows_of(place_labels(contours, [100_000, 160_000]))
    assert all(
        n >= 100_000 / (0.05 * scale)
        for scale, n in Counter(label["map_scale"] for label in labels).items()
    )
    assert len({label["map_scale"] for label in labels}) == 2
    assert_same_rows(
        place_labels(contours, [100_000, 160_000], segments_per_part=25), labels
    )


def test_flags_incorrect_heights_but_not_survey_noise(spark):
    dem = create_df(
        spark,
        DEM,
        [(col, row, 10.0 * col) for col, row in product(range(42), range(3))],
    )
    # The contour survey has a +9 m bias relative to the DEM, with up to 3 m of noise. Two lines have incorrect heights.
    errors = {gid: 9 + 3 * math.sin(gid) for gid in range(40)} | {7: 59.0, 20: -21.0}
    lines = [
        (gid, 10.0 * gid + error, make_line((50 * gid, 10), (50 * gid, 60)))
        for gid, error in errors.items()
    ]
    uphill_line = (40, 209.0, make_line((500, 10), (1500, 10)))
    differences = contour_differences(
        create_df(spark, CONTOURS, [*lines, uphill_line]), dem
    )
    assert sorted(row["gid"] for row in rows_of(differences.filter("is_off"))) == [
        7,
        20,
        40,
    ]


def test_viewport_read_prunes_partitions_by_scale_and_sheet(spark, tmp_path, target):
    lines = [
        (gid, 100.0, make_line((200_000 * gid, 0), (200_000 * gid + 500, 500)))
        for gid in range(4)
    ]
    jobs.publish_features(
        TableFolder(spark, append_input_file(tmp_path, CONTOURS, lines)), target
    )
    features = jobs.read_features_in_view(
        target, 25_000, Box(199_000, -100, 200_100, 100)
    )
    assert [(row["gid"], row["map_scale"]) for row in rows_of(features)] == [
        (1, 25_000)
    ]
    assert count_scanned_files(features) == 1


def test_labels_lie_on_contours_and_respect_spacing_and_tile_bounds(spark, data, duck):
    labels = rows_of(queries.contour_label_positions(spark, data))
    lines = run_sql(duck, "FROM contour WHERE len(the_geom) >= 2")
    assert {label["map_scale"] for label in labels} == {
        5_000,
        10_000,
        25_000,
        50_000,
        100_000,
    }
    for label in labels:
        centre, rotation = (label["x"], label["y"]), 1j ** (label["angle_deg"] / 90)
        segments = (
            s
            for row in lines
            if row["height"] == label["height"]
            for s in pairwise(to_coordinates(row["the_geom"]))
        )
        assert (
            min(
                brute_force.distance_to_segment(centre, *segment)
                for segment in segments
            )
            < 1e-6
        )
        assert (
            float(label["text"]) == label["height"]
            and abs(label["angle_deg"]) <= 90
            and label["bend_deg"] <= 40
        )
        assert label["layer"] == "contours_100" or label["map_scale"] <= 10_000
        corner_offsets = (
            complex(a * label["width_m"], b * label["height_m"])
            for a, b in product((-0.5, 0.5), repeat=2)
        )
        corners = [complex(*centre) + rotation * offset for offset in corner_offsets]
        tile_size = 256 * 0.00028 * label["map_scale"]
        assert (
            len(
                {
                    (corner.real // tile_size, corner.imag // tile_size)
                    for corner in corners
                }
            )
            == 1
        )
    for a, b in combinations(labels, 2):
        if a["map_scale"] == b["map_scale"]:
            assert (
                math.hypot(a["x"] - b["x"], a["y"] - b["y"])
                >= 0.025 * a["map_scale"] - 1e-6
            )


def test_labels_span_straight_line_and_skip_zigzag(spark):
    straight_parts = [
        (i, 100.0, make_line((20 * i - 9000, 500), (20 * i - 8980, 500)))
        for i in range(900)
    ]
    zigzag = (
        1000,
        200.0,
        make_line(*((10 * i, 5500 + 10 * (i & 1)) for i in range(900))),
    )
    labels = rows_of(
        place_labels(create_df(spark, CONTOURS, [*straight_parts, zigzag]), [10_000])
    )
    assert {label["text"] for label in labels} == {"100"}
    assert all(
        250 <= b - a < 750
        for a, b in pairwise([-9250, *sorted(label["x"] for label in labels), 9250])
    )
