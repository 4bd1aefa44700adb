"""Tests for line geometry, projection and well-known text (WKT) expressions."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import array, struct

from tests.support import LINE_TYPE, to_coordinates, create_df, make_line, rows_of
from trailspark.functions.geometry import line_length, way_area, z_curve_key
from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    from_epsg,
    unproject_line,
    project_coordinates,
    utm_zone,
)
from trailspark.functions.wkt import line_from_wkt, line_to_wkt, parse_lines

BRITISH_GRID = TransverseMercator(
    27700, -2, 0.9996012717, 400_000, -100_000, 49, 6_377_563.396, 299.3249646
)


def _evaluate(spark, expression, values, data_type=LINE_TYPE):
    df = create_df(spark, f"id int, input {data_type}", enumerate(values))
    return [
        row["output"]
        for row in rows_of(df.orderBy("id").select(expression.alias("output")))
    ]


def test_length_of_degenerate_lines_is_zero(spark):
    lines = [
        None,
        [],
        make_line((1, 1)),
        make_line((1, 1), (1, 1)),
        make_line((0, 0), (3, 4), (3, 5)),
    ]
    assert _evaluate(spark, line_length("input"), lines) == [0, 0, 0, 0, 6]


def test_only_rings_have_an_area(spark):
    square = [(0, 0), (10, 0), (10, 10), (0, 10)]
    bow_tie = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]
    lines = [
        None,
        [],
        make_line(*square),
        make_line((0, 0), (1, 1), (0, 0)),
        make_line(*square, (0, 0)),
        make_line(*bow_tie),
    ]
    assert _evaluate(spark, way_area("input"), lines) == [
        None,
        None,
        None,
        None,
        100,
        0,
    ]


def test_area_is_bit_identical_for_any_start_vertex_and_direction(spark):
    rng = random.Random(1)
    points = [
        (250_000 + 900 * rng.random(), 200_000 + 900 * rng.random()) for _ in range(20)
    ]
    rings = [
        make_line(*(points[i:] + points[: i + 1])[::step])
        for i in range(20)
        for step in (1, -1)
    ]
    assert len(set(_evaluate(spark, way_area("input"), rings))) == 1


def test_z_curve_key_orders_cells_by_quadrant(spark):
    cells = (
        spark.range(16)
        .selectExpr("id & 3 AS x", "id >> 2 AS y")
        .orderBy(z_curve_key("x", "y"))
    )
    assert [(row["x"] // 2, row["y"] // 2) for row in rows_of(cells)] == [
        quadrant for quadrant in [(0, 0), (1, 0), (0, 1), (1, 1)] for _ in range(4)
    ]


def test_projection_matches_control_points(spark):
    control_points = [
        (19.0, 0.0, 500000.000, -5300000.000),
        (19.0, 52.0, 500000.000, 459309.209),
        (21.0, 52.0, 637253.161, 461197.243),
        (20.0, 49.25, 572753.369, 154091.466),
        (16.0, 51.0, 289574.315, 352412.267),
    ]
    for row in rows_of(
        project_coordinates(
            create_df(
                spark, "lon double, lat double, e double, n double", control_points
            )
        )
    ):
        assert math.hypot(row["x"] - row["e"], row["y"] - row["n"]) < 0.001


def test_projection_matches_published_british_grid_example(spark):
    point_df = create_df(
        spark,
        "lon double, lat double",
        [(1 + 43 / 60 + 4.5177 / 3600, 52 + 39 / 60 + 27.2531 / 3600)],
    )
    (row,) = rows_of(project_coordinates(point_df, BRITISH_GRID))
    assert (row["x"], row["y"]) == pytest.approx((651_409.903, 313_177.270), abs=0.001)


@pytest.mark.parametrize(
    ("code", "place", "expected"),
    [
        (32631, (0.0, 0.0), (166_021.443, 0.0)),
        (32631, (3.0, 90.0), (500_000.0, 9_997_964.943)),
        (32731, (3.0, -45.0), (500_000.0, 5_017_049.600)),
    ],
)
def test_from_epsg_resolves_utm_zones(spark, code, place, expected):
    (row,) = rows_of(
        project_coordinates(
            create_df(spark, "lon double, lat double", [place]), from_epsg(code)
        )
    )
    assert (row["x"], row["y"]) == pytest.approx(expected, abs=0.001)


@pytest.mark.parametrize("code", [3857, 25801, 32661])
def test_from_epsg_rejects_unsupported_codes(code):
    with pytest.raises(ValueError):
        from_epsg(code)


@pytest.mark.parametrize("projection", [POLAND_1992, utm_zone(34), BRITISH_GRID])
def test_projection_round_trip_preserves_lon_lat(spark, projection):
    points_df = create_df(
        spark, "lon double, lat double", product((5.0, 14.0, 25.0), (-30.0, 49.0, 70.0))
    )
    projected_df = project_coordinates(points_df, projection).withColumn(
        "way", array(struct("x", "y"))
    )
    for row in rows_of(
        projected_df.withColumn("back", unproject_line("way", projection))
    ):
        assert row["back"] == [pytest.approx([row["lon"], row["lat"]], abs=1e-9)]


def test_wkt_round_trip_preserves_coordinates(spark):
    lines = [
        None,
        [],
        make_line((1, 2)),
        make_line((0.1 + 0.2, -1e-300), (1.2345678901234567e22, 250000.12)),
    ]
    assert _evaluate(spark, line_from_wkt(line_to_wkt("input")), lines) == lines


def test_parse_lines_accepts_only_well_formed_2d_lines(spark):
    valid = [
        " linestring\t( 1 2 ,\n+3. .4e1 ) ",
        "MULTILINESTRING((1 2,3 4), (1 2,3 4))",
    ]
    # Synthetic examples of malformed or unsupported WKT.
    invalid = [
        None,
        "",
        "LINESTRING EMPTY",
        "LINESTRING (1 2)",
        "LINESTRING (1 2,3 4",
        "LINESTRING (1 2,3 4,)",
        "LINESTRING (1 2,3-4)",
        "LINESTRING (1 2,nan nan)",
        "LINESTRING (1 2,3 4) x",
        "LINESTRING Z (1 2 3,4 5 6)",
        "MULTILINESTRING ()",
        "MULTILINESTRING ((1 2,3 4),(5 6))",
        "POLYGON ((1 2,3 4,5 6,1 2))",
    ]
    line = make_line((1, 2), (3, 4))
    assert (
        _evaluate(spark, parse_lines("input"), valid + invalid, "string")
        == [[line], [line, line]] + [None] * 13
    )


def test_very_long_wkt_parses_without_truncation(spark):
    points = [(float(i), float(-i)) for i in range(200_000)]
    wkt = f"LINESTRING ({','.join(f'{x} {y}' for x, y in points)})"
    (lines,) = _evaluate(spark, parse_lines("input"), [wkt], "string")
    assert to_coordinates(lines[0]) == points
