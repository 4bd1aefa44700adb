"""Test the spatial joins against brute-force reference results."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.support import (
    LINE_TYPE,
    assert_same_rows,
    configured,
    create_df,
    make_line,
    physical_plan,
    rows_of,
)
from trailspark.functions.geometry import BOX_COLUMNS
from trailspark.operators.joins import (
    blocked_join,
    count_rows_per_key,
    find_skewed_keys,
    join_lookup,
)
from trailspark.operators.spatial.boxes import box_join
from trailspark.operators.spatial.lines import count_crossings, nearest_line
from trailspark.operators.spatial.nearest_higher import nearest_higher
from trailspark.operators.spatial.rings import length_in_rings, points_in_rings

BOX_SCHEMA = "xmin double, ymin double, xmax double, ymax double"


def _assert_box_join(spark, left, right, **options):
    pairs_df = box_join(
        create_df(
            spark, f"a int, {BOX_SCHEMA}", [(i, *box) for i, box in enumerate(left)]
        ),
        create_df(
            spark, f"b int, {BOX_SCHEMA}", [(i, *box) for i, box in enumerate(right)]
        ),
        cell_size=10.0,
        **options,
    )
    expected = [
        {"a": i, "b": j}
        for (i, a), (j, b) in product(enumerate(left), enumerate(right))
        if None not in a + b
        and all(max(a[k], b[k]) <= min(a[k + 2], b[k + 2]) for k in (0, 1))
    ]
    assert_same_rows(pairs_df, expected)


def _make_random_boxes(rng, count, spread, sizes):
    corners = (
        (rng.randint(-20, 20) * spread, rng.randint(-20, 20) * spread)
        for _ in range(count)
    )
    return [(x, y, x + rng.choice(sizes), y + rng.choice(sizes)) for x, y in corners]


def test_box_join_returns_each_pair_once_for_mixed_box_sizes(spark):
    rng = random.Random(1)
    sizes = [0.0, 5.0, 10.0, 160.0, 161.0, 5e3, 1e9, -5.0]
    edge_cases = [
        (None, 0.0, 1.0, 1.0),
        (-1.7e308, -1.7e308, 1.7e308, 1.7e308),
        (1e300, 1e300, 1e300, 1e300),
    ]
    _assert_box_join(
        spark,
        _make_random_boxes(rng, 150, 5.0, sizes) + edge_cases,
        _make_random_boxes(rng, 150, 5.0, sizes) + edge_cases,
    )


def test_box_join_returns_all_pairs_in_skewed_cells(spark):
    rng = random.Random(2)
    dense_params = (0.01, [0.0, 0.02])
    duplicate_boxes = [(33.0, 33.0, 39.0, 39.0)] * 30 + [(-500.0, 0.0, 500.0, 1.0)] * 9
    left, right = (
        _make_random_boxes(rng, 300, *dense_params) + duplicate_boxes for _ in range(2)
    )
    _assert_box_join(spark, left, right, block_rows=8)


def test_box_join_with_empty_side_returns_no_pairs(spark):
    _assert_box_join(spark, [], [(0.0, 0.0, 1.0, 1.0)])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_blocked_join_distributes_skewed_key_across_partitions(spark, adaptive):
    left, right = (
        spark.range(200).selectExpr("if(id < 150, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    skewed_keys_df = find_skewed_keys(
        count_rows_per_key(left, right, ["key"]), block_rows=10
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": adaptive,
        },
    ):
        pairs_df = blocked_join(left, right, ["key"], skewed_keys_df, block_rows=10)
        assert_same_rows(pairs_df, left.join(right, "key"))
        assert (
            max(
                row["count"]
                for row in rows_of(pairs_df.groupBy(spark_partition_id()).count())
            )
            < 150**2 / 4
        )


@pytest.mark.parametrize("width", [900, 17_000])
def test_box_join_distributes_identical_boxes_across_partitions(spark, width):
    def create_boxes_df(id_column, low, high):
        return spark.range(3000).selectExpr(
            f"id AS {id_column}",
            *(
                f"{v}D AS {column}"
                for v, column in zip((low, low, high, high), BOX_COLUMNS)
            ),
        )

    pairs_df = box_join(
        create_boxes_df("a", 0, width),
        create_boxes_df("b", 410, 410.1),
        cell_size=1000.0,
    )
    partition_counts_df = pairs_df.groupBy(spark_partition_id()).count()
    counts = [row["count"] for row in rows_of(partition_counts_df)]
    assert sum(counts) == 3000**2 and len(counts) >= 4 and max(counts) < 3000**2 / 2
    shuffles = [
        line
        for line in physical_plan(partition_counts_df).splitlines()
        if "Exchange hashpartitioning(_cell_hash" in line
    ]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_blocked_join_drops_unmatched_skewed_key(spark):
    left = spark.range(200).selectExpr("if(id < 150, 0, id) AS key", "id AS a")
    right = spark.range(100, 300).selectExpr("id AS key", "id AS b")
    skewed_keys_df = find_skewed_keys(
        count_rows_per_key(left, right, ["key"]), block_rows=10
    )
    assert [row["key"] for row in rows_of(skewed_keys_df)] == [0]
    assert_same_rows(
        blocked_join(left, right, ["key"], skewed_keys_df, block_rows=10),
        left.join(right, "key"),
    )


def test_join_lookup_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id & 1 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, settings):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key")
        assert len(rows_of(joined_df)) == 60_000
        assert "skew=true" in physical_plan(joined_df)


def test_count_crossings_and_nearest_line_handle_very_long_segments(spark):
    diagonal_df = create_df(
        spark,
        f"line_id long, way {LINE_TYPE}",
        [(1, make_line((-3e6, -3e6), (3e6, 3e6)))],
    )
    other_lines = [
        (2, make_line((-9e3, -9001), (9e3, 9001), (9e3, 0))),
        (3, make_line((5, 5), (6, 0))),
        (4, None),
    ]
    assert rows_of(
        count_crossings(
            diagonal_df, create_df(spark, f"other long, way {LINE_TYPE}", other_lines)
        )
    ) == [{"line_id": 1, "other": 2, "n_crossings": 2}]
    nearest_df = nearest_line(
        create_df(spark, "x double, y double", [(1e6, 1e6 + 2), (0.0, 9.0)]),
        diagonal_df,
        radius=5,
    )
    assert_same_rows(
        nearest_df, [{"x": 1e6, "y": 1e6 + 2, "line_id": 1, "distance_m": math.sqrt(2)}]
    )


def _make_comb_ring():
    """Build a comb-shaped ring with enough horizontal and vertical edges to be split into bands."""
    teeth = [
        point
        for y in range(0, 640, 16)
        for point in ((64, y), (64, y + 8), (8, y + 8), (8, y + 16))
    ]
    return [(0, 0), *teeth, (0, 640), (0, 0)]


def test_points_in_rings_excludes_boundary_points(spark):
    points = list(product(range(-4, 72, 4), range(-4, 648, 4)))
    inside_df = points_in_rings(
        create_df(spark, "x double, y double", points),
        create_df(
            spark, f"id int, ring {LINE_TYPE}", [(1, make_line(*_make_comb_ring()))]
        ),
    )
    expected = [
        (x, y) for x, y in points if 0 < y < 640 and 0 < x < (64 if y % 16 == 4 else 8)
    ]
    assert sorted((row["x"], row["y"]) for row in rows_of(inside_df)) == expected


def test_length_in_rings_counts_boundary_once(spark):
    rng = random.Random(3)
    slanted_ring = [(0, 0), (60, 300), (0, 600), (60, 600), (0, 300), (60, 0), (0, 0)]
    rings = [_make_comb_ring(), _make_comb_ring()[::-1], slanted_ring]
    ways = [
        [(4 * rng.randint(-2, 18), 4 * rng.randint(-2, 162)) for _ in range(3)]
        for _ in range(40)
    ]
    ways += [[(-9, y), (99, y)] for y in range(0, 660, 4)] + [
        _make_comb_ring(),
        slanted_ring,
        [(3, 15), (90, 450)],
        [(4, 4), (4, 4)],
    ]
    lengths_df = length_in_rings(
        create_df(
            spark,
            f"line int, way {LINE_TYPE}",
            [(i, make_line(*way)) for i, way in enumerate(ways)],
        ),
        create_df(
            spark,
            f"area int, ring {LINE_TYPE}",
            [(i, make_line(*ring)) for i, ring in enumerate(rings)],
        ),
    )
    expected = [
        {"line": i, "area": j, "length_m": length_m}
        for (i, way), (j, ring) in product(enumerate(ways), enumerate(rings))
        if (length_m := brute_force.length_inside(way, ring))
    ]
    assert_same_rows(lengths_df.filter("length_m > 1e-9"), expected, tolerance=1e-7)


@pytest.mark.parametrize("spread", [0.5, 30_000.0])
def test_nearest_higher_matches_brute_force_at_any_distance(spark, spread):
    rng = random.Random(4)

    def sample_coordinate():
        return rng.randint(-12, 12) * rng.choice([spread, 100.0])

    points = [
        (
            i,
            sample_coordinate(),
            sample_coordinate(),
            rng.choice([1.0, 5.0, 5.0, 5.0, i / 50]),
        )
        for i in range(400)
    ]
    expected = [
        {"id": i, "distance_m": nearest[0], "higher_id": nearest[1]}
        for i, x, y, z in points
        for nearest in [
            min(
                ((math.hypot(u - x, v - y), j) for j, u, v, w in points if w > z),
                default=(None, None),
            )
        ]
    ]
    result_df = nearest_higher(
        create_df(spark, "id long, x double, y double, height double", points)
    )
    assert_same_rows(result_df.drop("x", "y", "height"), expected)
