"""Data skew tests on synthetic data where one hot key or duplicate group holds a third of all rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import LINE_TYPE, configured, create_df, physical_plan, rows_of
from trailspark.operators.osm.importing import assemble_ways
from trailspark.operators.trails.extraction import tracks_full, tracks_simple
from trailspark.operators.trails.routes import compute_route_continuity
from trailspark.operators.trails.similarity import (
    find_near_duplicates,
    find_overlapping_routes,
)
from trailspark.operators.trails.surroundings import (
    compute_length_in_reserves,
    find_points_of_interest,
)
from trailspark.schemas import LINES

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def tiny_executors(spark):
    """Lower Spark's size thresholds so the test data is planned like a terabyte-scale dataset."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    }
    with configured(spark, settings):
        yield


def _rows(spark, *columns, count=N_ROWS):
    """Select `columns` from a skewed range: `id` starts at 1, and `key` is 1 in every third row, otherwise `id`."""
    ids = spark.range(1, count + 1, numPartitions=8)
    return ids.selectExpr("id", "if(id % 3 = 1, 1, id) AS key").selectExpr(*columns)


def _create_lines_df(spark, way_id_expr, n_routes):
    ways = _rows(
        spark,
        f"{way_id_expr} AS osm_id",
        "transform(array(0D, 2D), y -> struct(double(id) AS x, y)) AS way",
    )
    routes = _rows(spark, "-id AS osm_id", "'yes' AS kct_red", count=n_routes)
    return create_df(spark, LINES, []).unionByName(ways, True).unionByName(routes, True)


@pytest.mark.parametrize("extract", [tracks_full, tracks_simple])
def test_rows_with_hot_way_id_are_spread_across_partitions(spark, extract):
    rels = _rows(
        spark, "id", "sequence(100 * id - 99, 100 * id) AS parts", count=N_ROWS // 100
    )
    tracks = extract(_create_lines_df(spark, "key", N_ROWS // 100), rels).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = Counter(
        row["task"] for row in rows_of(tracks) if row["kct_red"] == "yes"
    )
    assert (
        partition_counts.total() == N_ROWS
        and max(partition_counts.values()) < N_ROWS / 10
    )


def test_assemble_ways_uses_skew_join_for_duplicated_hot_node(spark):
    nodes = _rows(spark, "key AS id", "19 + key / 1e6 AS lon", "52D AS lat")
    ways = assemble_ways(
        _rows(spark, "id", "array(3 * id - 1, 1, 3 * id) AS refs", count=N_ROWS // 3),
        nodes,
    )
    assert Counter(len(row["way"]) for row in rows_of(ways)) == {3: N_ROWS // 3}
    assert "skew=true" in physical_plan(ways)


def test_overlapping_routes_are_not_joined_once_per_shared_way(spark):
    n_routes, n_shared = 200, 2000
    rels = _rows(
        spark,
        "id",
        f"array_append(sequence(1L, {n_shared}), {n_shared} + id) AS parts",
        count=n_routes,
    )
    pairs = rows_of(
        find_overlapping_routes(_create_lines_df(spark, "id", n_routes), rels)
    )
    metrics = Counter(
        (row["n_shared"], row["shared_m"], row["jaccard"]) for row in pairs
    )
    assert metrics == {
        (n_shared, 2 * n_shared, n_shared / (n_shared + 2)): n_routes
        * (n_routes - 1)
        // 2
    }


def test_long_shared_way_is_not_traversed_once_per_route(spark):
    """All routes share way 1, which has many pieces. Each adds a branch, and every second branch is disconnected."""
    n_routes = N_ROWS // 3

    def build_way_expr(*points):
        return f"array({', '.join(f'struct(double({x}) AS x, double({y}) AS y)' for x, y in points)}) AS way"

    lines = create_df(spark, LINES, [])
    for columns in (
        ("1L AS osm_id", build_way_expr(("id - 1", 0), ("id", 0))),
        ("id + 1 AS osm_id", build_way_expr(("id", "id % 2"), ("id", 3))),
        ("-id AS osm_id", "'yes' AS kct_red"),
    ):
        lines = lines.unionByName(_rows(spark, *columns, count=n_routes), True)
    routes = rows_of(
        compute_route_continuity(
            lines, _rows(spark, "id", "array(1L, id + 1) AS parts", count=n_routes)
        )
    )
    assert Counter(
        (row["n_ways"], row["n_sections"], row["longest_m"]) for row in routes
    ) == {
        (2, 1, n_routes + 3): n_routes // 2,
        (2, 2, n_routes): n_routes // 2,
    }


def test_duplicate_trails_are_not_cross_joined_with_points_of_interest(spark):
    way_expr = "transform(array(-10D, 10D), dx -> struct(500000 + dx AS x, 459300D AS y)) AS way"
    nodes = _rows(
        spark, "id", "19D AS lon", "52D AS lat", "map('amenity', 'bench') AS tags"
    )
    pois = rows_of(
        find_points_of_interest(_rows(spark, "id + 6 AS osm_id", way_expr), nodes)
    )
    assert Counter((row["osm_id"], round(row["distance_m"])) for row in pois) == {
        (7, 9): N_ROWS
    }


def test_duplicate_reserves_are_not_cross_joined_with_trails(spark):
    square = "arrays_zip(array(0D, 9D, 9D, 0D, 0D), array(0D, 0D, 9D, 9D, 0D))"
    reserves = _rows(
        spark,
        "id AS osm_id",
        "string(id) AS name",
        "'nature_reserve' AS leisure",
        f"{square}::{LINE_TYPE} AS way",
    )
    tracks = _rows(
        spark,
        "id AS osm_id",
        "transform(array(7D, 20D), y -> struct(id / 1e4 AS x, y)) AS way",
    )
    lengths = rows_of(compute_length_in_reserves(tracks, reserves))
    assert Counter((row["n_ways"], round(row["length_m"])) for row in lengths) == {
        (N_ROWS, 2 * N_ROWS): N_ROWS
    }


def test_pairs_of_heavily_duplicated_route_are_spread_across_partitions(spark):
    """A third of the routes are identical. Each of the others has one extra way, making it a near duplicate of them."""
    count = 3300
    rels = _rows(
        spark,
        "id",
        "array_append(sequence(1L, 9L), if(key = 1, 1, 9 + key)) AS parts",
        count=count,
    )
    pairs_df = find_near_duplicates(rels, threshold=0.9).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = rows_of(
        pairs_df.groupBy("task").agg(
            F.count("*").alias("n"), expr("count_if(jaccard = 1) AS equal")
        )
    )
    n_duplicates = count // 3
    total = sum(row["n"] for row in partition_counts)
    assert (
        sum(row["equal"] for row in partition_counts)
        == n_duplicates * (n_duplicates - 1) // 2
    )
    assert total == n_duplicates * (n_duplicates - 1) // 2 + n_duplicates * (
        count - n_duplicates
    )
    assert max(row["n"] for row in partition_counts) < total / 4
