"""Tests for the graph operators, with tasks small enough that every operator needs multiple passes."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    LINE_TYPE,
    assert_same_rows,
    to_coordinates,
    create_df,
    make_line,
    rows_of,
)
from trailspark.operators.graph.chains import NO_JOINT, merge_lines, order_pieces
from trailspark.operators.graph.components import connected_components
from trailspark.operators.graph.shortest_paths import nearest_source


@pytest.mark.parametrize("places_help", [True, False])
def test_connected_components_of_long_path_star_and_random_edges(
    spark, small_tasks, places_help
):
    rng = random.Random(1)
    path = rng.sample(range(-300, 0), 300)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    edges = [
        *pairwise(path),
        *((2**62, leaf) for leaf in range(200)),
        *random_edges,
        (5000, 5000),
    ]
    rows = [
        (a, b, i if places_help else rng.randrange(1000))
        for i, (a, b) in enumerate(edges)
    ]

    nodes_by_component = defaultdict(set)
    for row in rows_of(
        connected_components(create_df(spark, "a long, b long, place long", rows))
    ):
        nodes_by_component[row["component"]].add(row["node"])
    expected = brute_force.find_connected_components({edge: edge for edge in edges})
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        sorted({n for edge in g for n in edge}) for g in expected
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 12).flatmap(
        lambda n: st.tuples(st.permutations(range(2 * n)), st.integers(0, n))
    )
)
def test_order_pieces_builds_contiguous_chains(case):
    endpoints, n_joints = case
    joints = np.array(
        [end // 2 if end < 2 * n_joints else NO_JOINT for end in endpoints]
    ).reshape(-1, 2)
    order = order_pieces(joints[:, 0], joints[:, 1], np.full(len(joints), 3))
    for leader in set(order.leader):
        chain = sorted(
            np.flatnonzero(order.leader == leader),
            key=lambda piece: order.offset[piece],
        )
        oriented = [
            joints[piece][:: -1 if order.reversed[piece] else 1] for piece in chain
        ]
        assert leader == min(chain) and not order.reversed[leader]
        assert list(order.offset[chain]) == list(range(0, 3 * len(chain), 3))
        assert all(
            previous[1] == current[0] != NO_JOINT
            for previous, current in pairwise(oriented)
        )
        assert oriented[0][0] == oriented[-1][1] and set(order.closed[chain]) == {
            oriented[0][0] != NO_JOINT
        }


@pytest.mark.parametrize("places_help", [True, False])
def test_merge_lines_reassembles_shuffled_pieces(spark, small_tasks, places_help):
    rng = random.Random(2)
    circle = [(9000 * math.cos(i / 50), 9000 * math.sin(i / 50)) for i in range(301)]
    if not places_help:
        rng.shuffle(circle)
    originals = {
        "chain": circle,
        "ring": [*circle[:300], circle[0]],
        "loop": [(0, 0), (1, 1), (0, 0)],
    }
    pieces = [
        (
            name,
            start,
            make_line(
                *points[start : start + 3][:: rng.choice([1, -1]) if start else 1]
            ),
        )
        for name, points in originals.items()
        for start in range(0, len(points) - 1, 2)
    ]
    rng.shuffle(pieces)

    pieces_df = create_df(spark, f"name string, start int, way {LINE_TYPE}", pieces)
    parts = rows_of(
        merge_lines(
            pieces_df, "way", ["name"], col("start"), segments_per_part=70
        ).orderBy("part")
    )
    for name, points in originals.items():
        line_parts = [part for part in parts if part["name"] == name]
        assert {(part["line_id"], part["closed"]) for part in line_parts} == {
            (line_parts[0]["line_id"], name != "chain")
        }
        assert [to_coordinates(part["way"]) for part in line_parts] == [
            points[i : i + 71] for i in range(0, len(points) - 1, 70)
        ]


def test_lines_are_not_merged_at_three_way_junction(spark):
    branches = [(i, make_line((0, 0), (i, 1))) for i in range(3)]
    merged_df = merge_lines(
        create_df(spark, f"id int, way {LINE_TYPE}", branches), "way", [], col("id")
    )
    assert [row["n_pieces"] for row in rows_of(merged_df)] == [1, 1, 1]


@pytest.mark.parametrize("source_spacing", [4, 400])
def test_nearest_source_matches_brute_force_across_blocks(
    spark, small_tasks, source_spacing
):
    rng = random.Random(3)
    main_edges = [
        (node, node + step, float(rng.randint(0, 3)))
        for node in range(330)
        for step in (1, 2)
    ]
    edges = [
        *main_edges,
        (900, 901, 1.0),
        (950, 951, 0.0),
        (951, 952, 2.0),
        (952, 953, 2.0),
    ]
    sources = [*range(0, 330, source_spacing), 7, 7, 953, 951, 950, 999]
    actual_df = nearest_source(
        create_df(
            spark,
            "a long, b long, length double, place long",
            [(*edge, edge[0]) for edge in edges],
        ),
        create_df(spark, "node long", [(node,) for node in sources]),
    )
    expected = brute_force.find_nearest_sources(edges, sources)
    assert_same_rows(
        actual_df,
        [
            {"node": n, "distance": d, "source": source}
            for n, (d, source) in expected.items()
        ],
    )
