"""Connected components by repeated contraction.

Each task finds the components in its partition of the edges. Nodes shared between partitions link those
local components into a much smaller graph, which is solved recursively. Edges are partitioned spatially
while that keeps halving the graph, and then by a random ranking of the nodes, which removes a constant
fraction of them per pass from any graph (Łącki, Mirrokni and Włodarczyk, "Connected components at
scale via local contractions", 2018). The number of passes never depends on a component's diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    xxhash64,
)

from trailspark.functions.geometry import spatial_sort_key
from trailspark.operators.joins import join_lookup
from trailspark.parallel import (
    Arrays,
    partition_by_range,
    map_partitions,
    compute_task_count,
)
from trailspark.staging import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by one of the component's nodes.

    `edges` has integer node ids `a` and `b`, and a spatial sort key `place` that keeps nearby edges together.
    """
    return _compute_components(edges, depth=0, max_tasks_by_place=float("inf"))


def touching_groups(vertices: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the `connected_components` of nodes that share `x`, `y` and the `within` columns.

    Isolated nodes are omitted. Nodes at each point are linked to the minimum node id there, not pairwise.
    """
    point_keys = ["x", "y", *within]
    hubs = vertices.groupBy(*point_keys).agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    edges = join_lookup(vertices, hubs.filter("hub < last"), point_keys).filter(
        "node != hub"
    )
    return connected_components(
        edges.select(
            col("hub").alias("a"),
            col("node").alias("b"),
            spatial_sort_key("x", "y").alias("place"),
        )
    )


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of every node in a forest where each root is its own parent."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def min_component_labels(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum node index in its component, given edges between `a` and `b`."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = find_roots(root)
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def _local_roots(edges: Arrays) -> Arrays:
    """Map each node in a partition to the lowest-rank node in its local component."""
    nodes, first_index, inverse = np.unique(
        np.concatenate([edges["a"], edges["b"]]), True, True
    )
    rank_order = np.argsort(
        np.concatenate([edges["rank_a"], edges["rank_b"]])[first_index]
    )
    nodes = nodes[rank_order]
    root = min_component_labels(
        *np.split(np.argsort(rank_order)[inverse], 2), len(nodes)
    )
    return {
        "node": nodes,
        "root": nodes[root],
        "place": np.full(len(nodes), edges["place"].min()),
    }


def _compute_components(
    edges: DataFrame, depth: int, max_tasks_by_place: float
) -> DataFrame:
    edges = stage_table(edges.select("a", "b", col("place").cast("long")), "edges")
    n_tasks = compute_task_count(edges)
    use_spatial = n_tasks <= max_tasks_by_place
    ranked = edges.withColumns(
        {f"rank_{end}": xxhash64(end, lit(depth)) for end in "ab"}
    )
    keys = ["place" if use_spatial else greatest("rank_a", "rank_b"), "a", "b"]
    local = map_partitions(
        partition_by_range(ranked, n_tasks, *keys),
        _local_roots,
        "node long, root long, place long",
    )
    if n_tasks == 1:
        return local.select("node", col("root").alias("component"))

    # A node has at most one root per task, which bounds the size of the collected sets.
    roots = stage_table(
        local.groupBy("node").agg(
            collect_set("root").alias("roots"), F.min("place").alias("place")
        ),
        "roots",
    ).withColumn("root", array_min("roots"))
    root_edges = (
        roots.select(col("root").alias("a"), explode("roots").alias("b"), "place")
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.min("place").alias("place"))
    )
    merged = stage_table(
        _compute_components(root_edges, depth + 1, n_tasks / 2 if use_spatial else 0),
        "components",
    )
    return roots.join(merged.withColumnRenamed("node", "root"), "root", "left").select(
        "node", coalesce("component", "root").alias("component")
    )
