"""Summit detection and topographic prominence: the minimum descent needed to reach higher ground.

Connected components are merged in descending order of elevation. A summit's saddle is the level at which
its component first merges with one that has a higher peak. Each tile is processed independently, resolving
every summit for which this happens before its component reaches the tile boundary. This leaves a much
smaller graph of:

* boundary nodes (`gate`), the posts shared by adjacent tiles;
* passes, edges weighted by the `level` at which two boundary nodes become connected;
* unresolved peaks, each linked to a boundary node that it reaches at level `cap`.

This graph is contracted across the cluster until it fits in a single task.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    nullif,
)

from trailspark.operators.graph.components import connected_components, find_roots
from trailspark.operators.joins import join_lookup
from trailspark.operators.terrain.grid import (
    MAP_GRID,
    POST_KEY,
    Grid,
    in_tiles,
    valid_posts,
)
from trailspark.parallel import Arrays, as_arrays, map_partitions, compute_task_count
from trailspark.staging import stage_table

_NO_BOUNDARY_NODE = -1
_RESULT_COLUMNS = (*POST_KEY, "elevation", "is_summit", "saddle")
_RESULT_SCHEMA = (
    "grid_col int, grid_row int, elevation double, is_summit boolean, saddle double"
)
_TILE_SCHEMA = f"{_RESULT_SCHEMA}, gate long, cap double, a long, b long, level double"


def summit_prominence(
    dem: DataFrame, grid: Grid = MAP_GRID, tile_size: int = 128
) -> DataFrame:
    """Compute `saddle_m` and `prominence_m` for each post that is higher than all eight of its neighbours.

    Both are null if no higher post is reachable through valid posts.
    """

    def process_tile(tile_key: tuple[pa.Scalar, ...], posts: pa.Table) -> pa.Table:
        return _flood_tile(
            as_arrays(posts),
            *(index.as_py() * tile_size for index in tile_key),
            tile_size,
        )

    tiles = in_tiles(valid_posts(dem, grid), tile_size, margin=1).groupBy(
        "tile_col", "tile_row"
    )
    tile_results = stage_table(
        tiles.applyInArrow(process_tile, _TILE_SCHEMA), "flooded_tiles"
    )
    resolved = [
        tile_results.filter("is_summit AND gate IS NULL").select(*_RESULT_COLUMNS)
    ]
    peaks = tile_results.filter("gate IS NOT NULL").select(
        *_RESULT_COLUMNS, "gate", "cap"
    )
    passes = tile_results.filter("level IS NOT NULL").select("a", "b", "level")

    while compute_task_count(graph := _as_edges(peaks, passes)) > 1:
        peaks = stage_table(_resolve_summits(peaks, passes), "open_tops")
        resolved.append(peaks.filter("NOT is_open").select(*_RESULT_COLUMNS))
        peaks, passes = _merge_boundary_nodes(
            peaks.filter("is_open").drop("is_open"), passes
        )
    resolved.append(map_partitions(graph.repartition(1), _flood_graph, _RESULT_SCHEMA))

    saddle = nullif("saddle", lit(-np.inf))
    return (
        reduce(DataFrame.unionByName, resolved)
        .filter("is_summit")
        .select(
            *POST_KEY,
            "elevation",
            saddle.alias("saddle_m"),
            (F.col("elevation") - saddle).alias("prominence_m"),
        )
    )


def _resolve_summits(peaks: DataFrame, passes: DataFrame) -> DataFrame:
    """Update the saddles of peaks that share a boundary node, and flag unresolved peaks with `is_open`.

    A peak is resolved if a higher peak reaches the node at an equal or higher level, or the node has no passes.
    """
    higher_peaks_window = (
        Window.partitionBy("gate")
        .orderBy(desc("elevation"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_peak_caps = (
        peaks.groupBy("gate", "elevation")
        .agg(F.max("cap").alias("cap"))
        .select(
            "gate",
            "elevation",
            coalesce(F.max("cap").over(higher_peaks_window), lit(-np.inf)).alias(
                "rival_cap"
            ),
        )
    )
    connected_nodes = passes.selectExpr(
        "explode(array(a, b)) AS gate", "true AS leads_on"
    ).distinct()
    return (
        join_lookup(
            peaks.join(higher_peak_caps, ["gate", "elevation"]),
            connected_nodes,
            "gate",
            "left",
        )
        .withColumn("saddle", expr("greatest(saddle, least(cap, rival_cap))"))
        .selectExpr(
            *_RESULT_COLUMNS,
            "gate",
            "cap",
            "leads_on IS NOT NULL AND rival_cap < cap AS is_open",
        )
    )


def _merge_boundary_nodes(
    peaks: DataFrame, passes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each boundary node's highest pass, which at least halves the node count.

    Two nodes in a merged component are connected at exactly the lower of their highest passes (V. King,
    "A simpler minimum spanning tree verification algorithm", 1997), so clamping each `cap` to that
    level preserves the result.
    """
    highest_passes = stage_table(
        passes.selectExpr("stack(2, a, b, b, a) AS (a, b)", "level")
        .groupBy("a")
        .agg(max_by("b", "level").alias("b"), F.max("level").alias("level")),
        "highest_passes",
    )
    components = stage_table(
        connected_components(highest_passes.withColumn("place", F.col("a"))),
        "gate_groups",
    )

    def map_to_component(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(components.withColumnRenamed("node", column), column)
        return joined.drop(column).withColumnRenamed("component", column)

    clamped_peaks = peaks.join(
        highest_passes.selectExpr("a AS gate", "level"), "gate"
    ).withColumn("cap", least("cap", "level"))
    component_passes = (
        map_to_component(map_to_component(passes, "a"), "b")
        .filter("a != b")
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.max("level").alias("level"))
    )
    return stage_table(
        map_to_component(clamped_peaks.drop("level"), "gate"), "open_tops"
    ), stage_table(component_passes, "passes")


def _as_edges(peaks: DataFrame, passes: DataFrame) -> DataFrame:
    """Union passes and peaks into one edge table, encoding each peak as a self-loop on its boundary node `a`."""
    self_loops = peaks.selectExpr(
        *_RESULT_COLUMNS, "gate AS a", "gate AS b", "cap AS level", "true AS is_top"
    )
    return (
        self_loops.unionByName(passes, allowMissingColumns=True).fillna(0).fillna(False)
    )


class _FloodResult(NamedTuple):
    """Each node's saddle (or its boundary node and level if unresolved), and the passes that merge components."""

    saddle: np.ndarray
    gate: np.ndarray
    cap: np.ndarray
    passes: list[tuple[int, int, float]]


def _flood(
    heights: np.ndarray, src: np.ndarray, dst: np.ndarray, levels: np.ndarray
) -> _FloodResult:
    """Run union-find over the edges in descending level order. Nodes of height -inf are boundary nodes."""
    n = len(heights)
    result = _FloodResult(
        np.full(n, -np.inf), np.full(n, _NO_BOUNDARY_NODE), np.zeros(n), []
    )
    parent = list(range(n))
    max_height = heights.tolist()
    boundary_node = [
        node if height == -np.inf else _NO_BOUNDARY_NODE
        for node, height in enumerate(max_height)
    ]
    pending_peaks = [
        [] if height == -np.inf else [node] for node, height in enumerate(max_height)
    ]

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    descending = np.argsort(-levels)
    for high, low, level in zip(
        src[descending].tolist(), dst[descending].tolist(), levels[descending].tolist()
    ):
        high, low = find_root(high), find_root(low)
        if high == low:
            continue
        if (max_height[high], len(pending_peaks[high])) < (
            max_height[low],
            len(pending_peaks[low]),
        ):
            high, low = low, high
        parent[low] = high
        if max_height[low] == max_height[high]:
            pending_peaks[high] += pending_peaks[low]
        elif pending_peaks[low]:
            result.saddle[pending_peaks[low]] = level
        if _NO_BOUNDARY_NODE not in (boundary_node[high], boundary_node[low]):
            result.passes.append((boundary_node[high], boundary_node[low], level))
        boundary_node[high] = max(boundary_node[high], boundary_node[low])
        if boundary_node[high] != _NO_BOUNDARY_NODE and pending_peaks[high]:
            result.gate[pending_peaks[high]], result.cap[pending_peaks[high]] = (
                boundary_node[high],
                level,
            )
            pending_peaks[high] = []
    return result


def _flood_graph(edges: Arrays) -> Arrays:
    """Compute the saddles of all peaks in the output of `_as_edges`.

    This is the entire remaining graph, so boundary nodes are treated as ordinary nodes of minimal height.
    """
    is_peak = edges["is_top"]
    boundary_nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    dst[is_peak] = len(boundary_nodes) + np.arange(is_peak.sum())
    heights = np.concatenate(
        [np.full(len(boundary_nodes), np.finfo(float).min), edges["elevation"][is_peak]]
    )
    saddle = _flood(heights, src, dst, edges["level"]).saddle[len(boundary_nodes) :]
    peaks = {name: edges[name][is_peak] for name in _RESULT_COLUMNS}
    return {**peaks, "saddle": np.maximum(peaks["saddle"], saddle)}


def _flood_tile(posts: Arrays, first_col: int, first_row: int, size: int) -> pa.Table:
    """Compute one tile's peaks and passes. Its last column and row of posts are shared with adjacent tiles."""
    width = size + 3
    col = posts["grid_col"].astype(np.int64) - first_col
    row = posts["grid_row"].astype(np.int64) - first_row
    flat_indices = (row + 1) * width + col + 1
    neighbour_offsets = np.array([1, width - 1, width, width + 1])
    neighbour_offsets = np.concatenate([neighbour_offsets, -neighbour_offsets])
    surface = np.full(width * width, -np.inf)
    surface[flat_indices] = posts["elevation"]

    # From here on, posts are indexed by ascending elevation, excluding the south and west margins.
    in_tile = np.flatnonzero((col >= 0) & (row >= 0))
    in_tile = in_tile[np.lexsort((flat_indices[in_tile], posts["elevation"][in_tile]))]
    col = col[in_tile]
    row = row[in_tile]
    flat_indices = flat_indices[in_tile]
    height = posts["elevation"][in_tile]
    rank_grid = np.full(width * width, -1)
    rank_grid[flat_indices] = ranks = np.arange(len(flat_indices))
    neighbours = rank_grid[flat_indices[:, None] + neighbour_offsets]

    # Assign each post to a peak's region by hill climbing. Only the highest edge between two regions is needed.
    peaks, region = np.unique(
        find_roots(np.maximum(ranks, neighbours.max(axis=1))), return_inverse=True
    )
    src = np.repeat(ranks, 4)
    dst = neighbours[:, :4].ravel()
    crosses_regions = (dst >= 0) & (region[src] != region[dst])
    src = src[crosses_regions]
    dst = dst[crosses_regions]
    descending = np.argsort(-np.minimum(src, dst))
    src, dst = src[descending], dst[descending]
    pair_key = np.minimum(region[src], region[dst]) * len(peaks) + np.maximum(
        region[src], region[dst]
    )
    highest_edges = np.unique(pair_key, return_index=True)[1]
    src, dst = src[highest_edges], dst[highest_edges]

    boundary_nodes = np.flatnonzero((col % size == 0) | (row % size == 0))
    result = _flood(
        np.concatenate([height[peaks], np.full(len(boundary_nodes), -np.inf)]),
        np.concatenate([region[src], region[boundary_nodes]]),
        np.concatenate([region[dst], len(peaks) + np.arange(len(boundary_nodes))]),
        np.concatenate([np.minimum(height[src], height[dst]), height[boundary_nodes]]),
    )

    nodes = np.concatenate([peaks, boundary_nodes])
    node_id = ((col[nodes] + first_col) << 32) | ((row[nodes] + first_row) & 0xFFFFFFFF)
    peak_boundary_node = result.gate[: len(peaks)]
    is_strict_maximum = height[peaks] > surface[
        flat_indices[peaks, None] + neighbour_offsets
    ].max(axis=1)
    peak_rows = {
        **{name: posts[name][in_tile][peaks] for name in (*POST_KEY, "elevation")},
        "is_summit": is_strict_maximum & (np.maximum(col[peaks], row[peaks]) < size),
        "saddle": result.saddle[: len(peaks)],
        "gate": pa.array(
            node_id[peak_boundary_node], mask=peak_boundary_node == _NO_BOUNDARY_NODE
        ),
        "cap": result.cap[: len(peaks)],
    }
    passes = np.array(
        result.passes, dtype=[("a", np.int64), ("b", np.int64), ("level", np.float64)]
    )
    pass_rows = {
        "a": node_id[passes["a"]],
        "b": node_id[passes["b"]],
        "level": passes["level"],
    }
    return pa.concat_tables(
        [pa.table(peak_rows), pa.table(pass_rows)], promote_options="default"
    )
