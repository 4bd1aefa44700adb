"""Multi-source shortest paths on a block-partitioned graph.

Edges are partitioned spatially into equal-sized blocks, and each block runs Dijkstra's algorithm
independently. A node that is closer to a source than to the block's border is settled, because no
path from outside can be shorter. The remaining strips along the borders are repartitioned into new
blocks and solved recursively.

If sources are so sparse that this stops halving the graph, the blocks stay fixed and exchange border
label updates until convergence. Only blocks with pending updates are processed in each pass.
"""

from __future__ import annotations

import heapq
import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from trailspark.operators.joins import join_lookup
from trailspark.parallel import as_arrays, compute_task_count
from trailspark.staging import stage_table

_LABEL_SCHEMA = "block int, node long, distance double, source long"
_PASSES_PER_COMPACTION = 8


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` with its nearest `source` and the `distance` to it, both null if unreachable.

    `edges` is undirected and has nodes `a` and `b`, a `length` and a spatial sort key `place` that keeps
    nearby edges together. `sources` has a `node` column. Ties are broken by the smallest source id.
    """
    labels = _compute_shortest_paths(
        edges, sources.selectExpr("node", "0D AS distance", "node AS source"), math.inf
    )
    is_reachable = col("distance") < math.inf
    return labels.withColumns(
        {name: when(is_reachable, col(name)) for name in ("distance", "source")}
    )


def _compute_shortest_paths(
    edges: DataFrame, seeds: DataFrame, max_blocks_to_settle: float
) -> DataFrame:
    """Compute the best (`distance`, `source`) label for each `node`, starting from `seeds`."""
    edges = stage_table(edges.select("a", "b", "length", "place"), "links")
    n_blocks = compute_task_count(edges)
    if n_blocks == 1:
        edges = edges.withColumn("block", lit(0))
        start_nodes = _replicate_to_blocks(seeds, edges).withColumn(
            "is_border", lit(False)
        )
        return _solve_within_blocks(edges, start_nodes, n_blocks).drop(
            "block", "is_open"
        )

    partitioned = edges.repartitionByRange(n_blocks, "place", "a", "b")
    edges = stage_table(partitioned.withColumn("block", spark_partition_id()), "blocks")
    border = (
        _ends(edges)
        .groupBy("node")
        .agg(expr("min(block) < max(block) AS is_border"))
        .where("is_border")
    )
    marked_nodes = seeds.withColumn("is_border", lit(False)).unionByName(
        border, allowMissingColumns=True
    )
    start_nodes = stage_table(
        _replicate_to_blocks(stage_table(marked_nodes, "marked_nodes"), edges), "starts"
    )
    if n_blocks > max_blocks_to_settle:
        return _propagate_labels(edges, start_nodes)

    labels = stage_table(_solve_within_blocks(edges, start_nodes, n_blocks), "labels")
    unsettled = stage_table(_best_labels(labels.where("is_open"), "node"), "open_nodes")
    for end in "ab":
        edges = edges.join(unsettled.withColumnRenamed("node", end), end, "left_semi")
    refined_labels = _compute_shortest_paths(
        edges, unsettled.where(col("distance") < math.inf), n_blocks / 2
    )
    settled = labels.where("NOT is_open").drop("block", "is_open")
    return settled.unionByName(
        _best_labels(unsettled.unionByName(refined_labels), "node")
    )


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select("block", explode(array("a", "b")).alias("node"))


def _replicate_to_blocks(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replicate each row to every `block` that contains its `node`."""
    return join_lookup(_ends(edges), df.distinct(), "node").distinct()


def _best_labels(labels: DataFrame, *keys: str) -> DataFrame:
    return (
        labels.groupBy(*keys)
        .agg(F.min(struct("distance", "source")).alias("best"))
        .select(*keys, "best.*")
    )


def _cogroup_by_block(
    edges: DataFrame, labels: DataFrame, n_blocks: int
) -> PandasCogroupedOps:
    """Cogroup edges and labels by block, with roughly one block per task."""
    # Assign new column identities to avoid self-join ambiguity, since the labels may derive from the edges.
    sides = edges.drop("place"), labels.toDF(*labels.columns)
    grouped_edges, grouped_labels = (
        side.repartitionById(n_blocks, "block").groupBy("block") for side in sides
    )
    return grouped_edges.cogroup(grouped_labels)


def _solve_within_blocks(
    edges: DataFrame, start_nodes: DataFrame, n_blocks: int
) -> DataFrame:
    """Label the nodes within each block, setting `is_open` where a path from the border could be better."""

    def solve_block(edge_table: pa.Table, start_table: pa.Table) -> pa.Table:
        block = _Block(edge_table)
        block.spread(block.entries(start_table.filter(~pc.field("is_border"))))
        labels = block.labels(np.arange(len(block.nodes)))
        border = np.searchsorted(
            block.nodes, start_table.filter(pc.field("is_border"))["node"].to_numpy()
        )
        is_open = np.zeros(len(block.nodes), bool)
        is_open[block.spread([(0.0, -math.inf, node) for node in border.tolist()])] = (
            True
        )
        return labels.append_column("is_open", pa.array(is_open))

    return _cogroup_by_block(edges, start_nodes, n_blocks).applyInArrow(
        solve_block, f"{_LABEL_SCHEMA}, is_open boolean"
    )


def _propagate_labels(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Label all reachable nodes by propagating updates between blocks until convergence."""

    def relax_block(edge_table: pa.Table, label_table: pa.Table) -> pa.Table:
        block = _Block(edge_table)
        for entry in block.entries(label_table.filter(~pc.field("is_offer"))):
            block.improve(*entry)
        return block.labels(
            block.spread(block.entries(label_table.filter(pc.field("is_offer"))))
        )

    border = start_nodes.where("is_border").selectExpr("node", "block AS neighbour")
    candidates = start_nodes.where("NOT is_border").drop("is_border")
    known_labels = candidates.limit(0)
    for iteration in count(1):
        # Safe to collect: there is at most one id per block, and one block per task.
        active_blocks = candidates.agg(collect_set("block")).first()[0]
        if not active_blocks:
            return _best_labels(known_labels, "node")
        is_active = f"block IN ({', '.join(map(str, active_blocks))})"
        labels = known_labels.where(is_active).withColumn("is_offer", lit(False))
        labels = labels.unionByName(candidates.withColumn("is_offer", lit(True)))
        cogrouped = _cogroup_by_block(
            edges.where(is_active), labels, len(active_blocks)
        )
        improved = stage_table(
            cogrouped.applyInArrow(relax_block, _LABEL_SCHEMA), "labels"
        )
        known_labels = known_labels.unionByName(improved)
        if iteration % _PASSES_PER_COMPACTION == 0:
            known_labels = stage_table(
                _best_labels(known_labels, "node", "block").sortWithinPartitions(
                    "block"
                ),
                "labels",
            )
        border_updates = improved.join(border, "node").where("neighbour != block")
        candidates = border_updates.selectExpr(
            "node", "neighbour AS block", "distance", "source"
        )


class _Block:
    """In-memory graph for one block. An entry is a tuple of (distance, source, index into `nodes`)."""

    def __init__(self, edge_table: pa.Table) -> None:
        edges = as_arrays(edge_table)
        self.id = edges["block"][0]
        self.nodes, start_indices = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        edge_order = np.argsort(start_indices)
        self._first_link = np.searchsorted(
            start_indices[edge_order], np.arange(len(self.nodes) + 1)
        ).tolist()
        self._ends = np.roll(start_indices, len(edges["a"]))[edge_order].tolist()
        self._lengths = np.tile(edges["length"], 2)[edge_order].tolist()
        self._distances = [math.inf] * len(self.nodes)
        self._sources = [0] * len(self.nodes)

    def entries(self, label_table: pa.Table) -> list[tuple[float, int, int]]:
        indices = np.searchsorted(self.nodes, label_table["node"].to_numpy())
        return list(
            zip(
                label_table["distance"].to_pylist(),
                label_table["source"].to_pylist(),
                indices.tolist(),
            )
        )

    def labels(self, indices: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "block": np.full(len(indices), self.id),
                "node": self.nodes[indices],
                "distance": np.array(self._distances)[indices],
                "source": np.array(self._sources)[indices],
            }
        )

    def improve(self, distance: float, source: int, node: int) -> bool:
        best_distance = self._distances[node]
        if distance > best_distance or (
            distance == best_distance and source >= self._sources[node]
        ):
            return False
        self._distances[node], self._sources[node] = distance, source
        return True

    def spread(self, entries: list[tuple[float, int, int]]) -> np.ndarray:
        """Run Dijkstra's algorithm from `entries` and return the indices of nodes whose labels improved."""
        queue = [entry for entry in sorted(entries) if self.improve(*entry)]
        improved = []
        while queue:
            distance, source, node = heapq.heappop(queue)
            if distance == self._distances[node] and source == self._sources[node]:
                improved.append(node)
                for edge in range(self._first_link[node], self._first_link[node + 1]):
                    entry = (distance + self._lengths[edge], source, self._ends[edge])
                    if self.improve(*entry):
                        heapq.heappush(queue, entry)
        return np.array(improved, np.int64)
