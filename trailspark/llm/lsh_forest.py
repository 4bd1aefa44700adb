"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for generating near-duplicate candidates.

Each tree labels a text with several MinHash values. The leaves of every tree are sorted by label, so each trie
node (the leaves sharing a prefix) is a contiguous range of rows. Two texts with Jaccard similarity s share a
prefix of length d with probability s^d, so shorter prefixes increase recall.

The prefix length is chosen per text so that the searched trees reach the target recall. A text in oversized nodes,
such as those caused by boilerplate, can use a shorter prefix and skip those trees. The recall guarantee holds
whichever trees are skipped, because it is computed for a pair that matches in more trees than are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.arrays import (
    binary_array,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    iter_text_batches,
)
from trailspark.llm.columns import expand_struct, total
from trailspark.llm.words import Words
from trailspark.operators.joins import join_lookup
from trailspark.staging import stage_table

_MAX_DEPTH = 16
_LEVELS = 3
_SYMBOL_BYTES = 2
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    `recall` is the minimum probability of finding a match whose similarity is exactly `threshold`.
    A node with more than `crowd` texts is considered oversized.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    trees: int = 32
    crowd: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.depths():
            raise ValueError(
                "No prefix is short enough for this recall at this threshold. Use more trees."
            )

    def spare_trees(self, depth: int) -> int:
        """Return how many trees can be skipped at this prefix length; negative if the target recall is unreachable."""
        p_match = self.threshold**depth
        binomial_pmf = (
            math.comb(self.trees, k) * p_match**k * (1 - p_match) ** (self.trees - k)
            for k in range(self.trees)
        )
        return (
            sum(cdf <= (1 - self.recall) / _LEVELS for cdf in accumulate(binomial_pmf))
            - 1
        )

    def depths(self) -> list[int]:
        """Return the longest prefix lengths that meet the target recall, in descending order."""
        return [
            depth for depth in range(_MAX_DEPTH, 0, -1) if self.spare_trees(depth) >= 0
        ][:_LEVELS]


def compute_signature(text: Column, config: ForestConfig) -> Column:
    """Return a struct of `n_words` and `signature` (the concatenated tree labels, empty if the text has no words)."""

    @arrow_udf("n_words long, signature binary")
    def min_hash(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_signatures(batch, config)
                for batch in iter_text_batches(texts, _BATCH_BYTES)
            ]
        )

    return min_hash(text)


def find_neighbourhoods(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Group rows of `text_id` and `signature` into neighbourhoods, returning `leader`, `text_id` and `searches`.

    A neighbourhood is the union of the searched nodes with the same minimum text id, its `leader`. Texts that
    collide in many trees therefore usually share just one neighbourhood. A text with `searches` set to true must
    be compared with every member of that neighbourhood.
    """
    prefixes = stage_table(_build_prefix_nodes(signatures, config), "paths")
    shared_nodes = (
        prefixes.groupBy("node")
        .agg(count("*").alias("size"), F.min("text_id").alias("leader"))
        .filter("size > 1")
    )
    nodes_by_text = (
        join_lookup(prefixes, shared_nodes, "node")
        .groupBy("text_id")
        .agg(
            sort_array(
                collect_list(struct("size", "depth", "node", "leader")), asc=False
            ).alias("nodes")
        )
    )
    queries = stage_table(
        nodes_by_text.select(
            "text_id", inline(_select_search_nodes(col("nodes"), config))
        ),
        "searches",
    )
    members = join_lookup(prefixes, queries.select("node", "leader").distinct(), "node")
    return (
        queries.select("leader", "text_id", lit(True).alias("searches"))
        .unionByName(members.select("leader", "text_id", lit(False).alias("searches")))
        .groupBy("leader", "text_id")
        .agg(bool_or("searches").alias("searches"))
    )


def _compute_batch_signatures(texts: pa.Array, config: ForestConfig) -> pa.Array:
    words = Words(texts)
    first_word_idx = words.first[:-1][words.counts > 0]
    widths = words.counts[words.counts > 0]
    counts = np.maximum(1, widths - config.shingle_words + 1)
    starts = concat_ranges(first_word_idx, counts)
    widths = np.repeat(np.minimum(widths, config.shingle_words), counts)
    shingles = np.zeros(len(starts), np.uint32)
    for width, hashes in words.window_hashes(config.shingle_words):
        shingles[widths == width] = mix64(hashes[starts[widths == width]]) >> np.uint64(
            32
        )

    n_hashes = config.trees * config.depths()[0]
    multipliers, xor_masks = np.random.default_rng(config.seed).integers(
        0, 1 << 32, (2, n_hashes), np.uint32
    )
    min_hashes = np.empty((n_hashes, len(counts)), np.uint32)
    permuted = np.empty_like(shingles)
    offsets = lengths_to_offsets(counts)[:-1]
    for row, multiplier, xor_mask in zip(min_hashes, multipliers | 1, xor_masks):
        np.multiply(
            np.bitwise_xor(shingles, xor_mask, out=permuted), multiplier, out=permuted
        )
        np.minimum.reduceat(permuted, offsets, out=row)
    symbols = (min_hashes ^ min_hashes >> 16).T.astype(f"<u{_SYMBOL_BYTES}").ravel()
    signatures = binary_array(
        symbols, lengths_to_offsets(n_hashes * (words.counts > 0))
    ).cast(pa.binary())
    return struct_array(n_words=words.counts, signature=signatures)


def _build_prefix_nodes(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Return `text_id`, `depth` and `node` for each prefix that a leaf may share with another leaf in its tree."""
    max_depth = config.depths()[0]
    min_depth = config.depths()[-1]

    @arrow_udf("int")
    def longest_common_prefix(labels: pa.Array) -> pa.Array:
        # In sorted order, the longest common prefix is with an adjacent row. Assume a full match at batch boundaries.
        symbols = (
            to_byte_buffer(labels)[0].view(f"<u{_SYMBOL_BYTES}").reshape(-1, max_depth)
        )
        prefix_lengths = np.pad(
            np.logical_and.accumulate(symbols[1:] == symbols[:-1], axis=1).sum(axis=1),
            1,
            constant_values=max_depth,
        )
        return pa.array(np.maximum(prefix_lengths[1:], prefix_lengths[:-1]), pa.int32())

    label_bytes = max_depth * _SYMBOL_BYTES
    leaves = (
        signatures.filter(length("signature") > 0)
        .withColumn("tree", explode(sequence(lit(0), lit(config.trees - 1))))
        .select(
            "tree",
            substring("signature", col("tree") * label_bytes + 1, label_bytes).alias(
                "label"
            ),
            "text_id",
        )
        .repartitionByRange("tree", "label", "text_id")
        .sortWithinPartitions("tree", "label")
    )
    node_id = xxhash64("tree", substring("label", 1, col("depth") * _SYMBOL_BYTES))
    return (
        expand_struct(
            leaves,
            struct(
                longest_common_prefix.asNondeterministic()("label").alias("matched")
            ),
        )
        .filter(col("matched") >= min_depth)
        .withColumn("depth", explode(sequence(lit(min_depth), "matched")))
        .select("text_id", "depth", node_id.alias("node"))
    )


def _select_search_nodes(nodes: Column, config: ForestConfig) -> Column:
    """Select a text's shared nodes at the depth with the fewest candidates. `nodes` must be sorted largest first."""

    def evaluate_depth(depth: int) -> Column:
        depth_nodes = F.filter(nodes, lambda node: node["depth"] == depth)
        search_nodes = F.filter(
            depth_nodes,
            lambda node, i: (i >= config.spare_trees(depth))
            | (node["size"] <= config.crowd),
        )
        return bind_once(
            search_nodes,
            lambda selected: struct(
                total(selected["size"]).alias("cost"),
                lit(-depth).alias("level"),
                selected.alias("nodes"),
            ),
        )

    return array_min(array(*map(evaluate_depth, config.depths())))["nodes"]
