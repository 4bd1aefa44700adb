"""Jaccard similarity self-join over word shingles, and near-duplicate removal.

Exact duplicates are collapsed first. An LSH forest groups the distinct texts into candidate neighbourhoods, where
exact similarity is computed. Large neighbourhoods are split into bounded-size tiles distributed across tasks. Pairs
are never shuffled: for each text, a tile returns only its link count and one edge that preserves connectivity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from trailspark.llm.columns import expand_struct, text_bytes
from trailspark.llm.lsh_forest import (
    ForestConfig,
    find_neighbourhoods,
    compute_signature,
)
from trailspark.llm.shingle_overlap import (
    near_consensus,
    count_overlaps,
    find_similar_pairs,
)
from trailspark.llm.tables import deduplicate_documents
from trailspark.operators.graph.components import (
    connected_components,
    min_component_labels,
)
from trailspark.operators.joins import join_lookup
from trailspark.parallel import repartition_for_fanout
from trailspark.staging import stage_table

DEFAULT_FOREST = ForestConfig()
BLOCK_WORDS = 400_000

# Minimum word count per text when sizing blocks, which also bounds the number of texts per block.
_MIN_WORDS = 800
_CONSENSUS_SAMPLE_SIZE = 15


def jaccard_join(
    docs: DataFrame,
    forest: ForestConfig = DEFAULT_FOREST,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each document.

    Two documents are linked if the Jaccard similarity of their normalised word shingles is at least the forest's
    threshold. `n_links` counts the other documents linked to each one, including exact duplicates. A class is a
    connected component, identified by its smallest id. Every link is verified, and each is found with probability
    at least the forest's recall. A task compares two blocks of about `block_words` words at a time.

    In a large cluster of near duplicates, texts close enough to the consensus form a *core*. They are guaranteed to
    be linked, so their links are counted without pairwise comparison. Only texts outside the core each take time
    proportional to the cluster size.

    A text shorter than a shingle is treated as one shingle. A text without words is linked only to its exact
    duplicates, and null text is treated as empty. Rows with the same id and text are deduplicated to one result.
    Null ids sort last. Other columns are ignored.
    """
    corpus = _Corpus(docs, forest, block_words)
    if corpus.large.isEmpty():
        comparisons = corpus.compare(corpus.members)
    else:
        cores = corpus.cores()
        members = corpus.members.drop("core").join(
            cores.selectExpr("text_id", "root AS core"), "text_id", "left"
        )
        members = join_lookup(
            members,
            members.groupBy("leader").agg(mode("core").alias("main")),
            "leader",
            "left",
        )
        members = stage_table(
            members.withColumn("inner", expr("ifnull(core = main, false)")), "members"
        )
        comparisons = corpus.compare(members).unionByName(cores)
    components = stage_table(corpus.components(comparisons), "classes")
    link_counts = comparisons.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    texts = join_lookup(
        components, _component_representatives(components), "component", "left"
    ).join(link_counts, "text_id", "left")
    return (
        corpus.rows.select("doc_id", "digest")
        .join(texts, "digest", "left")
        .selectExpr(
            "doc_id",
            "head.doc_id AS class_id",
            "class_size",
            "ifnull(n_links, 0) + copies - 1 AS n_links",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: ForestConfig = DEFAULT_FOREST,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` class, breaking ties by smallest text digest.

    All input columns are preserved. Link counts are not needed, so in a large neighbourhood only one block is
    compared with all members, followed by only the texts left outside the largest resulting component. A large
    cluster of near duplicates takes linear time.
    """
    corpus = _Corpus(docs, forest, block_words)
    comparisons = corpus.compare(corpus.members, first_block_only=True)
    pending_members = corpus.large.filter("search_blocks > 1")
    if not pending_members.isEmpty():
        members = stage_table(
            pending_members.join(
                corpus.components(comparisons).drop("n_words"), "text_id"
            ),
            "members",
        )
        component_sizes = members.groupBy("leader", "component").count()
        largest = component_sizes.groupBy("leader").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
        second_pass = join_lookup(members, largest, "leader").withColumn(
            "inner", expr("component = largest")
        )
        comparisons = comparisons.unionByName(
            corpus.compare(
                stage_table(second_pass.select(*corpus.members.columns), "members")
            )
        )
    representatives = _component_representatives(corpus.components(comparisons)).select(
        col("head").alias("key")
    )
    return corpus.rows.join(
        representatives.hint("shuffle_hash"), "key", "left_semi"
    ).select("row.*")


class _Corpus:
    """Holds the documents, their distinct `texts`, all neighbourhood `members`, and members of `large` neighbourhoods.

    A member may belong to a `core`. The `inner` members of a neighbourhood need not be compared with each other.
    """

    def __init__(self, docs: DataFrame, forest: ForestConfig, block_words: int) -> None:
        self.forest = forest
        self.block_words = block_words
        rows = docs.select(
            struct("*").alias("row"),
            col("doc_id").cast("long"),
            text_bytes().alias("text"),
        )
        rows = deduplicate_documents(
            rows.withColumn("digest", unhex(sha2("text", 256))), "digest"
        )
        self.rows = rows.withColumn(
            "key", struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        )

        signatures = expand_struct(
            self.rows.drop("row"), compute_signature(col("text"), forest)
        )
        texts = signatures.groupBy("digest", "n_words", "signature").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
        self.texts = stage_table(
            texts.withColumn("text_id", monotonically_increasing_id()), "texts"
        )
        members = find_neighbourhoods(self.texts, forest).join(
            self.texts.select("text_id", "n_words"), "text_id"
        )
        self.members = stage_table(members, "members").selectExpr(
            "*", "bigint(NULL) AS core", "false AS inner"
        )

        candidates = self.texts.select("text_id", "key", "copies").join(
            self.members, "text_id", "left_semi"
        )
        contents = (
            self.rows.select("key", "text")
            .join(candidates.hint("shuffle_hash"), "key")
            .drop("key")
        )
        self.contents = stage_table(contents, "candidates", compression="zstd")
        sizes = self.members.groupBy("leader").agg(
            count("*").alias("size"),
            self._blocks("true").alias("blocks"),
            self._blocks("searches").alias("search_blocks"),
        )
        self.large = self.members.join(
            stage_table(sizes.filter("blocks > 1"), "large"), "leader"
        )

    def cores(self) -> DataFrame:
        """Return `text_id`, `root` and within-core `n_links` for each text in a core.

        Each text is checked against the consensus of a sample from its largest neighbourhood.
        """
        assignments = self.large.groupBy("text_id").agg(
            F.max(struct("size", "leader", "blocks")).alias("home")
        )
        assignments = stage_table(
            assignments.select("text_id", "home.leader", "home.blocks"), "homes"
        )
        sample_rank = row_number().over(
            Window.partitionBy("leader").orderBy(xxhash64("text_id"))
        )
        samples = assignments.withColumn("drawn", sample_rank).filter(
            col("drawn") <= _CONSENSUS_SAMPLE_SIZE
        )
        candidates = assignments.selectExpr(
            "text_id",
            "leader",
            "pmod(xxhash64(text_id), blocks) AS block",
            "false AS is_juror",
        )
        block_members = candidates.union(
            samples.selectExpr(
                "text_id", "leader", "explode(sequence(0L, blocks - 1))", "true"
            )
        )
        forest = self.forest
        core_members = (
            repartition_for_fanout(
                block_members.join(self.contents, "text_id"), "leader", "block"
            )
            .groupBy("leader", "block")
            .applyInArrow(
                lambda block: _filter_near_consensus(block, forest),
                "leader long, text_id long, copies long",
            )
        )
        core_members = stage_table(core_members, "cores")
        core_stats = core_members.groupBy("leader").agg(
            F.min("text_id").alias("root"), F.sum("copies").alias("size")
        )
        return join_lookup(core_members, core_stats, "leader").selectExpr(
            "text_id", "root", "size - copies AS n_links"
        )

    def compare(self, members: DataFrame, first_block_only: bool = False) -> DataFrame:
        """Return `text_id` and the tile-local component `root` and `n_links` for each linked text in each tile.

        Searching members are hash-partitioned into tile rows, and all members into tile columns. Inner members get
        separate rows and columns with negative indices, and tiles where two of those intersect are skipped.
        """
        grid = members.groupBy("leader").agg(
            self._blocks("searches AND inner").alias("inner_rows"),
            self._blocks("searches AND NOT inner").alias("outer_rows"),
            self._blocks("inner").alias("inner_columns"),
            self._blocks("NOT inner").alias("outer_columns"),
        )
        assignments = join_lookup(members, grid, "leader")
        for axis in ("row", "column"):
            index_sql = f"if(inner, -1 - pmod(xxhash64(text_id), inner_{axis}s), pmod(xxhash64(text_id), outer_{axis}s))"
            paired_indices_sql = f"filter(sequence(if(inner, 0, -inner_{axis}s), outer_{axis}s), number -> number < outer_{axis}s)"
            has_index = col("searches") | lit(axis == "column")
            assignments = assignments.withColumns(
                {
                    f"own_{axis}": when(has_index, expr(index_sql)),
                    f"met_{axis}s": expr(paired_indices_sql),
                }
            )
        assignment = struct(
            "leader", "own_row", "own_column", "met_rows", "met_columns"
        )
        tiles = (
            self.contents.join(
                assignments.groupBy("text_id", "core").agg(
                    collect_list(assignment).alias("seats")
                ),
                "text_id",
            )
            .withColumn("member_of", col("seats.leader"))
            .withColumn(
                "searcher_of",
                expr("filter(seats, seat -> seat.own_row IS NOT NULL).leader"),
            )
            .selectExpr("* EXCEPT (seats)", "inline(seats)")
            .selectExpr(
                "* EXCEPT (met_rows, met_columns)",
                """inline(concat(
                    transform(filter(met_rows, n -> NOT n <=> own_row), n -> struct(n AS row, own_column AS column)),
                    transform(met_columns, n -> struct(own_row AS row, n AS column))
                ))""",
            )
            .filter("row = 0" if first_block_only else "row IS NOT NULL")
            .selectExpr(
                "* EXCEPT (own_row, own_column)",
                "row <=> own_row AS is_left",
                "column = own_column AS is_right",
            )
        )
        forest = self.forest
        tile_keys = ["leader", "row", "column"]
        comparisons = (
            repartition_for_fanout(tiles, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda texts: _compare_tile(texts, forest),
                "text_id long, root long, n_links long",
            )
        )
        return stage_table(comparisons, "compared")

    def components(self, comparisons: DataFrame) -> DataFrame:
        """Return all texts, each labelled with its connected `component`."""
        edges = (
            comparisons.filter("text_id != root")
            .selectExpr("text_id AS a", "root AS b", "root AS place")
            .distinct()
        )
        labels = connected_components(edges).withColumnRenamed("node", "text_id")
        texts = self.texts.drop("signature").join(labels, "text_id", "left")
        return texts.withColumn("component", coalesce("component", "text_id"))

    def _blocks(self, condition: str) -> Column:
        """Return an aggregate expression for the number of blocks needed by members matching `condition`."""
        total_words = expr(f"sum(if({condition}, greatest(n_words, {_MIN_WORDS}), 0))")
        return least(count_if(expr(condition)), ceil(total_words / self.block_words))


def _component_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(
        F.min("key").alias("head"), F.sum("copies").alias("class_size")
    )


def _filter_near_consensus(block: pa.Table, forest: ForestConfig) -> pa.Table:
    is_sample = block["is_juror"].to_numpy()
    is_close = near_consensus(
        block["text"], is_sample, forest.shingle_words, forest.threshold
    )
    return block.select(["leader", "text_id", "copies"]).filter(is_close & ~is_sample)


def _compare_tile(tile: pa.Table, forest: ForestConfig) -> pa.Table:
    text_id, copies, is_left, is_right = (
        tile[name].to_numpy() for name in ("text_id", "copies", "is_left", "is_right")
    )
    a, b = find_similar_pairs(
        tile["text"], is_left, is_right, forest.shingle_words, forest.threshold
    )
    core = tile["core"].fill_null(-1).to_numpy()
    should_count = ~_matched_under_smaller_leader(tile, is_left, is_right)[a, b] & (
        (core[a] != core[b]) | (core[a] < 0)
    )
    linked_indices = np.flatnonzero(
        np.bincount(np.concatenate([a, b]), minlength=len(tile))
    )
    return pa.table(
        {
            "text_id": text_id[linked_indices],
            "root": text_id[min_component_labels(a, b, len(tile))[linked_indices]],
            "n_links": np.bincount(a, copies[b] * should_count, len(tile))[
                linked_indices
            ].astype(np.int64),
        }
    )


def _matched_under_smaller_leader(
    tile: pa.Table, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that are also candidates under a smaller leader, to avoid double-counting links."""
    sides = []
    for name, side_mask in (("searcher_of", is_left), ("member_of", is_right)):
        leader_lists = tile[name].combine_chunks()
        text_indices, leaders = (
            leader_lists.value_parent_indices().to_numpy(),
            leader_lists.flatten().to_numpy(),
        )
        has_smaller_leader = side_mask[text_indices] & (
            leaders < tile["leader"][0].as_py()
        )
        sides.append((text_indices[has_smaller_leader], leaders[has_smaller_leader]))
    is_matched = np.zeros((len(tile), len(tile)), bool)
    if all(len(text_indices) for text_indices, _ in sides):
        is_matched[count_overlaps(*sides)[:2]] = True
    return is_matched
