"""Overlap and near-duplicate detection for routes that share ways.

Relations with identical members are deduplicated into one set before comparison, and the results are then
expanded back to relations. Each duplicate of a long route adds a row, but its ways are not compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trailspark.operators.joins import (
    BLOCK_ROWS,
    blocked_join,
    count_rows_per_key,
    find_skewed_keys,
    join_lookup,
)
from trailspark.operators.trails.routes import get_trail_routes, compute_way_extents
from trailspark.parallel import repartition_for_fanout
from trailspark.staging import stage_table


def find_overlapping_routes(lines: DataFrame, rels: DataFrame) -> DataFrame:
    """Return every pair of trail routes that share an imported way, with overlap metrics."""
    routes = _with_member_sets(get_trail_routes(lines, rels))
    way_lengths = compute_way_extents(lines).select("osm_id", "length_m")
    stretches = stage_table(
        _group_ways_by_membership(
            join_lookup(_explode_set_members(routes), way_lengths, "osm_id")
        ),
        "stretches",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_ways", "length_m")]
    set_sizes = stretches.groupBy("set_id").agg(*sum_exprs)

    def select_join_side(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
        return df.selectExpr(f"set_id AS set_{suffix}", *columns)

    cross_set_pairs = (
        _join_with_skew_handling(
            select_join_side(stretches, "a", "stretch", "n_ways", "length_m"),
            select_join_side(stretches, "b", "stretch"),
            "stretch",
        )
        .filter("set_a < set_b")
        .groupBy("set_a", "set_b")
        .agg(*sum_exprs)
        .join(select_join_side(set_sizes, "a", "n_ways AS n_a"), "set_a")
        .join(select_join_side(set_sizes, "b", "n_ways AS n_b"), "set_b")
        .selectExpr(
            "set_a",
            "set_b",
            "n_ways",
            "length_m",
            "n_ways / (n_a + n_b - n_ways) AS jaccard",
        )
    )
    same_set_pairs = select_join_side(
        set_sizes, "a", "set_id AS set_b", "n_ways", "length_m", "1D AS jaccard"
    )
    overlaps = cross_set_pairs.unionByName(same_set_pairs).withColumnsRenamed(
        {"n_ways": "n_shared", "length_m": "shared_m"}
    )
    return _expand_to_relation_pairs(overlaps, routes)


def _group_ways_by_membership(members: DataFrame) -> DataFrame:
    """Aggregate `n_ways` and `length_m` by `set_id` and `stretch`, a group of ways that belong to the same sets.

    Overlapping routes then join once per stretch instead of once per way. Each way's set membership is
    identified by a 128-bit digest, which avoids collecting its set ids into one row.
    """
    members = stage_table(members, "set_members")
    digest = struct(
        *(
            bit_xor(xxhash64(lit(half), "set_id")).alias(half)
            for half in ("low", "high")
        )
    )
    return (
        join_lookup(
            members, members.groupBy("osm_id").agg(digest.alias("stretch")), "osm_id"
        )
        .groupBy("set_id", "stretch")
        .agg(count("*").alias("n_ways"), F.sum("length_m").alias("length_m"))
    )


def find_near_duplicates(rels: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return every pair of relations whose member sets have a Jaccard similarity of at least `threshold`.

    Uses prefix filtering, which is exact. With members sorted by ascending frequency, two matching sets must
    share a member in their prefixes, so only the prefixes are joined. High-frequency ways rarely appear in
    a prefix (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).
    """
    relations = _with_member_sets(rels.withColumnRenamed("id", "rel_id"))
    distinct_sets = relations.filter("rel_id = set_id")
    members = _explode_set_members(relations)
    frequencies = members.groupBy("osm_id").agg(count("*").alias("frequency"))
    min_overlap_sql = f"ceil({threshold} * size(rare_first) - 1e-9)"
    prefix_members = stage_table(
        join_lookup(members, frequencies, "osm_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("frequency", "osm_id"))).alias("rare_first")
        )
        .selectExpr(
            "set_id",
            "size(rare_first) AS n",
            f"{min_overlap_sql} AS needs",
            f"inline(slice(rare_first, 1, int(size(rare_first) - {min_overlap_sql} + 1)))",
        )
        .filter("frequency > 1"),
        "rarest_members",
    )
    left, right = (
        prefix_members.selectExpr(
            "osm_id", f"set_id AS set_{s}", f"n AS n_{s}", f"needs AS needs_{s}"
        )
        for s in "ab"
    )
    cross_set_pairs = (
        _join_with_skew_handling(left, right, "osm_id")
        .filter("set_a < set_b AND n_a >= needs_b AND n_b >= needs_a")
        .select("set_a", "set_b")
        .distinct()
        .join(distinct_sets.selectExpr("set_id AS set_a", "members AS a"), "set_a")
        .join(distinct_sets.selectExpr("set_id AS set_b", "members AS b"), "set_b")
        .withColumn("n_shared", size(array_intersect("a", "b")).cast("long"))
        .selectExpr(
            "set_a",
            "set_b",
            "n_shared",
            "n_shared / (size(a) + size(b) - n_shared) AS jaccard",
        )
        .filter(col("jaccard") >= threshold)
    )
    same_set_pairs = distinct_sets.selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "bigint(size(members)) AS n_shared",
        "1D AS jaccard",
    )
    return _expand_to_relation_pairs(
        cross_set_pairs.unionByName(same_set_pairs), relations
    )


def _with_member_sets(relations: DataFrame) -> DataFrame:
    """Return each non-empty relation's sorted distinct `members` and a `set_id` shared by `n_equal` relations."""
    relation_members = relations.filter(size("parts") > 0).select(
        "rel_id", sort_array(array_distinct("parts")).alias("members")
    )
    distinct_sets = relation_members.groupBy("members").agg(
        F.min("rel_id").alias("set_id"), count("*").alias("n_equal")
    )
    return stage_table(
        join_lookup(relation_members, distinct_sets, "members"), "member_sets"
    )


def _explode_set_members(relations: DataFrame) -> DataFrame:
    return relations.filter("rel_id = set_id").select(
        "set_id", explode("members").alias("osm_id")
    )


def _join_with_skew_handling(
    left: DataFrame, right: DataFrame, join_key: str
) -> DataFrame:
    skewed_keys = find_skewed_keys(count_rows_per_key(left, right, [join_key]))
    if skewed_keys.isEmpty():
        return left.join(right, join_key)
    return blocked_join(
        left, right, [join_key], stage_table(skewed_keys, "crowded_keys")
    )


def _expand_to_relation_pairs(set_pairs: DataFrame, relations: DataFrame) -> DataFrame:
    """Expand set pairs into relation pairs with `rel_a` < `rel_b`.

    Each set's relations are joined in buckets of about `BLOCK_ROWS` and exploded only after repartitioning.
    """
    metric_columns = [
        column for column in set_pairs.columns if column not in ("set_a", "set_b")
    ]
    bucket_id = pmod(xxhash64("rel_id"), ceil(col("n_equal") / BLOCK_ROWS))
    buckets = relations.groupBy("set_id", bucket_id).agg(collect_list("rel_id"))
    for side in "ab":
        set_pairs = set_pairs.join(
            buckets.toDF(f"set_{side}", f"bundle_{side}", f"rels_{side}"), f"set_{side}"
        )
    return (
        repartition_for_fanout(set_pairs, "set_a", "set_b", "bundle_a", "bundle_b")
        .withColumn("a", explode("rels_a"))
        .withColumn("b", explode("rels_b"))
        .filter("set_a != set_b OR a < b")
        .selectExpr("least(a, b) AS rel_a", "greatest(a, b) AS rel_b", *metric_columns)
    )
