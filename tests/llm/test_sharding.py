"""Test that shards are balanced, stratified, have contiguous slots, and are independent of input partitioning."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    to_multiset,
    assert_columns_untouched,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.support import configured, rows_of
from trailspark.llm import queries
from trailspark.llm.sharding import assign_shards, write_shards
from trailspark.llm.tables import rank_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _create_corpus_df(spark, n_rows=6001):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 != 1 THEN string(id % 7) END AS source"
    return spark.range(n_rows).selectExpr("id AS doc_id", "'copy' AS text", source_expr)


def _assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(n_shards)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_are_stratified_by_source_and_deterministic(spark):
    with configured(spark, NO_COALESCE_CONF):
        rows = rows_of(assign_shards(_create_corpus_df(spark), 7))
    _assert_balanced_and_contiguous(rows, 7)
    shard_source_counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, count in Counter(row["source"] for row in rows).items():
        assert all(
            abs(shard_source_counts[shard, source] - count / 7) <= 2
            for shard in range(7)
        )

    assert to_multiset(
        rows_of(assign_shards(_create_corpus_df(spark).repartition(3), 7))
    ) == to_multiset(rows)
    assert to_multiset(
        rows_of(assign_shards(_create_corpus_df(spark), 7, seed=1))
    ) != to_multiset(rows)


def test_skewed_group_is_ranked_across_multiple_tasks(spark):
    with configured(spark, NO_COALESCE_CONF):
        ranked_df = rank_rows(_create_corpus_df(spark), ["source"], ["doc_id"])
    hot_key_rows = sorted(
        (row["rank"], row["doc_id"], row["group_size"])
        for row in rows_of(ranked_df.filter("source = 'hot'"))
    )
    assert hot_key_rows == [(rank, 3 * rank, 2001) for rank in range(2001)]
    staged_df = spark.read.parquet(*ranked_df.inputFiles()).filter("source = 'hot'")
    assert staged_df.select("_metadata.file_path").distinct().count() >= 3


def test_handles_edge_cases_and_column_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows())).withColumn(
        "source", lit(None).cast("string")
    )
    rows = rows_of(assign_shards(docs_df, 40))
    _assert_balanced_and_contiguous(rows, 40)
    assert_columns_untouched(rows, except_for=["shard", "slot"])
    assert to_multiset((row["doc_id"], row["text"]) for row in rows) == to_multiset(
        make_edge_case_rows()
    )
    assert rows_of(assign_shards(_create_corpus_df(spark, 0), 3)) == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_shards_are_written_in_slot_order(spark, target):
    assert write_shards(_create_corpus_df(spark, 90), target, "shards", 3).count() == 90
    shard_df = spark.read.parquet(f"{target.location('shards')}/shard=1")
    assert [row["slot"] for row in rows_of(shard_df)] == list(range(30))


def test_shard_assignment_on_sample_documents(spark, data):
    texts = read_texts_by_id(data)
    report_df = queries.shard_assignment(spark, data)
    assert_no_python_udfs(report_df)
    rows = rows_of(report_df)
    _assert_balanced_and_contiguous(rows, 40)
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
