"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    assert_columns_untouched,
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.support import rows_of
from trailspark.llm import near_duplicates, queries
from trailspark.llm.lsh_forest import (
    ForestConfig,
    find_neighbourhoods,
    compute_signature,
)
from trailspark.llm.near_duplicates import drop_near_duplicates, jaccard_join
from trailspark.staging import stage_table


def _make_near_duplicate_texts():
    """Generate texts by successive random edits, so that matches form chains and many pairs are near the threshold."""
    rng, texts = random.Random(0), []
    for seed, n_variants in enumerate([1, 2, 3, 8, 30, 90]):
        variants = [generate_text(seed, 120).split()]
        while len(variants) < n_variants:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = str(rng.random())[2:]
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def _collect_neighbourhoods(spark, texts, forest_config):
    signatures_df = create_numbered_documents(spark, texts).select(
        col("doc_id").alias("text_id"),
        compute_signature(col("text"), forest_config).alias("s"),
    )
    return rows_of(
        find_neighbourhoods(
            signatures_df.select("text_id", "s.signature"), forest_config
        )
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"block_words": 10_000, "forest": ForestConfig(crowd=4)}],
    ids=["whole", "in_tiles"],
)
def test_link_counts_and_clusters_match_brute_force(spark, options):
    expected = brute_force.cluster_by_jaccard(_make_near_duplicate_texts())
    assert 6 < len({row["class_id"] for row in expected}) < len(expected) / 2
    assert to_multiset(
        rows_of(jaccard_join(documents(spark, _make_near_duplicate_texts()), **options))
    ) == to_multiset(expected)


def test_keeps_one_document_per_cluster_when_most_tiles_are_skipped(spark):
    deduplicated = rows_of(
        drop_near_duplicates(
            documents(spark, _make_near_duplicate_texts()), block_words=6000
        )
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {
            row["class_id"]
            for row in brute_force.cluster_by_jaccard(_make_near_duplicate_texts())
        }
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    words = generate_text(0, 150).split()

    def make_variant(variant_id, n_edits):
        edit_positions = {(variant_id + 7 * edit) % 150 for edit in range(n_edits)}
        return " ".join(
            str(variant_id) if i in edit_positions else word
            for i, word in enumerate(words)
        )

    rows = [(n, make_variant(n % 380, 1 if n % 40 else 2 + n % 3)) for n in range(400)]
    row_counts = {}

    def stage_and_count(df, name, **options):
        row_counts[name] = (df := stage_table(df, name, **options)).count()
        return df

    monkeypatch.setattr(near_duplicates, "stage_table", stage_and_count)
    result_df = jaccard_join(documents(spark, rows), block_words=16_000)
    assert to_multiset(rows_of(result_df)) == to_multiset(
        brute_force.cluster_by_jaccard(rows)
    )
    # Comparing the full 19 x 19 grid of even one neighbourhood would replicate each text to 37 tiles.
    assert row_counts["cores"] > 360 and row_counts["compared"] < 37 * 380 / 2


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = [
        generate_text(seed, n_words)
        for seed in range(600)
        for n_words in (54, 44 if seed < 500 else 43)
    ]
    matched_ids = {
        row["doc_id"]
        for row in rows_of(jaccard_join(create_numbered_documents(spark, texts)))
        if row["n_links"]
    }
    assert len(matched_ids) >= 0.996 * 1000 and max(matched_ids) < 1000


def test_higher_recall_or_lower_threshold_shortens_prefixes():
    assert (
        ForestConfig(recall=0.9).depths()[0]
        > ForestConfig().depths()[0]
        > ForestConfig(threshold=0.6).depths()[0]
    )
    assert [ForestConfig().spare_trees(depth) for depth in ForestConfig().depths()] == [
        0,
        1,
        3,
    ]
    with pytest.raises(ValueError):
        ForestConfig(threshold=0.1, trees=2)


def test_search_avoids_hot_nodes_caused_by_boilerplate(spark):
    texts = [
        generate_text(-1, 64) + " " + generate_text(seed + 2, 100)
        for seed in range(4000)
    ]
    search_counts = [
        sum(
            row["searches"]
            for row in _collect_neighbourhoods(spark, texts, ForestConfig(crowd=limit))
        )
        for limit in (3, 10**6)
    ]
    assert search_counts[0] < search_counts[1] / 2


def test_handles_edge_cases_and_column_collisions(spark):
    rows = make_edge_case_rows(20_000) + [
        (6, make_edge_case_rows(20_000)[-1][1][9000:]),
        (7, "Two words"),
        (8, "two, WORDS!"),
        (9, "two"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert to_multiset(rows_of(jaccard_join(docs_df))) == to_multiset(
        brute_force.cluster_by_jaccard(rows)
    )
    deduplicated = rows_of(drop_near_duplicates(docs_df))
    assert_columns_untouched(deduplicated)
    assert sorted(row["doc_id"] for row in deduplicated) == [
        -(2**63),
        1,
        3,
        4,
        4,
        5,
        7,
        9,
        2**62,
    ]


def test_handles_empty_input(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []


def test_sample_clusters_match_brute_force(spark, data):
    expected = brute_force.cluster_by_jaccard(list(read_texts_by_id(data).items()))
    assert to_multiset(
        rows_of(queries.near_duplicate_classes(spark, data))
    ) == to_multiset(expected)
