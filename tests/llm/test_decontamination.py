"""Test benchmark overlap detection against a brute-force dictionary lookup of every n-gram."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    assert_columns_untouched,
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan, rows_of, run_sql
from trailspark.llm import decontamination, queries
from trailspark.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from trailspark.llm.words import Words


def _create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


def _assert_contamination_matches(spark, docs_df, items, **options):
    rows = rows_of(
        find_contamination(docs_df, _create_benchmark_df(spark, items), **options)
    )
    for row, expected in zip(
        rows, brute_force.compute_contamination([row["text"] for row in rows], items)
    ):
        assert {name: row[name] for name in expected} == expected
        assert row["contaminated"] == (row["n_hit"] > 0) == bool(row["hit_spans"])
    return rows


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 5000}], ids=["one_block", "several_blocks"]
)
def test_contamination_matches_brute_force(spark, options):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(n % 25 or None, make_text(rng.randint(6, 16))) for n in range(40)] + [
        (1, None),
        (2, "?"),
        (100, "É"),
    ]
    docs_df = create_numbered_documents(
        spark, [make_text(rng.randint(0, 50)) for _ in range(300)] + ["É"]
    )
    assert (
        len(
            {
                row["n_hit"]
                for row in _assert_contamination_matches(
                    spark, docs_df, items, **options
                )
            }
        )
        > 10
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = create_numbered_documents(
        spark, ["x one two", "three y", "on", "e two three"]
    ).coalesce(1)
    assert not any(
        row["contaminated"]
        for row in _assert_contamination_matches(spark, docs_df, [(1, "one two three")])
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = decontamination._build_index(
        decontamination._build_windows(
            _create_benchmark_df(spark, [(1, "a b"), (2, "c d")]), 10
        )
    )
    results = decontamination._scan_batch(
        pa.array(["x y z", "b c d"]), index
    ).to_pylist()
    assert [hits["item_ids"] for hits in results] == [[], ["2"]]


def test_removes_contaminated_passages_or_documents(spark):
    passage = generate_text(9, 14)
    benchmark_df = _create_benchmark_df(spark, [(1, passage)])
    docs_df = create_numbered_documents(
        spark, [f"😀é, {passage}! and {passage}", "clean", None]
    )
    assert [
        row["text"] for row in rows_of(cut_contamination(docs_df, benchmark_df))
    ] == ["😀é, ! and ", "clean", None]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert [row["text"] for row in rows_of(decontaminated_df)] == ["clean", None]
    assert "Exchange" not in physical_plan(decontaminated_df)


def test_handles_edge_cases_and_column_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    items = [(7, generate_text(1, 12)), (8, make_edge_case_rows()[-1][1][-200:])]
    rows = _assert_contamination_matches(spark, docs_df, items)
    assert_columns_untouched(
        rows, except_for=["n_words", "n_hit", "item_ids", "contaminated"]
    )
    assert to_multiset(
        row["doc_id"] for row in rows if row["contaminated"]
    ) == to_multiset([None, 4, 4, 5])
    assert_columns_untouched(
        rows_of(drop_contaminated(docs_df, _create_benchmark_df(spark, items)))
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert _assert_contamination_matches(spark, documents(spark, []), [(1, "a")]) == []
    assert (
        len(
            _assert_contamination_matches(
                spark, create_numbered_documents(spark, ["a", None]), []
            )
        )
        == 2
    )


def test_sample_overlap_matches_brute_force_and_sql(spark, data, duck):
    texts = read_texts_by_id(data)
    rows = rows_of(queries.benchmark_overlap(spark, data))
    items = [
        (item["item_id"], item["text"]) for item in read_table_rows(data, "benchmark")
    ]
    assert len(rows) == len(texts) and any(row["contaminated"] for row in rows)
    for row, expected in zip(
        rows,
        brute_force.compute_contamination(
            [texts[row["doc_id"]] for row in rows], items
        ),
    ):
        ids = expected.pop("item_ids")
        expected |= {
            "n_items": len(ids),
            "items_sha256": brute_force.sha256(",".join(ids)),
            "contaminated": bool(ids),
        }
        assert row == {"doc_id": row["doc_id"], **expected}
    assert_same_rows(rows, run_sql(duck, queries.BENCHMARK_OVERLAP_SQL))
