"""Test repeated passage removal against a brute-force dictionary of every byte window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.support import physical_plan, rows_of
from trailspark.llm import queries
from trailspark.llm.repeated_passages import (
    cut_repeated_passages,
    remove_repeated_passages,
)
from trailspark.llm.suffix_buckets import bucket_pointers


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 6, b"\xff" * 7]), max_size=30
    ),
    st.integers(8, 50),
)
def test_bucket_pointers_match_suffix_array_positions(fragments, depth):
    data = b"".join(fragments)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in range(len(data))
    ]
    suffix_array = sorted(prefixes)
    assert bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist() == list(
        map(suffix_array.index, prefixes)
    )


def _make_overlapping_texts(n_texts=200):
    """Build texts from substrings of one source, above and below the minimum length, including periodic ones."""
    rng = random.Random(0)
    source = generate_text(0, 300) + "a" * 200 + "ab " * 70

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 140)]

    return [
        (
            rng.randint(-50, 150),
            "".join(sample_substring() for _ in range(rng.randint(0, 5))),
        )
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"crowded_runs": 3, "block_bytes": 1500},
        {"min_bytes": 8},
        {"min_bytes": 101},
    ],
    ids=str,
)
def test_removal_matches_brute_force(spark, options):
    expected = brute_force.repeated_passages(
        _make_overlapping_texts(), options.get("min_bytes", 50)
    )
    assert any(row["removed"] for row in expected)
    assert to_multiset(
        rows_of(
            remove_repeated_passages(
                documents(spark, _make_overlapping_texts()), **options
            )
        )
    ) == to_multiset(expected)


def test_removes_passages_at_min_bytes_but_not_below(spark):
    passage = generate_text(5, 30, "ba ko mi tu")[:50]
    docs = [
        (1, f"<{passage}>{passage}"),
        (2, f"({passage})"),
        (3, f"({passage[:49]}"),
        (4, passage[49:] + ")"),
    ]
    result_df = remove_repeated_passages(
        documents(
            spark, [(doc_id, text.replace("(", str(doc_id))) for doc_id, text in docs]
        )
    )
    assert {row["doc_id"]: row["removed"] for row in rows_of(result_df)} == {
        1: [],
        2: [{"start": 1, "end": 51}],
        3: [],
        4: [],
    }


def test_handles_edge_cases_and_column_collisions(spark):
    rows = make_edge_case_rows(30_000) + [
        (6, make_edge_case_rows(30_000)[-1][1][60_000:])
    ]
    result_df = remove_repeated_passages(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(rows_of(result_df)) == to_multiset(
        brute_force.repeated_passages(rows)
    )
    assert rows_of(remove_repeated_passages(documents(spark, []))) == []


def test_cut_preserves_utf8_boundaries_rows_and_columns(spark):
    passage = generate_text(8, 20)
    # In UTF-8, é and ĩ share their last byte, and the two emoji share their first three bytes.
    input_rows = [
        (6, f"é{passage}😀"),
        (7, f"ĩ{passage}😁"),
        (7, f"ĩ{passage}😁"),
        (7, passage),
        (8, f"a{passage}b{passage}"),
    ]
    expected = [input_rows[0], (7, "ĩ😁"), (7, "ĩ😁"), (7, ""), (8, "ab")]
    expected_edge_cases = [
        (doc_id, "" if doc_id is None and text else text)
        for doc_id, text in make_edge_case_rows(30_000)
    ]
    rows = rows_of(
        cut_repeated_passages(
            with_clashing_columns(
                documents(spark, make_edge_case_rows(30_000) + input_rows)
            )
        )
    )
    assert to_multiset((row["doc_id"], row["text"]) for row in rows) == to_multiset(
        expected_edge_cases + expected
    )
    assert_columns_untouched(rows)
    assert rows_of(cut_repeated_passages(documents(spark, []))) == []


def test_sample_report_matches_brute_force_with_single_file_scan(spark, data):
    report_df = queries.repeated_passage_removal(spark, data)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            brute_force.sha256(retained_bytes),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in map(
            dict.values, brute_force.repeated_passages(read_texts_by_id(data).items())
        )
    ]
    assert sorted(tuple(row.values()) for row in rows_of(report_df)) == expected
    assert physical_plan(report_df).split("Initial Plan")[0].count("FileScan") == 1
