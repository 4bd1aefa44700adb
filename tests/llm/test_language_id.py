"""Test the conditional random field (CRF) against exhaustive enumeration, and the language ID model on unseen text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_untouched,
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import create_df, rows_of
from trailspark.llm import crf, queries
from trailspark.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)

# Synthetic languages with partially overlapping syllable sets.
SYLLABLES = {
    "aa": "ba ko mi tu re sa",
    "bb": "sch ung ie tz re sa",
    "cc": "é ou eau que re sa",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return train_language_model(
        create_df(
            spark,
            "text string, lang string",
            rows * 2 + [(None, "aa"), ("x", None), ("1", "dd")],
        )
    )


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.cumsum([0, *lengths])):
        paths, positions = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        weights = np.exp(
            [
                scores[positions, list(p)].sum()
                + sum(transitions[label_pair] for label_pair in pairwise(p))
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, list(path)] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability
    for actual, expected in zip(
        crf.forward_backward(scores, lengths, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_model_favours_same_language_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert list(model.transitions.argmax(axis=1)) == [0, 1, 2]


def test_labels_language_spans_in_multilingual_text(spark, model):
    aa_text = "😀 " + generate_text(100, 30, SYLLABLES["aa"]) + " resa sare bako"
    bb_text = "SCHUNG " + generate_text(101, 60, SYLLABLES["bb"])
    (row,) = rows_of(
        identify_languages(
            create_numbered_documents(spark, [f"{aa_text}. {bb_text}"]), model
        )
    )
    assert [
        (span["lang"], row["text"][span["start"] : span["end"]])
        for span in row["lang_spans"]
    ] == [
        ("aa", aa_text[2:]),
        ("bb", bb_text),
    ]
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(61 / 94, abs=0.02))


def test_weights_start_and_end_of_long_text_equally(spark, model):
    text = (
        generate_text(1, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 30_000, SYLLABLES["cc"])
    )
    (row,) = rows_of(
        identify_languages(create_numbered_documents(spark, [text]), model)
    )
    assert (row["lang_pred"], row["score"]) == ("cc", pytest.approx(0.6, abs=0.01))


def test_handles_edge_cases_and_column_collisions(spark, model):
    rows = rows_of(
        identify_languages(
            with_clashing_columns(documents(spark, make_edge_case_rows(100))), model
        )
    )
    assert len(rows) == len(make_edge_case_rows(100))
    assert_columns_untouched(rows, except_for=["lang_pred", "score"])
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] in model.languages)
            == has_letter
            == (0 < row["score"] <= 1)
            == bool(row["lang_spans"])
        )
    assert rows_of(identify_languages(documents(spark, []), model)) == []


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = train_language_model(
        create_df(spark, "text string, lang string", [])
    )
    (row,) = rows_of(
        identify_languages(create_numbered_documents(spark, ["words"]), untrained_model)
    )
    assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "'word' AS text", "string(id) AS lang"
            )
        )


def test_accuracy_on_held_out_documents(spark, data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data, "documents")
    }
    rows = rows_of(queries.document_languages(spark, data))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
