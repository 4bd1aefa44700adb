"""Test quality metrics against reference implementations, and the ordering and results of the rule cascade."""

import random

from pyspark.sql.functions import assert_true

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    assert_columns_untouched,
    assert_no_python_udfs,
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.support import rows_of
from trailspark.llm import quality, queries
from trailspark.llm.quality import DEFAULT_RULES, TOO_SHORT, Rule, RuleProfile

METRICS = [
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
]


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "😀",
        "\n",
        "\r",
        "\v",
        " ",
        "\x85",
        "#",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [text for _, text in make_edge_case_rows()] + [
        "a " * 100_000,
        "a" * 200_000,
    ]
    for row in rows_of(
        quality.judge_quality(
            create_numbered_documents(spark, texts), report=METRICS, sample_rows=20
        )
    ):
        expected = brute_force.compute_quality_metrics(row["text"])
        assert all(
            row[metric.__name__] == expected[metric.__name__] for metric in METRICS
        )
        assert not (expected["base_failed"] and row["kept"])


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_text(0, 60).split()
    # Synthetic texts, keyed by the rule expected to reject them.
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:10]),
        "repeated_lines": "".join(f"{word}\nnavigation\n" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "many_symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "shouting": " ".join(words).upper(),
    }
    results = rows_of(
        quality.judge_quality(create_numbered_documents(spark, texts.values()))
    )
    assert {row["rejected_by"]: row["text"] for row in results} == texts


def test_value_at_threshold_passes(spark):
    words = generate_text(0, 45).split()
    texts = [
        " ".join(words[:10]),
        " ".join(words + words[:5]),
        " ".join(words[:44] + words[:5]),
    ]
    assert [
        row["kept"]
        for row in rows_of(
            quality.judge_quality(create_numbered_documents(spark, texts))
        )
    ] == [True, True, False]


def test_rules_are_ordered_by_rejections_per_cost():
    a, b, c, d = DEFAULT_RULES[:4]
    profiles = [
        RuleProfile(a, 0.0, 50),
        RuleProfile(b, 0.5, 1000),
        RuleProfile(c, 0.1, 10),
        RuleProfile(d, 0.0, 5),
    ]
    assert quality.order_rules(profiles) == [c, b, d, a]


def test_cost_and_selectivity_are_measured(spark):
    docs_df = create_numbered_documents(
        spark, [generate_text(seed, 3000 if seed % 4 else 3) for seed in range(40)]
    )
    too_short_profile, phrases_profile = quality.profile_rules(
        docs_df, DEFAULT_RULES[:2], measured=[quality.n_words]
    )
    assert (too_short_profile.rejection_rate, phrases_profile.rejection_rate) == (
        0.25,
        0,
    )
    assert 0 < too_short_profile.nanoseconds < phrases_profile.nanoseconds


def test_rejection_short_circuits_later_rules(spark):
    fails_on_short = Rule(
        "fails",
        [quality.n_words],
        lambda n_words: assert_true(n_words >= 10).isNotNull(),
    )
    result_df = quality.judge_quality(
        create_numbered_documents(spark, ["short", generate_text(0, 20)]),
        [TOO_SHORT, fails_on_short],
        sample_rows=0,
    )
    assert [row["rejected_by"] for row in rows_of(result_df)] == ["too_short", None]


def test_handles_edge_cases_and_column_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows(100)))
    filtered = rows_of(quality.drop_low_quality(docs_df))
    assert_columns_untouched(filtered)
    assert to_multiset((row["doc_id"], row["text"]) for row in filtered) == to_multiset(
        r for r in make_edge_case_rows(100) if len(r[1] or "") > 9
    )
    assert_columns_untouched(
        rows_of(quality.judge_quality(docs_df)),
        except_for=["n_words", "kept", "rejected_by"],
    )
    assert rows_of(quality.drop_low_quality(documents(spark, []))) == []


def test_sample_results_match_brute_force_and_labels(spark, data):
    texts = read_texts_by_id(data)
    report_df = queries.quality_verdicts(spark, data)
    assert_no_python_udfs(report_df)
    rows = {row.pop("doc_id"): row for row in rows_of(report_df)}
    passed_by_id = {doc_id: row.pop("kept") for doc_id, row in rows.items()}
    assert rows == {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }
    labels = [
        label
        for label in read_table_rows(data, "labels")
        if not rows[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        passed_by_id[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.98 * len(labels)
