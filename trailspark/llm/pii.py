"""PII detection using weak supervision. Text is processed only with Spark expressions.

Detectors generate candidate spans, and regex, gazetteer and context labelers vote on each. A single pass counts the
vote patterns across the corpus. From those counts, expectation-maximisation estimates each labeler's accuracy, and
the resulting probabilistic labels train a logistic classifier per detector, which is applied as an expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exp,
    explode_outer,
    format_string,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.columns import (
    expand_struct,
    replace_spans,
    prefix_scan,
    text_or_empty,
    with_edited_text,
    with_previous_max_end,
)
from trailspark.llm.label_model import estimate_labeler_accuracies, fit_logistic
from trailspark.llm.pii_labelers import DEFAULT_DETECTORS, Detector

LABELERS = ("regex", "gazetteer", "context")
SHAPES = ("quoted", "assigned", "spaced", "long")
_CONTEXT_CHARS = 32


class SpanClassifier(NamedTuple):
    """A fitted logistic classifier for one detector.

    `reliabilities` maps each labeler to its estimated accuracy. `weights` are ordered as `LABELERS`, then `SHAPES`.
    """

    detector: Detector
    reliabilities: Mapping[str, float]
    bias: float
    weights: Sequence[float]


def fit_span_classifiers(
    docs: DataFrame, detectors: Sequence[Detector] = DEFAULT_DETECTORS
) -> list[SpanClassifier]:
    """Fit a classifier per detector on all its candidates in `docs`, falling back to majority vote if it has none.

    Only the counts of distinct feature vectors are collected: at most 3^4 * 2^4 per detector.
    """
    candidates = docs.select(
        explode_outer(_candidate_spans(text_or_empty(), detectors)).alias("candidate")
    )
    pattern_counts = (
        candidates.groupBy(
            "candidate.detector", "candidate.features", "candidate.settled"
        )
        .count()
        .collect()
    )
    classifiers = []
    for detector_index, detector in enumerate(detectors):
        detector_rows = sorted(
            [*row.features, row.settled, row["count"]]
            for row in pattern_counts
            if row.detector == detector_index
        )
        table = np.array(detector_rows, float).reshape(
            -1, len(LABELERS) + len(SHAPES) + 2
        )
        features, votes, (known_labels, counts) = (
            table[:, :-2],
            table[:, : len(LABELERS)],
            table.T[-2:],
        )
        model = estimate_labeler_accuracies(votes, known_labels, counts)
        # Detectors favour recall, so a span with no positive votes is treated as a negative.
        targets = model.posterior(votes, known_labels) * (votes > 0).any(axis=1)
        prior = np.append(model.log_odds(), np.zeros(len(SHAPES)))
        bias, *weights = fit_logistic(
            np.insert(features, 0, 1, axis=1), targets, counts, prior
        ).tolist()
        classifiers.append(
            SpanClassifier(
                detector, dict(zip(LABELERS, model.accuracies.tolist())), bias, weights
            )
        )
    return classifiers


def detect_pii_spans(text: Column, classifiers: Sequence[SpanClassifier]) -> Column:
    """Return PII spans as an array of structs with `start`, `end`, `kind`, `certain` and `probability`.

    Spans are sorted by start, then longest first, then certain first.
    """
    kinds = lit([classifier.detector.kind for classifier in classifiers])
    biases = lit([classifier.bias for classifier in classifiers])
    weights = array(*(lit(list(classifier.weights)) for classifier in classifiers))

    def classify(candidate: Column) -> Column:
        detector_index = candidate["detector"]
        terms = zip_with(
            candidate["features"],
            weights[detector_index],
            lambda value, weight: value * weight,
        )
        margin = aggregate(terms, biases[detector_index], lambda acc, term: acc + term)
        return struct(
            candidate["start"].alias("start"),
            struct(-candidate["end"], -candidate["settled"]).alias("precedence"),
            candidate["end"].alias("end"),
            kinds[detector_index].alias("kind"),
            (candidate["settled"] > 0).alias("certain"),
            when(candidate["settled"] < 0, 0.0)
            .otherwise(1 / (1 + exp(-margin)))
            .alias("probability"),
        )

    spans = transform(
        _candidate_spans(text, [classifier.detector for classifier in classifiers]),
        classify,
    )
    accepted = sort_array(
        F.filter(spans, lambda span: span["certain"] | (span["probability"] > 0.5))
    )
    outermost = F.filter(
        with_previous_max_end(accepted),
        lambda entry: entry["span"]["certain"]
        | (entry["span"]["end"] > entry["reach"]),
    )
    return transform(outermost, lambda entry: entry["span"].dropFields("precedence"))


def find_personal_data(
    docs: DataFrame, classifiers: Sequence[SpanClassifier] | None = None
) -> DataFrame:
    """Add a `pii_spans` column using `detect_pii_spans`. By default, classifiers are fitted on `docs`.

    Offsets are zero-based code points with an exclusive end. Spans marked `certain` are always kept and may overlap.
    Other spans need a probability above 0.5 and must not be contained in another span. Null or empty text has no
    spans. Duplicate rows get the same spans, and each contributes to the fit.
    """
    spans = detect_pii_spans(text_or_empty(), classifiers or fit_span_classifiers(docs))
    return expand_struct(docs, struct(spans.alias("pii_spans")))


def redact_personal_data(
    docs: DataFrame, classifiers: Sequence[SpanClassifier] | None = None
) -> DataFrame:
    """Replace each `find_personal_data` span with its kind, such as `[EMAIL]`. Keeps all rows; null text stays null."""

    def redact(spans: Column) -> Column:
        return replace_spans(
            text_or_empty(),
            spans,
            lambda span: format_string("[%s]", upper(span["kind"])),
        )

    spans = detect_pii_spans(text_or_empty(), classifiers or fit_span_classifiers(docs))
    return with_edited_text(docs, bind_once(spans, redact))


def _candidate_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    def run_detectors(bound_text: Column) -> Column:
        by_prefilter = groupby(
            sorted(enumerate(detectors), key=lambda entry: entry[1].needs),
            lambda entry: entry[1].needs,
        )
        groups = [
            when(
                bound_text.rlike(prefilter),
                concat(*(_detector_matches(bound_text, *entry) for entry in group)),
            ).otherwise(array())
            for prefilter, group in by_prefilter
        ]
        return reduce(concat, groups)

    return bind_once(text, run_detectors)


def _detector_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches with their features. Offsets are cumulative sums of match and gap lengths."""

    def build_candidate(match: Column, left_context: Column, end: Column) -> Column:
        votes = [
            detector.regex(match),
            detector.gazetteer(match),
            detector.context(left_context),
        ]
        shapes = [
            left_context.rlike("[\"'`]$"),
            left_context.rlike(r"[:=]\W{0,3}$"),
            match.contains(" "),
            length(match) > 24,
        ]
        return struct(
            lit(detector_index).alias("detector"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            detector.settled(match).alias("settled"),
            array(*votes, *(shape.cast("int") for shape in shapes)).alias("features"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: bind_once(
                right(gaps[i], lit(_CONTEXT_CHARS)),
                lambda left_context: build_candidate(matches[i], left_context, end),
            ),
        )

    def locate_if_matched(matches: Column) -> Column:
        candidates = bind_once(
            split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(detector.pattern), 0), locate_if_matched
    )
