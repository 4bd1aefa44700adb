"""Text quality filtering with a short-circuiting rule cascade, using only native Spark expressions.

Each rule is profiled on a sample. Rules then run in descending order of rejection rate per unit cost, so most
low-quality text is rejected before the expensive metrics are computed. Thresholds follow Rae et al.,
"Scaling language models", 2021. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.columns import expand_struct, text_or_empty, total, temp_column_name
from trailspark.llm.tables import take_sample

PHRASE_WORDS = 5

# Temporary column. Nearly every metric needs the words, so each text is split only once.
_WORDS = temp_column_name()
_START_BITS = 31


class Text(NamedTuple):
    whole: Column
    words: Column

    @property
    def lines(self) -> Column:
        """The non-blank lines."""
        return F.filter(split(self.whole, "\n"), lambda line: line.rlike(r"\S"))


Measure = Callable[[Text], Column]


def _count_chars(strings: Column) -> Column:
    return length(array_join(strings, ""))


def n_words(text: Text) -> Column:
    return size(text.words)


def word_chars(text: Text) -> Column:
    """Count the code points in all words."""
    return _count_chars(text.words)


def n_symbols(text: Text) -> Column:
    """Count symbols typical of markup, tables and spam."""
    return regexp_count(text.whole, lit("[#*$%&|<>]"))


def n_capitals(text: Text) -> Column:
    return regexp_count(text.whole, lit(r"\p{Lu}"))


def n_dup_lines(text: Text) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return bind_once(
        text.lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def dup_line_chars(text: Text) -> Column:
    """Count the code points in duplicate lines, as defined by `n_dup_lines`."""
    return bind_once(
        text.lines,
        lambda lines: _count_chars(lines) - _count_chars(array_distinct(lines)),
    )


def n_stutters(text: Text) -> Column:
    """Count words that are immediately followed by the same word."""
    return bind_once(
        text.words,
        lambda words: size(F.filter(words, lambda word, i: word == get(words, i + 1))),
    )


def n_repeat_words(text: Text) -> Column:
    """Count words covered by any occurrence of a repeated n-gram of `PHRASE_WORDS` words.

    N-grams are first sorted by hash, with the start index packed into the low bits. Only those with matching
    hashes are compared as strings.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, i: key(entry).isin(
                    *(key(get(ordered, i + k)) for k in (-1, 1))
                ),
            )

        return bind_once(sort_array(entries), keep_adjacent_duplicates)

    def find_repeated_ngram_starts(words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [get(words, start + offset) for offset in range(PHRASE_WORDS)]

        hashed = transform(
            words,
            lambda _, start: shiftleft(xxhash64(*get_ngram(start)), _START_BITS)
            + start,
        )
        candidates = find_duplicates(
            hashed, lambda entry: shiftright(entry, _START_BITS)
        )
        starts = transform(
            candidates, lambda entry: entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        )
        ngrams = transform(
            starts,
            lambda i: struct(
                concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("at")
            ),
        )
        return sort_array(find_duplicates(ngrams, lambda entry: entry["text"])["at"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(PHRASE_WORDS)),
            )
        )

    return bind_once(
        bind_once(text.words, find_repeated_ngram_starts), count_covered_words
    )


class Rule(NamedTuple):
    """A quality rule that rejects a text when the `rejects` predicate holds for the values of its `measures`."""

    name: str
    measures: Sequence[Measure]
    rejects: Callable[..., Column]

    def condition(self, measured: Sequence[Measure] = ()) -> Column:
        """Build the rejection condition, reusing the precomputed columns for metrics in `measured`."""
        values = (
            col(m.__name__) if m in measured else _measure_column(m)
            for m in self.measures
        )
        return self.rejects(*values)


TOO_SHORT = Rule("too_short", [n_words], lambda words: words < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    [n_repeat_words, n_words],
    lambda repeats, words: 100 * repeats > 20 * words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        [dup_line_chars, word_chars],
        lambda repeats, chars: 100 * repeats > 30 * chars,
    ),
    Rule(
        "stuttering",
        [n_stutters, n_words],
        lambda repeats, words: 100 * repeats > 30 * words,
    ),
    Rule(
        "many_symbols",
        [n_symbols, n_words],
        lambda symbols, words: 10 * symbols > words,
    ),
    Rule(
        "odd_word_length",
        [word_chars, n_words],
        lambda chars, words: ~chars.between(2 * words, 15 * words),
    ),
    Rule(
        "shouting",
        [n_capitals, word_chars],
        lambda capitals, chars: 2 * capitals > chars,
    ),
)


class RuleProfile(NamedTuple):
    rule: Rule
    rejection_rate: float
    nanoseconds: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    measured: Sequence[Measure] = (),
    sample_rows: int = 1000,
) -> list[RuleProfile]:
    """Estimate each rule's rejection rate and mean time per text on about `sample_rows` rows, in one job.

    Timestamps are taken on the executors just before and after each rule, which excludes scheduling and scan time.
    """
    rule_index = explode(sequence(lit(0), lit(len(rules) - 1))).alias("number")
    sample_df = take_sample(docs, sample_rows).select("text")
    sample_df = _with_measures(sample_df, measured).select("*", rule_index)
    is_rejected = coalesce(
        *(
            when(col("number") == i, rule.condition(measured))
            for i, rule in enumerate(rules)
        )
    )

    def nano_time(name: str) -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    timed_df = expand_struct(
        sample_df,
        struct(nano_time("began"), is_rejected.alias("rejected"), nano_time("ended")),
    )
    stats_df = timed_df.groupBy("number").agg(
        expr("count_if(rejected) / count(*)"), expr("avg(ended - began)")
    )
    estimates = {rule_index: estimate for rule_index, *estimate in stats_df.collect()}
    return [
        RuleProfile(rule, *estimates.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, breaking ties by lower cost and then input order."""
    sorted_profiles = sorted(
        profiles,
        key=lambda p: (-p.rejection_rate / max(1.0, p.nanoseconds), p.nanoseconds),
    )
    return [profile.rule for profile in sorted_profiles]


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (n_words,),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and a column for each metric in `report`, without shuffling the documents.

    Reported metrics are computed once per text and shared by the rules. Other metrics are computed only if the
    cascade reaches them. The sample determines rule order, so it can affect `rejected_by` when several rules
    reject a text, but never affects `kept`. Null or empty text has no words, so the default rules reject it.
    Duplicate rows get the same result, and a value exactly at a threshold passes.
    """
    rejected_by = lit(None).cast("string")
    for rule in reversed(
        order_rules(profile_rules(docs, rules, report, sample_rows)) if rules else []
    ):
        rejected_by = when(rule.condition(report), rule.name).otherwise(rejected_by)
    evaluated_df = expand_struct(
        _with_measures(docs, report), struct(rejected_by.alias("rejected_by"))
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull()).drop(_WORDS)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 1000
) -> DataFrame:
    """Return the rows that pass `judge_quality`, preserving the input schema."""
    evaluated_df = judge_quality(
        docs.select(struct("*").alias("row"), "text"), rules, sample_rows=sample_rows
    )
    return evaluated_df.filter("kept").select("row.*")


def _with_measures(docs: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    words_df = expand_struct(
        docs, struct(array_remove(split(text_or_empty(), r"\s"), "").alias(_WORDS))
    )
    measure_cols = [
        _measure_column(measure).alias(measure.__name__) for measure in measures
    ]
    return expand_struct(words_df, struct(*measure_cols)) if measure_cols else words_df


def _measure_column(measure: Measure) -> Column:
    return measure(Text(text_or_empty(), col(_WORDS))).cast("long")
