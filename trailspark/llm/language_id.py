"""Word-level language identification, with per-span labels for code-switched text.

A linear-chain conditional random field scores each word by its prefixes, suffixes, character n-grams and lexicon
membership. Learned transitions model dependencies between adjacent labels. A word is a run of letters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from trailspark.llm import crf
from trailspark.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_buffer,
    changes,
    disjoint_slices,
    list_array,
    find_marked_runs,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
    iter_text_batches,
)
from trailspark.llm.columns import expand_struct, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_WORDS = 2000
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 30
_SEQUENCE_WORDS = 100
# Memory use per batch scales with its size in bytes times the number of languages.
_BATCH_CELLS = 16 << 20
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:int, end:int, lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    passages_per_language: int = 400,
    passage_chars: int = 600,
    epochs: int = 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to a bounded sample of the `text` and `lang` columns.

    Samples up to `passages_per_language` passages of `passage_chars` characters per language, each from a random
    offset in a different text. Their words are spliced into synthetic code-switched sequences.
    Rows with a null language or no letters are ignored, and duplicate rows count once. If no rows remain, the
    model is empty. Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    sample = _sample_passages(labelled_docs, passages_per_language, passage_chars, seed)
    if not sample:
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros((0, 0)))
    languages, passage_labels = np.unique(
        np.array([lang for lang, _ in sample], object), return_inverse=True
    )
    words = _TokenizedBatch(pa.array([passage for _, passage in sample]))
    labels = np.repeat(passage_labels, words.counts)
    lexicons = [
        _build_lexicon(words, labels == label) for label in range(len(languages))
    ]

    order = _block_shuffle_indices(len(labels), np.random.default_rng(seed))
    lengths = np.bincount(np.arange(len(labels)) // _SEQUENCE_WORDS)
    batch = crf.SequenceBatch(
        lengths, words.tokens[order], *_extract_features(words.distinct, lexicons)
    )
    params = crf.train(
        batch,
        labels[order],
        len(languages),
        (1 << _FEATURE_BITS) + len(languages),
        epochs,
    )
    return LanguageModel(list(languages), lexicons, *params)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` to every row, based only on its `text`. Requires no shuffle.

    `lang_pred` is the language with the highest expected fraction of words, and `score` is that fraction. Ties go
    to the first language by name. `lang_spans` holds the monolingual spans as code point offsets. The result is
    `und`, 0 and no spans if the text is null, empty or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return expand_struct(
            docs,
            struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{_RESULT_SCHEMA}>"
            ),
        )

    @arrow_udf(_RESULT_SCHEMA)
    def label_words(texts: pa.Array) -> pa.Array:
        max_bytes = _BATCH_CELLS // max(4, len(model.languages))
        return pa.concat_arrays(
            [
                _predict_batch(batch, model)
                for batch in iter_text_batches(texts, max_bytes)
            ]
        )

    return expand_struct(docs, label_words(text_or_empty()))


def _sample_passages(
    labelled_docs: DataFrame, max_per_language: int, passage_chars: int, seed: int
) -> list[tuple[str, str]]:
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_docs = valid_docs.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", lit(seed)), 1)
    )
    lang_counts = (
        hashed_docs.groupBy("lang")
        .agg(approx_count_distinct("draw", 0.1))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not lang_counts:
        return []

    # Downsample each language to about twice its quota first, so the window partitions stay small at any table size.
    cutoffs = create_map(
        *(
            lit(item)
            for lang, n in lang_counts
            for item in (lang, 2.0**64 * max_per_language / max(1, n))
        )
    )
    start = (
        pmod("draw", greatest(lit(1), length("text") - passage_chars + 1)).cast("int")
        + 1
    )
    passages = (
        hashed_docs.filter(col("draw") <= cutoffs[col("lang")])
        .select(
            "lang", "draw", substring("text", start, passage_chars).alias("passage")
        )
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= max_per_language)
    )
    return sorted((row.lang, row.passage) for row in passages.collect())


class _TokenizedBatch:
    """The lowercased words of a batch of texts. `tokens` indexes into `distinct`, the UTF-32 encoded vocabulary."""

    def __init__(self, texts: pa.Array) -> None:
        code_points = np.frombuffer(
            str(to_byte_buffer(pc.utf8_lower(texts))[0], "utf-8").encode("utf-32-le"),
            np.uint32,
        )
        self.text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.starts, self.ends = find_marked_runs(
            np.char.isalpha(code_points.view("U1")), self.text_offsets
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.text_offsets))
        encoded = disjoint_slices(
            code_points, self.starts, self.ends
        ).dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary


def _build_lexicon(words: _TokenizedBatch, token_mask: np.ndarray) -> pa.Array:
    counts = np.bincount(words.tokens[token_mask])
    most_frequent = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return words.distinct.take(
        most_frequent[counts[most_frequent] >= _LEXICON_MIN_COUNT]
    )


def _block_shuffle_indices(count: int, rng: np.random.Generator) -> np.ndarray:
    """Split `range(count)` into contiguous blocks of random length and shuffle the blocks."""
    lengths = np.bincount(np.cumsum(rng.random(count) < 1 / _MEAN_RUN_WORDS))
    block_order = rng.permutation(len(lengths))
    return concat_ranges(lengths_to_offsets(lengths)[block_order], lengths[block_order])


def _extract_features(
    words: pa.Array, lexicons: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired word and feature indices. N-grams and affixes are hashed; each lexicon has a dedicated feature."""
    data, offsets = to_byte_buffer(words)
    code_points = data.view(np.uint32)
    offsets = offsets // 4
    char_to_word = lengths_to_parent_indices(np.diff(offsets))

    def to_feature_idx(ngram_hashes: np.ndarray, family: int) -> np.ndarray:
        return (ngram_hashes >> np.uint64(family * _FEATURE_BITS)).view(np.int64) & (
            (1 << _FEATURE_BITS) - 1
        )

    pairs = []
    ngram_hashes = np.full(len(code_points) + 1, HASH_MULTIPLIER)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngram_hashes = mix64(ngram_hashes[:-1] + code_points[size - 1 :])
        eligible_words = np.flatnonzero(np.diff(offsets) >= size)
        pairs.append(
            (eligible_words, to_feature_idx(ngram_hashes[offsets[eligible_words]], 0))
        )
        pairs.append(
            (
                eligible_words,
                to_feature_idx(ngram_hashes[offsets[eligible_words + 1] - size], 1),
            )
        )
        if size <= _MAX_NGRAM_LENGTH:
            valid_starts = np.flatnonzero(
                char_to_word[: len(ngram_hashes)] == char_to_word[size - 1 :]
            )
            pairs.append(
                (
                    char_to_word[valid_starts],
                    to_feature_idx(ngram_hashes[valid_starts], 2),
                )
            )
    for lexicon_idx, lexicon in enumerate(lexicons):
        matched_words = np.flatnonzero(pc.is_in(words, lexicon))
        pairs.append(
            (
                matched_words,
                np.full(len(matched_words), (1 << _FEATURE_BITS) + lexicon_idx),
            )
        )
    word_idx, feature_idx = map(np.concatenate, zip(*pairs))
    return word_idx, feature_idx


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = _TokenizedBatch(texts)
    scores = crf.SequenceBatch(
        words.counts, words.tokens, *_extract_features(words.distinct, model.lexicons)
    ).scores(model.weights)
    marginals, _ = crf.forward_backward(scores, words.counts, model.transitions)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_idx = lengths_to_parent_indices(words.counts)
    labels = marginals.argmax(axis=1)
    expected_counts = np.stack(
        [np.bincount(text_idx, lang_probs, len(texts)) for lang_probs in marginals.T]
    )
    lang_fractions = expected_counts / np.maximum(1, words.counts)

    is_span_start = changes(text_idx) | changes(labels)
    base_offsets = words.text_offsets[text_idx[is_span_start]]
    spans = struct_array(
        start=(words.starts[is_span_start] - base_offsets).astype(np.int32),
        end=(words.ends[np.roll(is_span_start, -1)] - base_offsets).astype(np.int32),
        lang=lang_names.take(labels[is_span_start]),
    )
    return struct_array(
        lang_pred=lang_names.take(
            np.where(
                words.counts > 0, lang_fractions.argmax(axis=0), len(model.languages)
            )
        ),
        score=lang_fractions.max(axis=0).clip(0, 1),
        lang_spans=list_array(text_idx[is_span_start], len(texts), spans),
    )
