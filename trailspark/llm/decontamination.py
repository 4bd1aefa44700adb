"""Detect and remove benchmark contamination in training documents.

Word windows (n-grams) from the benchmark items are broadcast as a hash set. Each task hashes every window in its
documents, looks it up, and verifies hits by comparing the actual words. The training documents are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from trailspark.llm.arrays import (
    list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    iter_text_batches,
)
from trailspark.llm.columns import (
    expand_struct,
    replace_spans,
    text_or_empty,
    total,
    temp_column_name,
    with_edited_text,
    with_previous_max_end,
)
from trailspark.llm.words import Words, normalised_words
from trailspark.staging import stage_table

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

_BATCH_BYTES = 1 << 20
_HIT_BATCH_SIZE = 100_000
# Overhead per index entry, excluding the window and item id: hash, width, offsets and its share of the prefilter.
_ENTRY_BYTES = 56
_SPANS_TYPE = "array<struct<start:int, end:int>>"
_HITS_SCHEMA = f"n_words long, word_spans {_SPANS_TYPE}, char_spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated` to every row of `docs`.

    `benchmark` must have `item_id` and `text` columns. A window is `window_words` consecutive normalised words of an
    item, or the whole item if it is shorter. `n_hit` counts the words covered by any matching window, `item_ids`
    lists the matched items as sorted strings, and `hit_spans` gives the matches as code point spans, sorted by start.

    Null and empty texts have no words, in both documents and items. Items sharing an id are treated as one item, a
    null id becomes the empty string, and duplicate documents each get a result. If the index would exceed
    `max_broadcast_bytes`, it is split into blocks that fit and the documents are scanned once per block, with the
    same result.
    """
    scanned, hits_col = _scan_documents(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    spans = with_previous_max_end(sort_array(col(hits_col)["word_spans"]))
    new_word_counts = transform(
        spans,
        lambda s: greatest(
            lit(0), s["span"]["end"] - greatest(s["span"]["start"], s["reach"])
        ),
    )
    result_cols = {
        "n_words": col(hits_col)["n_words"],
        "n_hit": total(new_word_counts),
        "item_ids": sort_array(array_distinct(col(hits_col)["item_ids"])),
        "hit_spans": sort_array(col(hits_col)["char_spans"]),
        "contaminated": F.size(col(hits_col)["word_spans"]) > 0,
    }
    return scanned.withColumns(result_cols).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input columns."""
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated.filter("NOT contaminated").select("row.*")


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the `hit_spans` of `find_contamination` from each text, keeping all rows. Null texts stay null."""
    scanned, hits_col = _scan_documents(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    cleaned_text = replace_spans(
        text_or_empty(), sort_array(col(hits_col)["char_spans"]), lambda _: lit("")
    )
    return with_edited_text(scanned, cleaned_text).drop(hits_col)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Return `docs` with an added column of hits from all benchmark blocks, and the name of that column."""
    hits_col = temp_column_name()
    block_hits_col = temp_column_name()
    first_block, *remaining_blocks = _blocks(
        _build_windows(benchmark, window_words), max_bytes
    )
    scanned = expand_struct(docs, struct(_find_hits(first_block).alias(hits_col)))
    for block in remaining_blocks:
        # Materialise the rows between scans so that no worker holds two indexes at once.
        scanned = expand_struct(
            stage_table(scanned, "scanned"),
            struct(_find_hits(block).alias(block_hits_col)),
        )
        for field in ("word_spans", "char_spans", "item_ids"):
            combined = concat(col(hits_col)[field], col(block_hits_col)[field])
            scanned = scanned.withColumn(
                hits_col, col(hits_col).withField(field, combined)
            )
        scanned = scanned.drop(block_hits_col)
    return scanned, hits_col


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        normalised_words(text_or_empty()).alias("words"),
    )
    starts = sequence(lit(1), F.size("words") - col("width") + 1)
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, col("width")), " ")
    )
    windows = (
        items.filter("size(words) > 0")
        .withColumn("width", least(F.size("words"), lit(window_words)))
        .select("item_id", "width", explode(array_distinct(phrases)).alias("phrase"))
    )
    return stage_table(windows, "windows")


def _blocks(windows: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition `windows` into blocks that each measure at most `max_bytes` or contain a single window."""
    size = F.sum(octet_length("phrase") + octet_length("item_id") + _ENTRY_BYTES).alias(
        "size"
    )
    key, n_blocks = xxhash64("phrase", "item_id"), 1
    while True:
        block_sizes = windows.groupBy(pmod(key, n_blocks)).agg(
            size, (F.min(key) < F.max(key)).alias("divisible")
        )
        largest_size = (
            block_sizes.filter("divisible").agg(F.max("size")).first()[0] or 0
        )
        if largest_size <= max_bytes:
            return [
                windows.filter(pmod(key, n_blocks) == block_id)
                for block_id in range(n_blocks)
            ]
        n_blocks = math.ceil(n_blocks * largest_size / max_bytes)


def _build_index(windows: DataFrame) -> dict:
    """Build an index of distinct windows sorted by hash, with a prefilter on the leading hash bits."""
    table = (
        windows.groupBy("phrase", "width")
        .agg(collect_set("item_id").alias("item_ids"))
        .toArrow()
    )
    phrases = table["phrase"].combine_chunks()
    widths = set(pc.unique(table["width"]).to_pylist())
    hashes = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *map(_hash_phrases, iter_text_batches(phrases, _BATCH_BYTES)),
        ]
    )
    order = np.argsort(hashes)
    prefix_bits = max(20, (16 * len(hashes)).bit_length())
    prefilter = np.zeros(1 << prefix_bits, bool)
    prefilter[hashes >> np.uint64(64 - prefix_bits)] = True
    return {
        "widths": widths,
        "shift": np.uint64(64 - prefix_bits),
        "present": prefilter,
        "hashes": hashes[order],
        "phrases": phrases.take(order).cast(pa.large_binary()),
        "item_ids": table["item_ids"].combine_chunks().take(order),
    }


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    words = Words(phrases)
    phrase_hashes = np.zeros(len(phrases), np.uint64)
    for width, hashes in words.window_hashes(words.counts.max()):
        phrase_hashes[words.counts == width] = hashes[
            words.first[:-1][words.counts == width]
        ]
    return phrase_hashes


def _find_hits(windows: DataFrame) -> Column:
    index = windows.sparkSession.sparkContext.broadcast(_build_index(windows))

    @arrow_udf(_HITS_SCHEMA)
    def scan_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _scan_batch(batch, index.value)
                for batch in iter_text_batches(texts, _BATCH_BYTES)
            ]
        )

    return scan_windows(text_or_empty())


def _find_candidates(words: Words, index: dict) -> np.ndarray:
    """Return (start word, width, index entry) rows for windows that lie within one text and match an indexed hash."""
    candidates = [np.zeros((0, 3), np.int64)]
    for width, hashes in words.window_hashes(max(index["widths"], default=0)):
        if width in index["widths"]:
            starts = np.flatnonzero(
                index["present"][(hashes >> index["shift"]).view(np.int64)]
            )
            starts = starts[starts + width <= words.first[words.text_of(starts) + 1]]
            low, high = (
                np.searchsorted(index["hashes"], hashes[starts], side)
                for side in ("left", "right")
            )
            entries = concat_ranges(low, high - low)
            candidates.append(
                np.column_stack(
                    [
                        np.repeat(starts, high - low),
                        np.full_like(entries, width),
                        entries,
                    ]
                )
            )
    return np.concatenate(candidates)


def _verify_candidates(words: Words, index: dict, candidates: np.ndarray) -> np.ndarray:
    strings = words.strings()
    separator = pa.scalar(b" ", pa.large_binary())
    is_match = np.zeros(len(candidates), bool)
    for offset in range(0, len(candidates), _HIT_BATCH_SIZE):
        starts, widths, entries = candidates[offset : offset + _HIT_BATCH_SIZE].T
        phrases = pc.binary_join(
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(widths), strings.take(concat_ranges(starts, widths))
            ),
            separator,
        )
        is_match[offset : offset + _HIT_BATCH_SIZE] = pc.equal(
            phrases, index["phrases"].take(entries)
        )
    return candidates[is_match]


def _scan_batch(texts: pa.Array, index: dict) -> pa.Array:
    words = Words(texts)
    hit_starts, widths, entries = _verify_candidates(
        words, index, _find_candidates(words, index)
    ).T
    text_idx, span_starts, span_ends = merge_spans(
        words.text_of(hit_starts), hit_starts, hit_starts + widths
    )
    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, base_offsets: np.ndarray
    ) -> pa.Array:
        relative_spans = struct_array(
            start=(starts - base_offsets).astype(np.int32),
            end=(ends - base_offsets).astype(np.int32),
        )
        return list_array(text_idx, len(texts), relative_spans)

    hit_text_idx, hit_entries = np.unique(
        np.stack([words.text_of(hit_starts), entries]), axis=1
    )
    item_ids = index["item_ids"].take(hit_entries)
    return struct_array(
        n_words=words.counts,
        word_spans=build_spans(span_starts, span_ends, words.first[text_idx]),
        char_spans=build_spans(
            *map(
                to_char_offsets,
                (
                    words.starts[span_starts],
                    words.ends[span_ends - 1],
                    words.text_offsets[text_idx],
                ),
            )
        ),
        item_ids=list_array(
            np.repeat(hit_text_idx, item_ids.value_lengths()),
            len(texts),
            item_ids.flatten(),
        ),
    )
