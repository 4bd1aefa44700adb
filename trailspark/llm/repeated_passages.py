"""Exact substring deduplication against earlier documents, using a bucketed suffix array.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the minimum hash of its q-grams, so
identical windows have the same anchor, and adjacent windows usually share one. A *run* is a sequence of consecutive
windows with the same anchor. Texts are shuffled once, into blocks, and each block then makes two rounds of requests:

1. It sends its distinct anchors to their buckets to find those that occur in more than one document. Only runs with
   such an anchor can contain a duplicate window.
2. It sends the deduplicated bytes of those runs. Each bucket sorts their suffixes by bucket-pointer refinement and
   reports which windows share a suffix bucket with a window from a smaller document id.

Blocks send each duplicate run only once, and runs with a hot anchor are split and routed by individual window. This
prevents bucket skew from both heavily duplicated text and boilerplate that appears in many different contexts.
Hashes are used only for routing; equality is checked on the bytes. Each request from a block to a bucket is a single
row of lists, and the response is a list in the same order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    isnull,
    length,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.arrays import (
    HASH_MULTIPLIER,
    batch_slices,
    binary_array,
    to_byte_buffer,
    changes,
    sliding_uint64,
    hash_slices,
    list_array,
    find_marked_runs,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)
from trailspark.llm.columns import text_bytes, temp_column_name, with_edited_text
from trailspark.llm.suffix_buckets import GRAM_BYTES, bucket_pointers
from trailspark.llm.tables import deduplicate_documents

MIN_BYTES = 50
BLOCK_BYTES = 8 << 20
SKEW_THRESHOLD_RUNS = 20_000

# The maximum number of windows per run, limited by the bitmask width.
_RUN_WINDOWS = 32
_STRIP_BYTES = 1 << 16
_SORT_BATCH_SIZE = 1 << 17
_UNIQUE, _SHARED, _CROWDED = range(3)
_MAX_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "block int, bucket int, anchors array<int>, runs array<int>, in_several array<boolean>"
_SNIPPETS_SCHEMA = "block int, bucket int, lanes array<tinyint>, windows array<tinyint>, doc_ids array<long>, packed binary"
_SPANS_SCHEMA = (
    "doc_id long, digest binary, removed array<struct<start:long, end:long>>"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start:long, end:long>>, kept binary"


class _Settings(NamedTuple):
    min_bytes: int
    buckets: int
    crowded_runs: int


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = SKEW_THRESHOLD_RUNS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, maximal `removed` UTF-8 byte spans and remaining `kept` bytes.

    A byte is removed if it falls in a `min_bytes` window that also occurs in an input document with a smaller id.
    Repeats within a single document are kept. A span boundary may split a character, so `kept` is binary.
    `block_bytes` is the amount of text a task holds at a time, and anchors with more than `crowded_runs` runs are
    treated as skewed and routed by window. Neither setting affects the result.

    Null text is treated as empty, and null ids sort last. Documents with the same id are not deduplicated against
    each other, and rows with the same id and text produce a single output row. Other columns are ignored.
    """
    return _find_repeated_passages(
        docs, _Block.cut, _RESULT_SCHEMA, min_bytes, block_bytes, crowded_runs
    )


def cut_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the spans found by `remove_repeated_passages` from each text, preserving all rows and columns.

    Partially covered characters are kept, so the text remains valid UTF-8. Null text stays null, fully duplicated
    text becomes empty, duplicate rows get the same edits, and `n_chars` is updated to match.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    join_key = struct(
        col("doc_id").cast("long").alias("id"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    spans_df = _find_repeated_passages(
        docs, _Block.spans, _SPANS_SCHEMA, **options
    ).select(
        struct(col("doc_id").alias("id"), "digest").alias(key_col),
        col("removed").alias(spans_col),
    )
    joined_df = docs.join(spans_df, join_key == col(key_col), "left")
    edited_text = when(isnull(spans_col), col("text")).otherwise(
        bind_once(text_bytes(), lambda data: _text_outside_spans(data, spans_col))
    )
    return with_edited_text(joined_df, edited_text).drop(key_col, spans_col)


def _text_outside_spans(data: Column, spans_col: str) -> Column:
    """Decode and concatenate the bytes outside the given spans, which must be sorted and disjoint."""
    starts = array_prepend(col(spans_col)["end"], 0).cast("array<int>")
    ends = array_append(col(spans_col)["start"].cast("array<int>"), length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _find_repeated_passages(
    docs: DataFrame,
    finalize: Callable[[_Block, pa.Table], pa.Table],
    schema: str,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = SKEW_THRESHOLD_RUNS,
) -> DataFrame:
    """Run both request rounds, then apply `finalize` to each block and its responses."""
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"A passage must have at least {GRAM_BYTES} bytes.")
    texts_df = deduplicate_documents(
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text")), "text"
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    settings = _Settings(min_bytes, num_blocks, crowded_runs)
    assigned_df = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
    )
    blocks = assigned_df.repartition("block").groupBy("block")

    statuses_df = (
        blocks.applyInArrow(
            lambda rows: _Block(rows, settings).ask_about_anchors(), _ANCHORS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _classify_anchors(requests, settings),
            "block int, bucket int, status array<tinyint>",
        )
    )
    masks_df = (
        blocks.cogroup(statuses_df.groupBy("block"))
        .applyInArrow(
            lambda rows, responses: _Block(rows, settings).ask_about_snippets(
                responses
            ),
            _SNIPPETS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _flag_duplicate_snippets(requests, settings),
            "block int, bucket int, masks array<int>",
        )
    )
    block_responses = statuses_df.unionByName(
        masks_df, allowMissingColumns=True
    ).groupBy("block")
    return blocks.cogroup(block_responses).applyInArrow(
        lambda rows, responses: finalize(_Block(rows, settings), responses), schema
    )


class _Runs(NamedTuple):
    start: np.ndarray
    windows: np.ndarray
    doc_id: np.ndarray
    address: np.ndarray

    def take(self, selection: np.ndarray) -> _Runs:
        return _Runs(*(column[selection] for column in self))


class _DistinctRuns(NamedTuple):
    """Runs deduplicated by content.

    `given` holds the input runs, `runs` holds the one with the smallest document id for each distinct content, and
    `which` maps each input run to its index in `runs`.
    """

    given: _Runs
    runs: _Runs
    which: np.ndarray

    def spread(self, masks: np.ndarray) -> np.ndarray:
        """Map removal masks back to the input runs. Duplicates in later documents have all their windows removed."""
        is_later = self.given.doc_id > self.runs.doc_id[self.which]
        return np.where(is_later, (1 << self.given.windows) - 1, masks[self.which])


class _Block:
    """The texts of one block. Every stage derives the same runs, regardless of input row order."""

    def __init__(self, rows: pa.Table, settings: _Settings) -> None:
        self.settings = settings
        self.number = rows["block"][0].as_py()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = to_byte_buffer(rows["text"])
        self.runs = self._runs()

    def ask_about_anchors(self) -> pa.Table:
        runs = self.runs.take(np.argsort(self.runs.address))
        group_starts = np.flatnonzero(changes(runs.address))
        return self._questions(
            runs.address[group_starts],
            anchors=runs.address[group_starts].astype(np.int32),
            runs=np.diff(group_starts, append=len(runs.address)).astype(np.int32),
            in_several=np.minimum.reduceat(runs.doc_id, group_starts)
            < np.maximum.reduceat(runs.doc_id, group_starts),
        )

    def ask_about_snippets(self, responses: pa.Table) -> pa.Table:
        snippets = self._snippets(responses)[-1].runs
        requests = self._questions(
            snippets.address,
            lanes=snippets.address.astype(np.int8),
            windows=snippets.windows.astype(np.int8),
            doc_ids=snippets.doc_id,
        )
        data, offsets = to_byte_buffer(self._contents(snippets))
        payloads = binary_array(
            data, offsets[requests["windows"].combine_chunks().offsets]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        compressed = pa.array(
            [compressor.compress(payload) for payload in payloads.to_pylist()],
            pa.binary(),
        )
        return requests.append_column("packed", compressed)

    def cut(self, responses: pa.Table) -> pa.Table:
        text_idx, starts, ends = self._removed(responses)
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        spans = struct_array(
            start=starts - self.offsets[text_idx], end=ends - self.offsets[text_idx]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "removed": list_array(text_idx, len(self.doc_ids), spans),
                "kept": binary_array(kept_bytes, self.offsets - removed_before).cast(
                    pa.binary()
                ),
            }
        )

    def spans(self, responses: pa.Table) -> pa.Table:
        """Return the id, digest and removed spans of each affected text, narrowed to UTF-8 character boundaries."""
        text_idx, starts, ends = self._removed(responses)
        is_continuation = np.append(self.data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        affected_texts, parent_idx = np.unique(text_idx, return_inverse=True)
        digests = [
            hashlib.sha256(self.data[self.offsets[i] : self.offsets[i + 1]]).digest()
            for i in affected_texts
        ]
        spans = struct_array(
            start=starts - self.offsets[text_idx], end=ends - self.offsets[text_idx]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids.take(affected_texts),
                "digest": pa.array(digests, pa.binary()),
                "removed": list_array(parent_idx, len(affected_texts), spans),
            }
        )

    def _removed(self, responses: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of each maximal removed span, with offsets relative to the block."""
        shared, parent_idx, snippets = self._snippets(responses)
        offset_in_run = snippets.given.start - shared.runs.start[parent_idx]
        masks = np.zeros(len(shared.runs.start), np.int64)
        np.add.at(
            masks,
            parent_idx,
            snippets.spread(_response_values(responses, "masks").view(np.uint32))
            << offset_in_run,
        )

        bits = np.unpackbits(
            shared.spread(masks).astype("<u4").view(np.uint8), bitorder="little"
        ).view(bool)
        bit_starts, bit_ends = find_marked_runs(
            bits, np.arange(0, len(bits) + 1, _RUN_WINDOWS)
        )
        starts = (
            shared.given.start[bit_starts // _RUN_WINDOWS] + bit_starts % _RUN_WINDOWS
        )
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        return merge_spans(
            text_idx,
            starts,
            starts + bit_ends - bit_starts + self.settings.min_bytes - 1,
        )

    def _runs(self) -> _Runs:
        start_limits = np.maximum(
            self.offsets[:-1], self.offsets[1:] - self.settings.min_bytes + 1
        )
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = is_boundary[start_limits] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for chunk_start in range(
            0, len(self.data) - self.settings.min_bytes + 1, _STRIP_BYTES
        ):
            min_hashes = _compute_anchors(
                self.data[
                    chunk_start : chunk_start
                    + _STRIP_BYTES
                    + self.settings.min_bytes
                    - 1
                ],
                self.settings.min_bytes,
            )
            run_starts = np.flatnonzero(
                changes(min_hashes)
                | is_boundary[chunk_start : chunk_start + len(min_hashes)]
            )
            starts.append(chunk_start + run_starts)
            anchors.append(min_hashes[run_starts])

        start = np.concatenate(starts)
        text_idx = lengths_to_parent_indices(
            np.diff(np.searchsorted(start, self.offsets))
        )
        windows = np.maximum(
            0,
            np.minimum(np.append(start, len(self.data))[1:], start_limits[text_idx])
            - start,
        )
        doc_id = self.doc_ids.fill_null(_MAX_ID).to_numpy()[text_idx]
        return _split_runs(
            _Runs(start, windows, doc_id, self._address(np.concatenate(anchors))),
            _RUN_WINDOWS,
        )[1]

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys with the bucket id in the high 32 bits and a hash fingerprint in the low 32 bits."""
        mixed = (mix64(hashes) >> np.uint64(1)).view(np.int64)
        return (mixed >> 32) % self.settings.buckets << 32 | mixed & 0xFFFFFFFF

    def _snippets(
        self, responses: pa.Table
    ) -> tuple[_DistinctRuns, np.ndarray, _DistinctRuns]:
        """Return the runs with shared anchors, each snippet's parent run index, and the snippets to look up."""
        status = _response_values(responses, "status")[
            np.unique(self.runs.address, return_inverse=True)[1]
        ]
        shared = self._distinct(self.runs.take(status != _UNIQUE))
        is_skewed = np.isin(shared.runs.address, self.runs.address[status == _CROWDED])
        parent_idx, snippets = _split_runs(
            shared.runs, np.where(is_skewed, 1, _RUN_WINDOWS)
        )
        if (skewed_starts := snippets.start[is_skewed[parent_idx]]).size:
            hashes = hash_slices(
                self.data,
                skewed_starts,
                np.full(len(skewed_starts), self.settings.min_bytes),
            )
            snippets.address[is_skewed[parent_idx]] = self._address(hashes)
        return shared, parent_idx, self._distinct(snippets)

    def _distinct(self, runs: _Runs) -> _DistinctRuns:
        id_order = np.argsort(runs.doc_id, kind="stable")
        content_ids = self._contents(runs).dictionary_encode().indices.to_numpy()
        first_idx = id_order[np.unique(content_ids[id_order], return_index=True)[1]]
        address_order = np.argsort(runs.address[first_idx], kind="stable")
        return _DistinctRuns(
            runs,
            runs.take(first_idx[address_order]),
            np.argsort(address_order)[content_ids],
        )

    def _contents(self, runs: _Runs) -> pa.Array:
        lengths = runs.windows + self.settings.min_bytes - 1
        max_len = _RUN_WINDOWS + self.settings.min_bytes - 1
        sliding_view = sliding_window_view(
            np.append(self.data, np.zeros(max_len, np.uint8)), max_len
        )
        parts = [
            sliding_view[runs.start[batch]][np.arange(max_len) < lengths[batch, None]]
            for batch in batch_slices(lengths, 1 << 20)
        ]
        return binary_array(
            np.concatenate([self.data[:0], *parts]), lengths_to_offsets(lengths)
        )

    def _questions(self, addresses: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Build one request row per bucket, grouping `columns` into lists. `addresses` must be in ascending order."""
        buckets, bucket_idx = np.unique(addresses >> 32, return_inverse=True)
        lists = {
            name: list_array(bucket_idx, len(buckets), pa.array(values))
            for name, values in columns.items()
        }
        return pa.table(
            {
                "block": np.full(len(buckets), self.number, np.int32),
                "bucket": buckets.astype(np.int32),
                **lists,
            }
        )


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of every window. The q-gram length is a multiple of 8 bytes, about half a window."""
    words_per_gram = max(1, min_bytes // 16)
    hashes = word_hashes = mix64(sliding_uint64(data)[: len(data) - 7])
    for step in range(1, words_per_gram):
        hashes = hashes[:-8] * HASH_MULTIPLIER + word_hashes[8 * step :]
    covered = 1
    grams_per_window = min_bytes - 8 * words_per_gram + 1
    while step := min(covered, grams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _split_runs(runs: _Runs, max_windows: np.ndarray | int) -> tuple[np.ndarray, _Runs]:
    """Split runs into chunks of at most `max_windows` windows. Return the parent run indices and the chunks."""
    counts = -(-runs.windows // max_windows)
    parent_idx = lengths_to_parent_indices(counts)
    limit = np.broadcast_to(max_windows, counts.shape)[parent_idx]
    offset = concat_ranges(0, counts) * limit
    chunks = runs.take(parent_idx)
    return parent_idx, chunks._replace(
        start=chunks.start + offset, windows=np.minimum(limit, chunks.windows - offset)
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _build_responses(
    requests: pa.Table, template_col: str, **columns: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets(
        requests[template_col].combine_chunks().value_lengths()
    ).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table({"block": requests["block"], "bucket": requests["bucket"], **lists})


def _response_values(responses: pa.Table, name: str) -> np.ndarray:
    return _flatten_list_column(
        responses.select(["bucket", name]).sort_by("bucket"), name
    )


def _classify_anchors(requests: pa.Table, settings: _Settings) -> pa.Table:
    anchor_idx = np.unique(
        _flatten_list_column(requests, "anchors"), return_inverse=True
    )[1]
    is_shared = (
        np.bincount(anchor_idx, 1 + _flatten_list_column(requests, "in_several")) > 1
    )
    is_skewed = (
        np.bincount(anchor_idx, _flatten_list_column(requests, "runs"))
        > settings.crowded_runs
    )
    status = np.where(
        is_shared, np.where(is_skewed, _CROWDED, _SHARED), _UNIQUE
    ).astype(np.int8)
    return _build_responses(requests, "anchors", status=status[anchor_idx])


def _flag_duplicate_snippets(requests: pa.Table, settings: _Settings) -> pa.Table:
    """Return the duplicate-window bitmask of each requested snippet.

    Identical windows share a lane (the low byte of the routing key), so lanes can be sorted in small batches.
    """
    lanes = _flatten_list_column(requests, "lanes").view(np.uint8)
    windows = _flatten_list_column(requests, "windows").astype(np.int64)
    doc_ids = _flatten_list_column(requests, "doc_ids")
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, requests["packed"].to_pylist())
    )
    snippets = binary_array(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(windows + settings.min_bytes - 1),
    )

    masks = np.zeros(len(windows), np.uint32)
    for batch in batch_slices(
        np.bincount(lanes, windows + settings.min_bytes).astype(np.int64),
        _SORT_BATCH_SIZE,
    ):
        if (
            indices := np.flatnonzero((lanes >= batch.start) & (lanes < batch.stop))
        ).size:
            masks[indices] = _duplicate_window_masks(
                snippets.take(indices),
                windows[indices],
                doc_ids[indices],
                settings.min_bytes,
            )
    return _build_responses(requests, "windows", masks=masks.view(np.int32))


def _duplicate_window_masks(
    snippets: pa.Array, windows: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a bitmask per snippet, marking windows that also occur in a snippet with a smaller document id."""
    encoded = snippets.dictionary_encode()
    data, offsets = to_byte_buffer(encoded.dictionary)
    bucket = bucket_pointers(data, min_bytes)[
        concat_ranges(offsets[encoded.indices], windows)
    ]
    doc_id = np.repeat(doc_ids, windows)
    min_doc_id = np.full(len(data), _MAX_ID)
    np.minimum.at(min_doc_id, bucket, doc_id)
    return np.add.reduceat(
        (min_doc_id[bucket] < doc_id) << concat_ranges(0, windows),
        lengths_to_offsets(windows)[:-1],
    )
