"""Encode texts as little-endian binary token ids using a `tokenizers` file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trailspark.llm.arrays import (
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    iter_text_batches,
)
from trailspark.sources.files import Files

_BATCH_BYTES = 2 << 20
_ENCODE_BATCH_SIZE = 1 << 13
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


class Encoder:
    """Encodes texts without special tokens and appends `end_id` to each. Create once and reuse across tasks.

    The tokenizer is loaded on the driver and broadcast, so executors do not need the file. Special token strings
    are treated as ordinary text. A plain byte-level tokenizer never merges tokens across a word start, so texts
    are split there and each distinct piece is encoded once, which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        config_json = (
            Files(spark, path).read_text(path)
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_bytes = (
            2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._by_piece = _is_plain_byte_level(json.loads(config_json))
        # Worker processes reuse broadcast values across tasks, so the dict is a per-worker cache of encoded pieces.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, using `id_bytes` bytes per id. `texts` must not contain nulls."""
        return pa.concat_arrays(
            [
                pa.array([], pa.binary()),
                *map(self._encode_batch, iter_text_batches(texts, _BATCH_BYTES)),
            ]
        )

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        is_boundary = (
            np.append(_word_starts(data), False)
            if self._by_piece
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False)).take(
                pieces.indices
            )
        )
        token_offsets = (
            id_offsets[np.searchsorted(boundaries, offsets)] // self.id_bytes
        )
        terminated_ids = np.insert(
            ids.view(f"<u{self.id_bytes}"), token_offsets[1:], self.end_id
        )
        return binary_array(
            terminated_ids, token_offsets + np.arange(len(token_offsets))
        ).cast(pa.binary())

    def _ids_of(self, pieces: np.ndarray) -> pa.Array:
        tokenizer, cache = self._shared.value
        tokenizer.encode_special_tokens = True
        ids = np.fromiter(map(cache.get, pieces), object, len(pieces))
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = np.fromiter(
            self._encode_pieces(tokenizer, pa.array(pieces[misses], pa.string())),
            object,
            len(misses),
        )
        cacheable = (
            entry
            for entry in zip(pieces[misses], ids[misses])
            if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
        )
        cache.update(islice(cacheable, _MAX_CACHED_PIECES - len(cache)))
        return pa.array(ids, pa.large_binary())

    def _encode_pieces(self, tokenizer: Tokenizer, pieces: pa.Array) -> Iterator[bytes]:
        for batch in iter_text_batches(pieces, _ENCODE_BATCH_SIZE):
            words = batch.to_numpy(zero_copy_only=False).tolist()
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            ids = binary_array(
                np.array(encoding.ids, f"<u{self.id_bytes}"),
                lengths_to_offsets(token_counts),
            )
            yield from ids.to_numpy(zero_copy_only=False)


def id_lists(ids: pa.Array, id_bytes: int) -> pa.Array:
    """Convert binary token ids to lists of integers."""
    data, offsets = to_byte_buffer(ids)
    return pa.ListArray.from_arrays(
        (offsets // id_bytes).astype(np.int32),
        data.view(f"<u{id_bytes}").astype(np.int32),
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not config["model"].get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level regex always starts a new match, regardless of wider context.

    These are a space or line feed after a visible character, and a comma or full stop after an ASCII letter or
    a two-byte character from U+00C0 to U+00FF, excluding the multiplication and division signs.
    """
    padded = np.append(np.zeros(2, np.uint8), data)
    prev1, prev2 = padded[1:-1], padded[:-2]
    after_visible = ((prev1 > 0x20) & (prev1 < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    after_letter = ((prev1 | 0x20) - np.uint8(ord("a")) < 26) | (
        (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
    )
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    return (is_space & after_visible) | (is_punctuation & after_letter)
