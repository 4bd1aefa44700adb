"""Word normalisation for comparing texts regardless of ASCII case, punctuation and whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from trailspark.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_buffer,
    disjoint_slices,
    hash_slices,
    find_marked_runs,
)

# After ASCII lowercasing, a word consists of a-z, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALISED_BYTES = bytes(
    byte if re.match(WORD, chr(byte)) else 0 for byte in bytes(range(256)).lower()
)


def normalised_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD), 0
    )


class Words:
    """The `normalised_words` of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        data, self.text_offsets = to_byte_buffer(texts)
        self.data = np.frombuffer(data.tobytes().translate(_NORMALISED_BYTES), np.uint8)
        self.starts, self.ends = find_marked_runs(self.data != 0, self.text_offsets)
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def strings(self) -> pa.Array:
        return disjoint_slices(self.data, self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, "right") - 1

    def window_hashes(self, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width up to `max_width` with its word n-gram hashes. N-grams can span text boundaries."""
        word_hashes = self.hashes()
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for width in range(1, max_width + 1):
            ngram_hashes = (
                ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[width - 1 :]
            )
            yield width, ngram_hashes
