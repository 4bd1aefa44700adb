"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from trailspark.llm.arrays import changes, sliding_uint64

GRAM_BYTES = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array. Suffixes in a bucket share a `depth`-byte prefix.

    Suffixes are initially bucketed by their first `GRAM_BYTES` bytes. `data` is zero-padded at the end.
    """
    if depth < GRAM_BYTES:
        raise ValueError(f"The depth must be at least {GRAM_BYTES} bytes.")
    pointers = np.zeros(len(data) + depth, np.int64)
    grams = (
        sliding_uint64(np.append(data, np.zeros(depth, np.uint8)))
        .view(">u8")
        .astype(np.uint64)
    )
    unresolved = _split_buckets(pointers, np.arange(len(pointers)), grams)
    _refine_buckets(pointers, unresolved, GRAM_BYTES, depth)
    return np.maximum(0, pointers[: len(data)] - depth)


def _refine_buckets(
    pointers: np.ndarray, unresolved: np.ndarray, prefix_len: int, depth: int
) -> None:
    """Refine buckets with a common `prefix_len`-byte prefix, sorting by the current pointers of later suffixes."""
    if prefix_len < depth and len(unresolved):
        offset = min(prefix_len, depth - prefix_len)
        keys = pointers[unresolved] << 32 | pointers.take(
            unresolved + offset, mode="clip"
        )
        _refine_buckets(
            pointers,
            _split_buckets(pointers, unresolved, keys),
            prefix_len + offset,
            depth,
        )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by `keys` and update `pointers` in place. Return the `suffixes` still in non-singleton buckets."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_start = changes(keys[order])
    old_ptrs = pointers[suffixes]
    idx = np.arange(len(suffixes))
    pointers[suffixes] = (
        old_ptrs
        + np.maximum.accumulate(idx * is_start)
        - np.maximum.accumulate(idx * changes(old_ptrs))
    )
    return suffixes[~(is_start & np.roll(is_start, -1))]
