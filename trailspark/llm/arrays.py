"""Vectorised steps on batches of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Slices up to this many bytes are hashed together, eight bytes at a time; longer ones one by one.
_SHORT_SLICE_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive `offsets`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def disjoint_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ascending stretches of `data` that do not overlap, as binary values."""
    borders = np.append(np.column_stack([starts, ends]), len(data))
    return binary_array(data, borders).take(2 * np.arange(len(starts)))


def list_array(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """`count` lists, each with the `values` that have its number in the ascending `owner`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owner, minlength=count)).astype(np.int32), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items that together have at most the size `limit`. A larger item stands alone."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """`texts` in batches small enough for their working arrays to stay small too."""
    return (
        texts[batch]
        for batch in batch_slices(np.diff(to_byte_buffer(texts)[1]), max_bytes)
    )


def find_marked_runs(
    marked: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest marked stretches that cross none of the `offsets`."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )


def merge_spans(
    owner: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Join the spans of one owner that touch or overlap. Owners occupy ascending, disjoint positions."""
    order = np.argsort(starts, kind="stable")
    owner = owner[order]
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = changes(owner)
    opens[1:] |= starts[1:] > reach[:-1]
    return owner[opens], starts[opens], reach[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number. Zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each of some non-empty stretches of bytes."""
    loads = sliding_uint64(data)
    hashes = mix64(loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_SLICE_BYTES, 8):
        rest = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ loads[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(rest, 8)]
        )
        longer = longer[rest > 8]
    for index in longer:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
