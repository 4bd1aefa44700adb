"""Exact Jaccard similarity between two small sets of texts, computed by matrix multiplication in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trailspark.llm.arrays import (
    binary_array,
    changes,
    lengths_to_parent_indices,
    concat_ranges,
)
from trailspark.llm.words import Words

_COLUMN_BATCH_SIZE = 2048


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle id) pairs sorted by shingle. Ids are dictionary-encoded, not hashed."""
    words = Words(texts)
    word_ids = np.append(words.strings().dictionary_encode().indices, np.int32(-1))
    counts = np.minimum(words.counts, np.maximum(1, words.counts - width + 1))
    indices = concat_ranges(words.first[:-1], counts)[:, None] + np.arange(width)
    indices[indices >= np.repeat(words.first[1:], counts)[:, None]] = -1
    shingles = (
        binary_array(word_ids[indices].ravel(), width * np.arange(len(indices) + 1))
        .dictionary_encode()
        .indices
    )
    pairs = np.sort(
        shingles.to_numpy().astype(np.int64) << 32 | lengths_to_parent_indices(counts)
    )
    pairs = pairs[changes(pairs)]
    return pairs & 0xFFFFFFFF, pairs >> 32


def find_similar_pairs(
    texts: pa.ChunkedArray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (left, right) text index pairs with Jaccard similarity of at least `threshold`, excluding self-pairs."""
    text_idx, shingle_ids = shingle_sets(texts, width)
    sizes = np.bincount(text_idx, minlength=len(texts))
    # Prune texts with too many unshared shingles, since they cannot reach the threshold with any other text.
    eligible = np.bincount(shingle_ids)[shingle_ids] > 1
    eligible &= (
        np.bincount(text_idx[eligible], minlength=len(texts)) / sizes >= threshold
    )[text_idx]
    sides = [
        (text_idx[mask], shingle_ids[mask])
        for mask in (eligible & is_left[text_idx], eligible & is_right[text_idx])
    ]
    a, b, overlap = count_overlaps(*sides)
    is_match = (a != b) & (overlap / (sizes[a] + sizes[b] - overlap) >= threshold)
    return a[is_match], b[is_match]


def near_consensus(
    texts: pa.ChunkedArray, is_reference: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Flag texts close enough to the consensus set that any two of them are guaranteed to reach `threshold`.

    The consensus set holds the c shingles found in a majority of the reference texts. If two texts together lack
    m of them and have e extra shingles, their similarity is at least (c - m) / (c + e). This reaches threshold t
    when m + t * e <= (1 - t) * c, so each text may use up to half of that budget.
    """
    text_idx, shingle_ids = shingle_sets(texts, width)
    in_consensus = (
        2 * np.bincount(shingle_ids, is_reference[text_idx]) > is_reference.sum()
    )
    shared, extra = (
        np.bincount(text_idx, mask[shingle_ids], len(texts))
        for mask in (in_consensus, ~in_consensus)
    )
    return (
        2 * (in_consensus.sum() - shared + threshold * extra)
        < (1 - threshold) * in_consensus.sum() - 1e-6
    )


def count_overlaps(
    *sides: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given two lists of distinct (set, element) pairs, return the intersecting set pairs and intersection sizes."""
    elements = np.intersect1d(*(element for _, element in sides))
    sets, coordinates = [], []
    for set_id, element in sides:
        indices = np.flatnonzero(np.isin(element, elements))
        indices = indices[np.argsort(element[indices], kind="stable")]
        set_ids, row = np.unique(set_id[indices], return_inverse=True)
        sets.append(set_ids)
        coordinates.append((row, np.searchsorted(elements, element[indices])))

    counts = np.zeros([len(set_ids) for set_ids in sets], np.int64)
    for batch_start in range(0, len(elements), _COLUMN_BATCH_SIZE):
        matrices = [
            np.zeros((len(set_ids), min(_COLUMN_BATCH_SIZE, len(elements))), np.float32)
            for set_ids in sets
        ]
        for matrix, (row, column) in zip(matrices, coordinates):
            batch = slice(
                *np.searchsorted(
                    column, [batch_start, batch_start + _COLUMN_BATCH_SIZE]
                )
            )
            matrix[row[batch], column[batch] - batch_start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    a, b = np.nonzero(counts)
    return sets[0][a], sets[1][b], counts[a, b]
