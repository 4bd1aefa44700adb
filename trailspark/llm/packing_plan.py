"""Plan how to pack chunks into training sequences, using only the histogram of chunk lengths.

Uses non-negative least-squares histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Run time and plan size depend on the window, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many size buckets when choosing combinations, giving about 5,600 combinations.
_SIZES = 256
# A shortage or surplus in the smallest bucket wastes very little space, so it is down-weighted in the fit.
_MIN_WEIGHT = 0.1


class Pattern(NamedTuple):
    """A packing pattern used for `repeats` sequences. `pieces` maps each chunk length to its count per sequence."""

    pieces: Mapping[int, int]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


class Slot(NamedTuple):
    """The placement of chunks of one length and rank range within the concatenation of all sequences.

    Chunks are placed in contiguous groups of `abreast`, with a group every `stride` tokens starting at `position`.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    abreast: int
    stride: int


def plan_slots(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> list[Slot]:
    """Return slots covering every chunk. Chunks that cannot be packed within `max_padding` are concatenated instead."""
    remaining = Counter(histogram)
    patterns = [
        *least_squares_patterns(remaining, window),
        *greedy_patterns(remaining, window),
    ]
    slots, assigned, position = [], Counter(), 0
    for pattern in patterns:
        if pattern.tokens >= window * (1 - max_padding):
            offset = position
            for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
                slots.append(
                    Slot(
                        length,
                        assigned[length],
                        assigned[length] + per_sequence * pattern.repeats,
                        offset,
                        per_sequence,
                        window,
                    )
                )
                assigned[length] += per_sequence * pattern.repeats
                offset += per_sequence * length
            position += window * pattern.repeats
    for length, count in sorted((Counter(histogram) - assigned).items(), reverse=True):
        slots.append(
            Slot(
                length, assigned[length], assigned[length] + count, position, 1, length
            )
        )
        position += count * length
    return slots


def least_squares_patterns(remaining: Counter, window: int) -> Iterator[Pattern]:
    """Yield patterns of up to three chunks, with repeat counts fitted to the histogram. Decrements `remaining`."""
    bucket_width = -(-window // _SIZES)
    capacity = window // bucket_width
    lengths_by_size = [
        [
            n
            for n in range(
                size * bucket_width - bucket_width + 1, size * bucket_width + 1
            )
            if remaining[n]
        ]
        for size in range(capacity + 1)
    ]
    combinations = [
        [size for size in (capacity - second - third, second, third) if size]
        for third in range(capacity // 3 + 1)
        for second in range(third, (capacity - third) // 2 + 1)
    ]
    combinations = [
        sizes for sizes in combinations if all(lengths_by_size[size] for size in sizes)
    ]
    packing_matrix = np.zeros((capacity + 1, len(combinations)))
    for column, sizes in enumerate(combinations):
        np.add.at(packing_matrix[:, column], sizes, 1)
    weights = np.where(np.arange(capacity + 1) == 1, _MIN_WEIGHT, 1.0)
    target_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in lengths_by_size]
    )
    solution = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], target_counts * weights
        )
    )

    for sizes, repeats in zip(combinations, solution.astype(np.int64).tolist()):
        # The rounded solution may need more chunks than exist, so repeat a combination only while chunks remain.
        while repeats and all(lengths_by_size[size] for size in sizes):
            pattern = _consume_pattern(
                remaining, Counter(lengths_by_size[size][-1] for size in sizes), repeats
            )
            repeats -= pattern.repeats
            for size in set(sizes):
                if (
                    remaining[lengths_by_size[size][-1]]
                    < pattern.pieces[lengths_by_size[size][-1]]
                ):
                    lengths_by_size[size].pop()
            if pattern.repeats:
                yield pattern


def greedy_patterns(remaining: Counter, window: int) -> Iterator[Pattern]:
    """Yield patterns of the longest chunks that fit, each repeated as often as possible, until `remaining` is empty."""
    lengths = sorted(+remaining)
    while lengths:
        chunk_counts = {}
        free_space = window
        end = len(lengths)
        while end := bisect_right(lengths, free_space, hi=end):
            end -= 1
            chunk_counts[lengths[end]] = min(
                remaining[lengths[end]], free_space // lengths[end]
            )
            free_space -= lengths[end] * chunk_counts[lengths[end]]
        yield _consume_pattern(remaining, chunk_counts, remaining[lengths[-1]])
        for length in chunk_counts:
            if not remaining[length]:
                lengths.remove(length)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise `||matrix @ x - target||` subject to x >= 0 using the active-set method (Lawson and Hanson, 1974).

    The solution has at most as many positive entries as the matrix has rows, so rounding it adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    residual, error = target, np.inf
    while len(solution) and residual @ residual < error:
        neg_gradient = residual @ matrix
        error = residual @ residual
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= 1e-9 * max(1.0, np.abs(target).max()):
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            trial = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            if (trial > 0).all():
                break
            current = solution[passive_set]
            step_sizes = np.where(trial > 0, np.inf, 0.0)
            np.divide(
                current,
                current - trial,
                out=step_sizes,
                where=(trial <= 0) & (current > 0),
            )
            solution[passive_set] = np.maximum(
                0, current + step_sizes.min() * (trial - current)
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        solution[passive_set], residual = trial, target - columns @ trial
    return solution


def _consume_pattern(
    remaining: Counter, chunk_counts: Mapping[int, int], max_repeats: int
) -> Pattern:
    repeats = min(
        max_repeats,
        *(remaining[length] // count for length, count in chunk_counts.items()),
    )
    remaining.subtract(
        {length: count * repeats for length, count in chunk_counts.items()}
    )
    return Pattern(chunk_counts, repeats)
