"""Detect and remove, within a task, the false loops that an offset line forms inside tight bends.

Points are represented as complex numbers, and the lines of a batch are concatenated into one array.
"""

from __future__ import annotations

import numpy as np

# A loop no longer than this multiple of the offset is too small to be a feature of the source line.
_SMALL_LOOP = 8.0
_SAMPLES_PER_LOOP = 32


def remove_false_loops(
    points: np.ndarray,
    source_vertices: np.ndarray,
    line_ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points and their line ids, with each false loop replaced by its self-intersection point.

    `points` are the `source_vertices` displaced by their line's entry in `offsets`. A loop is false if it is small,
    or mostly closer to the source line than the offset. Loops present in the source line are preserved.
    """
    points, keep_mask, last_replaced = points.copy(), np.ones(len(points), bool), -1
    input_points = points.copy()
    for first, last, crossing in zip(*self_crossings(input_points, line_ids)):
        if first < last_replaced or not (keep_mask[first] and keep_mask[last + 1]):
            continue
        start, end = np.searchsorted(line_ids, [line_ids[first], line_ids[first] + 1])
        inner = np.arange(first, last + 2)
        outer = np.r_[last:end, start : first + 2]
        wraps_around = input_points[start] == input_points[end - 1] and _line_length(
            input_points[outer[1:-1]]
        ) < _line_length(input_points[inner[1:-1]])
        loop = outer if wraps_around else inner
        if _is_false_loop(
            np.r_[crossing, input_points[loop[1:-1]], crossing],
            source_vertices[loop],
            abs(offsets[line_ids[first]]),
        ):
            keep_mask[loop[1:-1]] = False
            replaced = [first, last + 1] if wraps_around else [last]
            keep_mask[replaced], points[replaced], last_replaced = (
                True,
                crossing,
                replaced[0],
            )
    return points[keep_mask], line_ids[keep_mask]


def self_crossings(
    points: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both segment indices and the intersection point for each self-intersection of a line.

    Results are sorted by first segment ascending, then second segment descending. The search descends a
    bounding box hierarchy only where boxes overlap, so distant segments are never compared.
    """
    coords = np.column_stack([points.real, points.imag, line_ids])
    is_segment = (line_ids[:-1] == line_ids[1:])[:, None]
    levels = [
        np.where(
            is_segment,
            np.hstack(
                [
                    np.minimum(coords[:-1], coords[1:]),
                    -np.maximum(coords[:-1], coords[1:]),
                ]
            ),
            np.inf,
        )
    ]
    while len(levels[-1]) > 1:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))

    a = b = np.zeros(len(levels.pop()), np.int64)
    for boxes in reversed(levels):
        a, b = (2 * a[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * b[:, None] + [0, 1, 0, 1]
        ).ravel()
        a, b = (index[(a <= b) & (b < len(boxes))] for index in (a, b))
        overlap = (boxes[a] + np.roll(boxes[b], 3, axis=1) <= 0).all(axis=1)
        a, b = a[overlap], b[overlap]

    def compute_cross_products(
        segment: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        conj_direction = np.conj(points[segment + 1] - points[segment])
        return ((points[other] - points[segment]) * conj_direction).imag, (
            (points[other + 1] - points[segment]) * conj_direction
        ).imag

    cross_start, cross_end = compute_cross_products(a, b)
    matches = np.flatnonzero(
        (a + 1 < b)
        & (cross_start * cross_end < 0)
        & (np.multiply(*compute_cross_products(b, a)) < 0)
    )
    matches = matches[np.lexsort((-b[matches], a[matches]))]
    a, b, fraction = (
        a[matches],
        b[matches],
        cross_start[matches] / (cross_start - cross_end)[matches],
    )
    return a, b, points[b] + fraction * (points[b + 1] - points[b])


def _line_length(points: np.ndarray) -> float:
    return np.abs(np.diff(points)).sum()


def _is_false_loop(
    loop: np.ndarray, source_vertices: np.ndarray, offset: float
) -> bool:
    arc_lengths = np.r_[0, np.cumsum(np.abs(np.diff(loop)))]
    samples = np.interp(
        (np.arange(_SAMPLES_PER_LOOP) + 0.5) * arc_lengths[-1] / _SAMPLES_PER_LOOP,
        arc_lengths,
        loop,
    )
    segment_vectors = np.diff(source_vertices)
    sample_vectors = samples[:, None] - source_vertices[:-1]
    nearest_fractions = np.divide(
        sample_vectors,
        segment_vectors,
        out=np.zeros_like(sample_vectors),
        where=segment_vectors != 0,
    ).real.clip(0, 1)
    distances = np.abs(sample_vectors - nearest_fractions * segment_vectors).min(axis=1)
    return (
        arc_lengths[-1] <= _SMALL_LOOP * offset or np.median(distances) < 0.999 * offset
    )
