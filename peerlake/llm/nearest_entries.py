"""Incremental nearest codebook entry search, reusing distance bounds from the previous iteration.

This is the method of Drake and Hamerly, "Accelerated k-means with adaptive distance bounds" (2012).
Each point stores its nearest entry, its next nearest entries with ascending lower bounds on their
distances, and one outer bound for all remaining entries. Bounds are conservatively rounded
integers. They only prune entries that are strictly further away, and all other distances are
computed as exact integers. The result is therefore identical to an exhaustive search that breaks
ties by lowest index.
"""

from typing import NamedTuple

import numpy as np

from peerlake.llm.vectors import squared_norms

# Integers up to this size, and so sums of products that stay below it, are exact as floats.
_MAX_EXACT_FLOAT_INT = 2**53
# Greater than the distance between any two points.
_DISTANCE_SENTINEL = 2**30


class Bounds(NamedTuple):
    """Each point's tracked `entries` (nearest first) and the same number of `lower` bounds.

    Bound `i` holds for every entry except the first `i + 1` listed, so the last is the outer bound.
    """

    entries: np.ndarray
    lower: np.ndarray

    def keeping(self, num_extra: int) -> "Bounds":
        """Truncate to the nearest entry plus `num_extra` others.

        The bound of the first dropped entry becomes the outer bound.
        """
        return Bounds(self.entries[:, : num_extra + 1], self.lower[:, : num_extra + 1])


def search_exhaustive(
    points: np.ndarray, codebook: np.ndarray, num_extra: int
) -> Bounds:
    """Compute bounds from all distances, tracking the nearest entry plus `num_extra` others."""
    distances = _compute_distances(points, codebook)
    entries, distances = _sort_by_distance(
        np.arange(len(codebook)), distances, len(codebook)
    )
    lower = np.full((len(points), num_extra + 1), _DISTANCE_SENTINEL)
    lower[:, : len(codebook) - 1] = _integer_sqrt(distances[:, 1 : num_extra + 2])
    return Bounds(entries[:, : num_extra + 1], lower)


def search_near(
    points: np.ndarray, before: np.ndarray, codebook: np.ndarray, bounds: Bounds
) -> tuple[Bounds, np.ndarray]:
    """Return the updated bounds and the number of violated bounds for each point.

    `before` is the previous codebook. A point with no violated bounds keeps its nearest entry.
    Otherwise, only the distances to the affected entries are recomputed. The full codebook is
    searched only if the outer bound is also violated.
    """
    squared_drift = squared_norms(codebook - before)
    drift = _integer_sqrt(squared_drift)
    drift += drift * drift < squared_drift
    entries = bounds.entries.astype(np.int64)
    lower = bounds.lower.astype(np.int64)
    lower[:, :-1] -= drift[entries[:, 1:]]
    lower[:, -1] -= drift.max()
    lower = np.minimum.accumulate(lower.clip(min=0)[:, ::-1], axis=1)[:, ::-1]

    upper = _integer_sqrt(squared_norms(points - codebook[entries[:, 0]]))
    num_violated = np.count_nonzero(lower <= upper[:, None], axis=1)
    num_extra = entries.shape[1] - 1
    for count in np.unique(num_violated[num_violated > 0]):
        rows = np.flatnonzero(num_violated == count)
        if count > num_extra:
            entries[rows], lower[rows] = search_exhaustive(
                points[rows], codebook, num_extra
            )
        else:
            candidates = entries[rows, : count + 1]
            distances = squared_norms(points[rows, None] - codebook[candidates])
            entries[rows, : count + 1], distances = _sort_by_distance(
                candidates, distances, len(codebook)
            )
            new_lower = _integer_sqrt(distances[:, 1:])
            lower[rows, :count] = np.minimum(new_lower, lower[rows, count, None])
    return Bounds(entries, lower), num_violated


def _compute_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    point_sq_norms = squared_norms(points)
    entry_sq_norms = squared_norms(codebook)
    fits_float64 = (
        max(point_sq_norms.max(initial=0), entry_sq_norms.max()) < _MAX_EXACT_FLOAT_INT
    )
    dtype = np.float64 if fits_float64 else np.int64
    distances = (points.astype(dtype) @ codebook.T.astype(dtype)).astype(np.int64)
    distances *= -2
    distances += entry_sq_norms
    distances += point_sq_norms[:, None]
    return distances


def _sort_by_distance(
    entries: np.ndarray, distances: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Sort each row's entries and distances by distance, breaking ties by entry index."""
    index_bits = size.bit_length()
    if distances.max(initial=0) >> (63 - index_bits):
        entries = np.broadcast_to(entries, distances.shape)
        order = np.lexsort((entries, distances))
        return tuple(
            np.take_along_axis(values, order, axis=1) for values in (entries, distances)
        )
    sort_keys = distances << index_bits
    sort_keys |= entries
    sort_keys.sort(axis=1)
    return sort_keys & ((1 << index_bits) - 1), sort_keys >> index_bits


def _integer_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)
