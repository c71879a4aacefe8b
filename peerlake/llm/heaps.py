"""Vectorized bounded heaps that track the top-k ids by score."""

import numpy as np

from peerlake.llm.arrays import is_run_start

# Sentinel score for empty slots and masked candidates.
NO_SCORE = np.iinfo(np.int64).min


class TopKHeaps:
    """`count` heaps of up to `size` entries each, ranked by descending score, then ascending id.

    Each heap is stored sorted, with its root (the worst entry) last. Insertion order doesn't matter,
    so heaps built from different candidates can be merged to get the overall top k.
    """

    def __init__(self, count: int, size: int):
        self.size = size
        self.scores = np.full((count, size), NO_SCORE)
        self.ids = np.zeros((count, size), np.int64)

    def offer_tile(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert each row of `scores` into its heap. A full heap's root prunes most candidates."""
        thresholds = np.maximum(self.scores[heap_indices, -1], NO_SCORE + 1)
        mask = scores >= thresholds[:, None]
        if np.count_nonzero(mask) > len(heap_indices) * self.size:
            mask &= scores >= np.partition(scores, -self.size, axis=1)[:, [-self.size]]
        rows, columns = np.divmod(np.flatnonzero(mask), scores.shape[1])
        self.offer(heap_indices[rows], scores[rows, columns], ids[columns])

    def offer(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert individual entries, such as another instance's `entries`, keeping the top k."""
        affected_heaps = np.unique(heap_indices)
        heap_indices = np.concatenate(
            [heap_indices, np.repeat(affected_heaps, self.size)]
        )
        scores = np.concatenate([scores, self.scores[affected_heaps].ravel()])
        ids = np.concatenate([ids, self.ids[affected_heaps].ravel()])
        order = np.lexsort((ids, ~scores, heap_indices))
        top_k = order[
            np.flatnonzero(is_run_start(heap_indices[order]))[:, None]
            + np.arange(self.size)
        ]
        self.scores[affected_heaps], self.ids[affected_heaps] = (
            scores[top_k],
            ids[top_k],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and id of every entry."""
        is_occupied = self.scores != NO_SCORE
        return (
            np.nonzero(is_occupied)[0],
            self.scores[is_occupied],
            self.ids[is_occupied],
        )
