"""Multi-pattern search over a stream of word codes.

Wu and Manber, "A fast algorithm for multi-pattern searching" (1994), with words as the alphabet.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from peerlake.llm.arrays import concat_ranges, scale, mix64

_BLOCK_WORDS = 2
_LANE_WORDS = 512
_PREFIX_BITS = 36
_SLOTS_PER_WORD = 4
_MAX_SLOTS = 1 << 24


class WuManber:
    """A matcher for equal-length patterns, given as the distinct rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        num_slots = min(_SLOTS_PER_WORD * patterns.size, _MAX_SLOTS)
        # Shift table: how far a window can advance before its last block aligns with a pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(stream) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(stream, self.length)
        candidates = self._unskippable(windows)
        keys = self._bucket_keys(windows[candidates])
        left = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - left
        starts = np.repeat(candidates, counts)
        pattern_ids = self._by_bucket[concat_ranges(left, counts)]
        is_match = (windows[starts] == self._patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _unskippable(self, windows: np.ndarray) -> np.ndarray:
        """Return the offsets of zero-shift windows, using a vectorized scan with a cursor per lane."""
        cursors = np.arange(0, len(windows), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return scale(_hash_rows(blocks), len(self._shifts))

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys from the last block's hash bucket, plus a prefix hash to prune candidates."""
        prefix_hash = _hash_rows(windows[:, : -self._block]) & ((1 << _PREFIX_BITS) - 1)
        return self._slots(windows[:, -self._block :]) << _PREFIX_BITS | prefix_hash


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(matrix), np.int64)
    for codes in matrix.T:
        hashes = mix64(hashes + codes)
    return hashes
