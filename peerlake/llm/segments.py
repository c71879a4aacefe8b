"""Segment signatures, of which similar shingle sets are guaranteed to share at least one.

All shingles are hashed into the same `m` segments. If two sets differ in at most `h` shingles, and
`h + 1` units are allocated to the segments, then by the pigeonhole principle they are equal in a
segment with one unit, or differ by at most one shingle in a segment with two. The first case is
found by the segment's own signature and the second by its one-deletion neighbourhood. See Deng, Li,
Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).

`m` depends on the size band. A pair is compared in the band of its smaller set, so a set near the
lower bound of its band is also placed in the band below.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from peerlake.llm.arrays import (
    lengths_to_offsets,
    sum_per_list,
    lengths_to_parent_indices,
    concat_ranges,
    scale,
    mix64,
    is_run_start,
)
from peerlake.llm.words import Words, encode_rows, split_words

# Minimum number of segments per unit, so that frequent segments need not be probed.
_SEGMENTS_PER_UNIT = 1.25
_BAND_PERCENT = 150
_HASH_MULTIPLIER = 0x100000001B3


class Similarity(NamedTuple):
    """A Jaccard similarity threshold of `percent` over sets of `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def largest_partner(self, size: np.ndarray, num_shared: np.ndarray) -> np.ndarray:
        """Return the maximum match size for a set with only `num_shared` non-unique shingles."""
        return (100 + self.percent) * num_shared // self.percent - size

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def slack(
        self, overlap: np.ndarray, size: np.ndarray, centre_size: np.ndarray
    ) -> np.ndarray:
        """Score a set's closeness to a centre. Two sets whose slacks sum to 0 or more are similar.

        This holds because their intersection is at least the sum of their overlaps minus the
        centre's size. Slacks too low for any other set to offset are clamped to the same value.
        """
        slack = (100 + self.percent) * (
            2 * overlap - centre_size
        ) - 2 * self.percent * size
        return np.maximum(slack, -(100 - self.percent) * centre_size - 1)

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                max(
                    upper_bounds[-1] * _BAND_PERCENT // 100,
                    upper_bounds[-1] * 100 // self.percent,
                )
                + 1
            )
        return np.array(upper_bounds)


class Sets(NamedTuple):
    """Integer sets stored as a flat array with offsets, each sorted in ascending order."""

    members: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


class Segments(NamedTuple):
    """The segments of a batch of sets. A *placement* is a (set, band) pair."""

    # Per placement: its set index, the minimum and maximum size in its band, and its segment count.
    sets: np.ndarray
    floors: np.ndarray
    tops: np.ndarray
    counts: np.ndarray
    # Per segment: an additive hash of its band, index and shingles, and its shingle count.
    sums: np.ndarray
    sizes: np.ndarray
    # The shingles, ordered by segment.
    shingles: np.ndarray


def hashed_shingles(texts: pa.Array, shingle_size: int) -> Sets:
    """Return each text's distinct shingles as 64-bit hashes that are consistent across tasks."""
    words = split_words(texts)
    padded_codes, starts, counts = _shingle_starts(words, shingle_size)
    word_hashes = np.append(words.vocabulary_hashes(), 0)[padded_codes]
    hashes = np.zeros(len(padded_codes) - shingle_size + 1, np.int64)
    for offset in range(shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return _as_sets(mix64(hashes[starts]), counts)


def numbered_shingles(texts: pa.Array, shingle_size: int) -> Sets:
    """Return each text's distinct shingles as small, collision-free integer IDs."""
    padded_codes, starts, counts = _shingle_starts(split_words(texts), shingle_size)
    shingle_ids, _ = encode_rows(
        sliding_window_view(padded_codes, shingle_size)[starts]
    )
    return _as_sets(shingle_ids.copy(), counts)


def diff_from_majority(sets: Sets) -> Sets:
    """Return each set's symmetric difference with the shingle IDs that occur in most sets.

    Two sets differ exactly where these deltas do, and the deltas of near-duplicates are small.
    """
    num_sets = len(sets.sizes)
    doc_freqs = np.bincount(sets.members, minlength=1)
    member_keys = lengths_to_parent_indices(sets.sizes) * len(doc_freqs) + sets.members
    majority_keys = np.add.outer(
        np.arange(num_sets) * len(doc_freqs), np.flatnonzero(2 * doc_freqs > num_sets)
    )
    set_ids, members = np.divmod(
        np.setxor1d(member_keys, majority_keys.ravel(), assume_unique=True),
        len(doc_freqs),
    )
    return Sets(members, lengths_to_offsets(np.bincount(set_ids, minlength=num_sets)))


def build_segments(sets: Sets, similarity: Similarity) -> Segments:
    upper_bounds = similarity.band_tops()
    sizes = sets.sizes
    bands = np.searchsorted(upper_bounds, sizes)
    non_empty = np.flatnonzero(sizes)
    near_boundary = non_empty[
        similarity.smallest_partner(sizes[non_empty])
        <= upper_bounds[bands[non_empty] - 1]
    ]
    set_ids = np.concatenate([non_empty, near_boundary])
    bands = np.concatenate([bands[non_empty], bands[near_boundary] - 1])
    max_sizes = upper_bounds[bands]
    units = (
        similarity.most_differences(
            max_sizes, similarity.largest_partner(max_sizes, max_sizes)
        )
        + 1
    )
    counts = np.ceil(units * _SEGMENTS_PER_UNIT).astype(np.int64)

    shingles = sets.members[concat_ranges(sets.bounds[set_ids], sizes[set_ids])]
    segment_ids = scale(shingles, np.repeat(counts, sizes[set_ids]))
    segment_ids += np.repeat(lengths_to_offsets(counts)[:-1], sizes[set_ids])
    segment_sizes = np.bincount(segment_ids, minlength=counts.sum())
    sums = sum_per_list(shingles, lengths_to_offsets(segment_sizes)) + mix64(
        concat_ranges(bands << 32, counts)
    )
    return Segments(
        set_ids,
        upper_bounds[bands - 1] + 1,
        max_sizes,
        counts,
        sums,
        segment_sizes,
        shingles,
    )


def allocate_units(
    exact_costs: np.ndarray,
    deletion_costs: np.ndarray,
    counts: np.ndarray,
    units: np.ndarray,
) -> np.ndarray:
    """Allocate each placement's `units` at minimum cost, returning 0, 1 or 2 for each segment.

    `exact_costs` and `deletion_costs` are the costs of a segment's first and second unit: the
    lengths of the posting lists that each one probes. The second unit requires the first.
    """
    costs = np.stack(
        [exact_costs, np.maximum(exact_costs, deletion_costs)], axis=1
    ).ravel()
    order = np.lexsort([costs, lengths_to_parent_indices(2 * counts)])
    selected = order[concat_ranges(lengths_to_offsets(2 * counts)[:-1], units)]
    return np.bincount(selected // 2, minlength=len(exact_costs))


def _shingle_starts(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded word codes, shingle starts and counts. Padding fills a short text's shingle."""
    lengths = np.diff(words.bounds)
    offsets = lengths_to_offsets(lengths + shingle_size)
    padded_codes = np.full(offsets[-1] + shingle_size, -1, np.int32)
    padded_codes[concat_ranges(offsets[:-1], lengths)] = words.codes
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    return padded_codes, concat_ranges(offsets[:-1], counts), counts


def _as_sets(members: np.ndarray, counts: np.ndarray) -> Sets:
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        members[start:stop].sort()
    is_first = is_run_start(members)
    is_first[offsets[offsets < len(members)]] = True
    return Sets(members[is_first], lengths_to_offsets(is_first)[offsets])
