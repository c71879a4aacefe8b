"""Seed selection by winnowing, and seed extension to find repeated windows.

A *window* is a word n-gram of the minimum repeat length. Its *anchor* is the shorter n-gram within
it that has the minimum hash, leftmost on ties (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Equal windows therefore have the same anchor at the same offset. Consecutive windows usually share
an anchor, and those that do form one *seed*. A seed's *context* is the words its windows cover.
Matches only need to be extended within the context, as adjacent seeds cover any longer match.
"""

from typing import NamedTuple

import numpy as np

from peerlake.llm.arrays import distinct, concat_ranges, mix64, is_run_start
from peerlake.llm.words import Words

_POSITION_BITS = 32
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)


class Seeds(NamedTuple):
    """Each seed's `text`, `anchor` hash, `first` window within the text and number of `windows`.

    `lead` is the anchor's offset within the seed's context, in words.
    """

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray

    def take(self, selection: np.ndarray) -> "Seeds":
        return Seeds(*(field[selection] for field in self))


def winnow(words: Words, window_size: int, anchor_size: int) -> Seeds:
    """Return the seeds of all texts, in order. Every window belongs to exactly one seed."""
    starts = concat_ranges(
        words.bounds[:-1], (np.diff(words.bounds) - window_size + 1).clip(min=0)
    )
    if not len(starts):
        return Seeds(*[starts] * len(Seeds._fields))
    hashes = _rolling_hashes(words.vocabulary_hashes()[words.codes], anchor_size)
    anchors = _sliding_argmin(hashes, window_size - anchor_size + 1)[starts]
    run_starts = np.flatnonzero(is_run_start(anchors))
    seed_starts = starts[run_starts]
    anchors = anchors[run_starts]
    text_ids = np.searchsorted(words.bounds, seed_starts, side="right") - 1
    window_counts = np.diff(run_starts, append=len(starts))
    return Seeds(
        text_ids,
        hashes[anchors],
        seed_starts - words.bounds[text_ids],
        window_counts,
        anchors - seed_starts,
    )


def extend_seeds(
    contexts: Words, anchors: np.ndarray, anchor_offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the words that start a window which also occurs in another context.

    All seeds with the same anchor are extended together, one word at a time in both directions.
    Each step refines their equivalence classes, which avoids pairwise comparisons. A window matches
    if another seed has both the same left class and the same right class.
    """
    positions = contexts.bounds[:-1] + anchor_offsets
    max_offset = int(anchor_offsets.max(initial=0))
    classes = distinct(anchors)[1]
    left = _refine_classes(
        classes, contexts, positions - 1, -1, anchor_offsets, max_offset
    )
    right = _refine_classes(
        classes, contexts, positions, 1, contexts.bounds[1:] - positions, window_size
    )
    matched = np.zeros(len(contexts.codes), bool)
    for offset in range(max_offset + 1):
        left_classes = left[offset]
        right_classes = right[window_size - offset]
        seeds = np.flatnonzero((left_classes >= 0) & (right_classes >= 0))
        labels = _label_duplicates(
            left_classes[seeds].astype(np.int64) * len(anchors) + right_classes[seeds]
        )
        matched[positions[seeds[labels >= 0]] - offset] = True
    return matched


def _refine_classes(
    classes: np.ndarray,
    words: Words,
    starts: np.ndarray,
    direction: int,
    limits: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return each seed's class after 0 to `steps` words, or -1 once unique or past its limit."""
    refined = np.full((steps + 1, len(classes)), -1, np.int32)
    refined[0] = _label_duplicates(classes)
    for step in range(steps):
        seeds = np.flatnonzero((refined[step] >= 0) & (limits > step))
        next_codes = words.codes[starts[seeds] + direction * step]
        current_classes = refined[step, seeds].astype(np.int64)
        refined[step + 1, seeds] = _label_duplicates(
            current_classes * len(words.vocabulary) + next_codes
        )
    return refined


def _label_duplicates(keys: np.ndarray) -> np.ndarray:
    """Assign the same label to equal keys, and -1 to keys that occur only once."""
    ranks = distinct(keys)[1]
    return np.where(np.bincount(ranks)[ranks] > 1, ranks, -1)


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` words starting at each position, doubling the span on each pass."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the minimum in each window of `length` hashes, comparing high bits."""
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
    span = 1
    while span < length:
        step = min(span, length - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys & ((1 << _POSITION_BITS) - 1)
