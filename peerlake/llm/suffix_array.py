"""Find long token n-grams shared by multiple texts, using a suffix array."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from peerlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    sort_with_indices,
    is_run_start,
    take_or_default,
)


class Ngrams(NamedTuple):
    """Distinct token n-grams. N-gram `i` occurs at `starts[i]`, with document frequency `texts[i]`.

    `at` is the ID of the n-gram starting at each token, or -1 if too few tokens remain in its text.
    """

    at: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first `depth` tokens, and the interval ID of each.

    Suffixes with the same prefix of that length share an interval, and stay ordered by position.
    Uses prefix doubling (Manber and Myers, "Suffix arrays", 1993).
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[: max(len(ranks) - step, 0)] = ranks[step:]
        keys, suffixes = sort_with_indices(
            ranks * (ranks.max(initial=0) + 1) + next_ranks
        )
        intervals = np.cumsum(is_run_start(keys))
        prefix_length += step
        if prefix_length == depth:
            return suffixes, intervals - 1
        ranks[suffixes] = intervals


def find_ngrams(
    tokens: np.ndarray,
    lengths: np.ndarray,
    ngram_size: int,
    excluded_texts: Sequence[int] = (),
) -> Ngrams:
    """Find the distinct n-grams of `ngram_size` tokens in concatenated texts of given `lengths`.

    Repeats within a text count once. N-grams in `excluded_texts` are listed, but not counted.
    """
    suffixes, intervals = sort_suffixes(tokens, ngram_size)
    text_ids = lengths_to_parent_indices(lengths)[suffixes]
    within_text = suffixes + ngram_size <= lengths_to_offsets(lengths)[1:][text_ids]
    suffixes = suffixes[within_text]
    text_ids = text_ids[within_text]
    is_new_ngram = is_run_start(intervals[within_text])
    ngram_ids = np.cumsum(is_new_ngram) - 1
    starts = suffixes[is_new_ngram]
    token_to_ngram = np.full(len(tokens), -1)
    token_to_ngram[suffixes] = ngram_ids
    is_counted = (is_new_ngram | is_run_start(text_ids)) & ~np.isin(
        np.arange(len(lengths)), excluded_texts
    )[text_ids]
    return Ngrams(
        token_to_ngram,
        starts,
        np.bincount(ngram_ids[is_counted], minlength=len(starts)),
    )


def compute_token_support(
    token_to_ngram: np.ndarray, doc_freqs: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the maximum document frequency of the n-grams covering each token. See `Ngrams`."""
    if not len(token_to_ngram):
        return np.zeros(0, np.int64)
    padded_freqs = np.pad(
        take_or_default(doc_freqs, token_to_ngram, 1), (ngram_size - 1, 0)
    )
    return sliding_window_view(padded_freqs, len(token_to_ngram)).max(axis=0)
