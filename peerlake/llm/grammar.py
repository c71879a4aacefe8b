"""Re-Pair compression of one shard of token ids, with random access.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols (Larsson and Moffat,
"Off-line dictionary-based compression", 2000). Each pass replaces many pairs at once. When two
overlap, the more frequent one takes precedence, as it would if they were replaced sequentially.
"""

from typing import NamedTuple

import numpy as np

from peerlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    sort_with_indices,
    is_run_start,
)

# Storing a rule costs about three symbols, so replacing rarer pairs saves no space.
MIN_PAIR_COUNT = 4


class Grammar(NamedTuple):
    """A Re-Pair grammar and the documents encoded with it.

    Symbols below `terminals` are token ids. Symbol `terminals + r` expands to `left[r]` followed by
    `right[r]`, for a total of `lengths[r]` ids. Document `d` is `symbols[bounds[d]:bounds[d + 1]]`.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    def document(
        self, doc_index: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode token ids `start:stop` of a document, expanding only the rules in that range."""
        sizes = self._sizes()
        symbols = self.symbols[self.bounds[doc_index] : self.bounds[doc_index + 1]]
        offsets = lengths_to_offsets(sizes[symbols])
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        ids = np.empty(max(stop - start, 0), np.uint32)
        offsets = offsets[:-1] - start
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + sizes[symbols] > 0)
            is_terminal = in_range & (symbols < self.terminals)
            ids[offsets[is_terminal]] = symbols[is_terminal]
            rules = symbols[in_range ^ is_terminal] - self.terminals
            offsets = offsets[in_range ^ is_terminal]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate([offsets, offsets + sizes[self.left[rules]]])
        return ids

    def expand(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode all documents and return the concatenated token ids and document offsets."""
        sizes = self._sizes()
        starts = lengths_to_offsets(sizes[self.symbols])
        ids = np.empty(starts[-1], np.uint32)
        symbols, offsets = self.symbols, starts[:-1]
        while len(symbols):
            # A nonterminal written here is later overwritten by the first id of its expansion.
            ids[offsets] = symbols
            pending = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[pending] - self.terminals
            offsets = offsets[pending]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate([offsets, offsets + sizes[symbols[: len(rules)]]])
        return ids, starts[self.bounds]

    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])


def compress(ids: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Build a grammar from concatenated documents. No rule crosses a document boundary."""
    symbols = ids.astype(np.int64)
    num_terminals = int(symbols.max(initial=0)) + 1
    sizes = np.ones(num_terminals, np.int64)
    left_chunks = [np.zeros(0, np.int64)]
    right_chunks = [np.zeros(0, np.int64)]
    # A rare pair stays rare when either symbol is merged, so its positions are never revisited.
    candidates = _complement_indices(bounds[bounds > 0] - 1, len(symbols))
    while True:
        candidates, ranks, pairs = _find_frequent_pairs(symbols, candidates, len(sizes))
        if not len(pairs):
            left = np.concatenate(left_chunks)
            right = np.concatenate(right_chunks)
            return Grammar(
                num_terminals, left, right, sizes[num_terminals:], symbols, bounds
            )
        selected = _outranks_neighbours(candidates, ranks)
        meets_min_count = (
            np.bincount(ranks[selected], minlength=len(pairs)) >= MIN_PAIR_COUNT
        )
        if not meets_min_count.any():
            # The top pair is frequent only through self-overlap. Drop it to unblock the others.
            candidates = candidates[ranks < len(pairs) - 1]
            continue
        selected = selected.compress(meets_min_count.take(ranks[selected]))
        positions = candidates[selected]
        left, right = np.divmod(pairs[meets_min_count], len(sizes))
        left_chunks.append(left)
        right_chunks.append(right)
        symbols[positions] = (len(sizes) - 1 + np.cumsum(meets_min_count)).take(
            ranks[selected]
        )
        sizes = np.concatenate([sizes, sizes[left] + sizes[right]])
        symbols = np.delete(symbols, positions + 1)
        bounds = bounds - np.searchsorted(positions, bounds)
        # Shift each remaining candidate left by the number of replacements before it.
        remaining = _complement_indices(selected, len(candidates))
        candidates = candidates[remaining] - remaining + np.arange(len(remaining))


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start positions of frequent pairs, the rank at each, and the pairs, rarest first."""
    pair_keys = symbols[positions] * alphabet_size + symbols[1:][positions]
    sorted_keys, order = sort_with_indices(pair_keys, stable=False)
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    counts = np.diff(run_starts, append=len(sorted_keys))
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    # Break ties by hash, so that every pass replaces a fraction of the pairs in a long repeat.
    tie_breakers = mix64(sorted_keys[run_starts[frequent]]) & 0xFF
    frequent = frequent[sort_with_indices(counts[frequent] << 8 | tie_breakers)[1]]
    pair_ranks = np.full(len(counts), -1, np.int32)
    pair_ranks[frequent] = np.arange(len(frequent))
    ranks = np.empty(len(positions), np.int32)
    ranks[order] = np.repeat(pair_ranks, counts)
    keep_indices = np.flatnonzero(ranks >= 0)
    return (
        positions[keep_indices],
        ranks[keep_indices],
        sorted_keys[run_starts[frequent]],
    )


def _outranks_neighbours(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the indices into `positions` of pairs that outrank all overlapping pairs."""
    # All pairs tie within a run of the same symbol, so select every second one.
    priority = 2 * ranks - (positions & 1)
    is_disjoint = np.diff(positions) > 1
    is_increasing = priority[1:] > priority[:-1]
    is_selected = np.ones(len(positions), bool)
    is_selected[1:] = is_disjoint | is_increasing
    is_selected[:-1] &= is_disjoint | ~is_increasing
    return np.flatnonzero(is_selected)


def _complement_indices(excluded: np.ndarray, size: int) -> np.ndarray:
    keep_mask = np.ones(size, bool)
    keep_mask[excluded] = False
    return np.flatnonzero(keep_mask)
