"""Executor-side steps of the n-gram model, each run on one block of texts or one table partition.

A *block* holds a few megabytes of text, dictionary-encoded with its own vocabulary. It sends one
lookup request per distinct n-gram to the count tables, so frequent n-grams don't become hot keys.

An n-gram is keyed by two ids from the next lower order: its *context* (all but the last token) and
its *suffix* (all but the first). A unigram has context 0 and the word's hash as its suffix. An id
encodes the n-gram's position in its table, with 0 reserved for n-grams unseen in training.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    concat_ranges,
    scale,
    mix64,
    sort_with_indices,
    sum_by_group,
    take_or_default,
)
from peerlake.llm.parcels import pack, receive, send, unpack
from peerlake.llm.spelling import Spelling, byte_kinds, encode_word_shapes
from peerlake.llm.words import split_words, text_slices

BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, texts binary, codes binary, words binary, byte_kinds binary, "
    "n_tokens bigint, n_words bigint, n_learned bigint, learned_spelling array<bigint>"
)
COUNTS_SCHEMA = (
    "source bigint, target bigint, data binary, size bigint, count_of_counts array<bigint>, "
    "known_spellings double"
)
WEIGHTS_SCHEMA = "source bigint, data binary"
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, add_one_score double, score double"
)

# Katz's cutoff: higher counts are reliable and aren't re-estimated.
MAX_DISCOUNTED_COUNT = 5
# Absolute discount for counts above the cutoff, so that every context reserves mass for backoff.
RESERVED_MASS = 0.01

# Maximum fraction of a partition that one suffix's n-grams may fill before being spread over more.
_SUFFIX_SHARE = 1 / 8
_END_HASH = np.iinfo(np.int64).min
_NGRAM_FIELDS = 5
_RESPONSE_FIELDS = 3


class Layout(NamedTuple):
    """Partitioning and discount metadata for the count table of one n-gram order."""

    parts: int
    # Exclusive upper bound on the ids of the next lower order.
    context_ids: int = 1
    # Discounts for counts 0, 1, ... `MAX_DISCOUNTED_COUNT`, followed by one for all higher counts.
    discounts: tuple[float, ...] = ()

    def given_up(self, counts: np.ndarray) -> np.ndarray:
        return np.array(self.discounts).take(counts, mode="clip")

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode (context, suffix) as one integer key. Past 2^32 ids it overflows into a hash."""
        return ngrams[1] * (self.context_ids | 1) + ngrams[0]


class NgramStats(NamedTuple):
    """Lookup results for a block's distinct n-grams of one order.

    `at` maps each token to the index of the n-gram ending there, or -1 if it can't have been seen
    in training.
    """

    at: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    context_counts: np.ndarray
    weights: np.ndarray


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Compute Katz discounts from the count of counts for 1, 2, ... `MAX_DISCOUNTED_COUNT` + 1.

    Sparse counts can give a ratio outside (0, 1), so the cutoff is lowered until all are in range.
    """
    n = dict(enumerate(count_of_counts, start=1))
    discounts = [RESERVED_MASS] * (MAX_DISCOUNTED_COUNT + 1)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = range(1, cutoff + 1)
        if (
            all(n[count] for count in counts)
            and (tail := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            ratios = [
                ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) for r in counts
            ]
            if all(0 < ratio < 1 for ratio in ratios):
                discounts[:cutoff] = [
                    r * (1 - ratio) for r, ratio in zip(counts, ratios)
                ]
                break
    return (0.0, *discounts)


def make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode (doc_id, text, learn) rows as blocks, appending an end token (code 0) to each text."""
    for batch in batches:
        for rows in text_slices(batch["text"], block_bytes):
            docs = batch[rows]
            words = split_words(docs["text"])
            hashes = np.append(words.vocabulary_hashes(), _END_HASH)
            hash_order, ranks = distinct(hashes)
            codes = np.insert(ranks[words.codes], words.bounds[1:], 0)
            lengths = np.diff(words.bounds) + 1
            is_train = docs["learn"].to_numpy(zero_copy_only=False)
            kinds = np.pad(byte_kinds(words.vocabulary), [(0, 0), (0, 1)])[
                :, hash_order
            ]
            train_counts = np.bincount(
                codes[np.repeat(is_train, lengths)], minlength=len(hash_order)
            )
            block = {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "texts": [pack(np.stack([lengths, is_train]))],
                "codes": [pack(codes[None])],
                "words": [pack(hashes[hash_order][None])],
                "byte_kinds": [pack(kinds)],
                "n_tokens": [len(codes)],
                "n_words": [len(hash_order)],
                "n_learned": [lengths[is_train].sum()],
                "learned_spelling": [[train_counts[1:].sum(), *(kinds @ train_counts)]],
            }
            yield pa.record_batch(block)


class Block:
    """A block of encoded texts and the lookup responses received so far for each n-gram order."""

    def __init__(
        self,
        row: pa.Table,
        responses: pa.Table | None,
        layouts: Sequence[Layout],
        total_tokens: int,
    ):
        self._row = row
        self._layouts = layouts
        self._total = total_tokens
        self._lengths, self._learn = unpack(row["texts"])
        self._codes = unpack(row["codes"])[0]
        self._seen: list[NgramStats] = []
        while responses and len(self._seen) < pc.max(responses["order"]).as_py():
            order_responses = responses.filter(pc.field("order") == len(self._seen) + 1)
            self._seen.append(
                self._read_answers(receive(order_responses, _RESPONSE_FIELDS)[-1])
            )

    def questions(self) -> pa.Table:
        """Build lookup requests for the distinct highest-order n-grams, with their training counts.

        Each request also includes the counts that determine its suffix's probability, which the
        backoff weights need. Unigrams have no suffix and include their word shape instead.
        """
        self._fill_to(len(self._layouts) - 1)
        num_partitions = self._layouts[-1].parts
        if self._seen:
            lower_stats = self._seen[-1]
            ngram_idx, context, suffix, targets = self._next_ngrams(num_partitions)
            keys = lower_stats.ids[context], lower_stats.ids[suffix]
            payload = lower_stats.counts[suffix], lower_stats.context_counts[suffix]
        else:
            ngram_idx = self._codes
            hashes = unpack(self._row["words"])[0]
            zeros = np.zeros_like(hashes)
            targets = scale(hashes, num_partitions)
            keys = (zeros, hashes)
            payload = (zeros, encode_word_shapes(unpack(self._row["byte_kinds"])))
        train_ngrams = ngram_idx[np.repeat(self._learn != 0, self._lengths)]
        counts = np.bincount(train_ngrams + 1, minlength=len(targets) + 1)[1:]
        requests = np.stack([*keys, counts, *payload])
        return send(self._row["block"][0].as_py(), targets, requests, num_partitions)

    def scores(
        self, vocabulary_size: int, oov_prob: float, spelling: Spelling
    ) -> pa.Table:
        """Return one `SCORES_SCHEMA` row per text.

        `oov_prob` is the total probability of all out-of-vocabulary words.
        """
        self._fill_to(len(self._layouts))
        counts = self._seen[0].counts[self._codes]
        starts = lengths_to_offsets(self._lengths)[:-1]
        add_one_probs = (counts + 1) / (self._total + vocabulary_size + 1)
        katz_probs = self._probabilities(len(self._layouts), oov_prob)
        oov_scores = spelling.scores(unpack(self._row["byte_kinds"])) * (
            self._seen[0].counts == 0
        )
        columns = {
            "doc_id": self._row["doc_ids"][0].values,
            "n_tokens": self._lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "add_one_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": np.add.reduceat(
                np.log10(katz_probs) + oov_scores[self._codes], starts
            ),
        }
        return pa.table(columns)

    def _probabilities(self, order: int, oov_prob: float) -> np.ndarray:
        """Compute Katz backoff probabilities recursively, vectorized over all tokens."""
        stats = self._seen[order - 1]
        layout = self._layouts[order - 1]
        discounted = (
            stats.counts - layout.given_up(stats.counts)
        ) / stats.context_counts.clip(min=1)
        probs = take_or_default(discounted, stats.at, 0.0)
        if order == 1:
            return np.where(probs > 0, probs, oov_prob)
        context_stats = self._seen[order - 2]
        weights = take_or_default(context_stats.weights, self._context_at(order), 1.0)
        return np.where(
            probs > 0, probs, weights * self._probabilities(order - 1, oov_prob)
        )

    def _fill_to(self, order: int) -> None:
        """Pad with empty stats up to `order`, since an order with no requests gets no response."""
        while len(self._seen) < order:
            self._seen.append(
                self._read_answers(np.zeros((_RESPONSE_FIELDS, 0), np.int64))
            )

    def _read_answers(self, responses: np.ndarray) -> NgramStats:
        ids, counts, weights = responses
        if self._seen:
            ngram_idx, context, _, _ = self._next_ngrams(
                self._layouts[len(self._seen)].parts
            )
            context_counts = self._seen[-1].counts[context]
        else:
            ngram_idx = self._codes
            context_counts = np.full(len(ids), self._total)
        return NgramStats(
            ngram_idx, ids, counts, context_counts, weights.view(np.float64)
        )

    def _context_at(self, order: int) -> np.ndarray:
        """Return the index of each token's context among the n-grams of `order - 1`, or -1.

        The end token before a text acts as its start token, and no context extends past it.
        """
        context = np.roll(self._seen[order - 2].at, 1)
        context[
            concat_ranges(
                lengths_to_offsets(self._lengths)[:-1],
                self._lengths.clip(max=order - 2),
            )
        ] = -1
        return context

    def _next_ngrams(
        self, parts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the next order's `at`, and each distinct n-gram's context, suffix and partition.

        N-grams are sorted by partition to match the order of the responses. Those with the same
        suffix share a partition, unless the suffix is frequent enough to be salted across several.
        """
        lower_stats = self._seen[-1]
        context = self._context_at(len(self._seen) + 1)
        is_seen = lower_stats.counts > 0
        mask = take_or_default(is_seen, context, False) & take_or_default(
            is_seen, lower_stats.at, False
        )
        context = context[mask]
        suffix = lower_stats.at[mask]
        unique_idx, ranks = distinct(suffix * len(lower_stats.ids) + context)
        context = context[unique_idx]
        suffix = suffix[unique_idx]
        hashes = mix64(lower_stats.ids)
        partition_load = lower_stats.counts * (parts / max(self._total, 1))
        spans = np.minimum(1 + (partition_load / _SUFFIX_SHARE).astype(np.int64), parts)
        targets = (
            scale(hashes, parts)[suffix] + scale(hashes[context], spans[suffix])
        ) % parts
        targets, sort_idx = sort_with_indices(targets)
        positions = np.empty_like(sort_idx)
        positions[sort_idx] = np.arange(len(sort_idx))
        ngram_idx = np.full(len(mask), -1)
        ngram_idx[mask] = positions[ranks]
        return ngram_idx, context[sort_idx], suffix[sort_idx], targets


def count_partition(
    part: int,
    requests: pa.Table,
    layout: Layout,
    blocks: int,
    with_ids: bool,
    spelling: Spelling | None,
) -> pa.Table:
    """Aggregate the n-gram counts of one table partition.

    Returns the lookup responses, plus a row with a null target that holds the partition itself.
    """
    senders, _, ngrams = receive(requests, _NGRAM_FIELDS)
    unique_idx, ranks = distinct(layout.keys(ngrams))
    counts = sum_by_group(ranks, ngrams[2], len(unique_idx))
    is_seen = counts > 0
    stored = ngrams.take(unique_idx[is_seen], axis=1)
    stored[2] = counts[is_seen]
    histogram = np.bincount(
        counts.clip(max=MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )
    table = {
        "source": [part],
        "data": [pack(stored)],
        "size": [stored.shape[1]],
        "count_of_counts": [histogram[1:-1]],
        "known_spellings": [spelling.mass(stored[-1]) if spelling else 0.0],
    }
    responses = _build_responses(
        part, np.where(is_seen, np.cumsum(is_seen) - 1, -1)[ranks], stored, layout
    )
    if not with_ids:
        responses[0] = 0
    messages = send(part, senders, responses, blocks)
    return pa.concat_tables([messages, pa.table(table)], promote_options="default")


def look_up_part(
    part: int, requests: pa.Table, table: pa.Table, layout: Layout, blocks: int
) -> pa.Table:
    """Look up the requested n-grams in one stored table partition and return the responses."""
    senders, _, ngrams = receive(requests, _NGRAM_FIELDS)
    stored = unpack(table["data"], _NGRAM_FIELDS)
    positions = find(layout.keys(stored), layout.keys(ngrams))
    return send(
        part, senders, _build_responses(part, positions, stored, layout), blocks
    )


def _build_responses(
    part: int, positions: np.ndarray, stored: np.ndarray, layout: Layout
) -> np.ndarray:
    """Return (id, count, weight placeholder) for the n-grams at `positions` (-1 if unseen)."""
    ids = np.where(positions < 0, 0, (positions + 1) * layout.parts + part)
    return np.stack([ids, take_or_default(stored[2], positions, 0), np.zeros_like(ids)])


def compute_context_sums(
    table: pa.Table, layout: Layout, lower_layout: Layout
) -> pa.Table:
    """Sum the counts, discounts and suffix probabilities by context within one partition."""
    context, _, counts, suffix_counts, suffix_totals = unpack(table["data"])
    unique_idx, ranks = distinct(context)
    suffix_probs = (
        suffix_counts - lower_layout.given_up(suffix_counts)
    ) / suffix_totals
    terms = (counts, layout.given_up(counts), suffix_probs)
    sums = [
        sum_by_group(ranks, values, len(unique_idx)).view(np.int64) for values in terms
    ]
    source = table["source"][0].as_py()
    context = context[unique_idx]
    return send(
        source,
        context % lower_layout.parts,
        np.stack([context, *sums]),
        lower_layout.parts,
    )


def compute_partition_weights(
    part: int, context_sums: pa.Table, layout: Layout
) -> pa.Table:
    """Compute one partition's backoff weights so that each context's probabilities sum to 1."""
    *_, (context, counts, discounts, suffix_mass) = receive(context_sums, 4)
    positions = context // layout.parts - 1
    counts, discounts, suffix_mass = (
        np.bincount(positions, values)
        for values in (counts, discounts.view(np.float64), suffix_mass.view(np.float64))
    )
    weights = np.where(
        counts > 0, discounts / counts.clip(min=1) / (1 - suffix_mass), 1.0
    )
    return pa.table({"source": [part], "data": [pack(weights.view(np.int64)[None])]})


def add_weights(
    part: int, responses: pa.Table, weights: pa.Table, layout: Layout, blocks: int
) -> pa.Table:
    """Return one partition's responses with each n-gram's backoff weight filled in."""
    _, targets, records = receive(responses, _RESPONSE_FIELDS)
    stored = unpack(weights["data"], 1)[0].view(np.float64)
    positions = records[0] // layout.parts - 1
    records[2] = take_or_default(
        stored, np.where(positions < len(stored), positions, -1), 1.0
    ).view(np.int64)
    return send(part, targets, records, blocks)
