"""Executor-side steps of the similarity join, each run on a bounded partition of the data."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    distinct,
    find,
    sum_per_list,
    lengths_to_parent_indices,
    concat_ranges,
    scale,
    mix64,
    sort_with_indices,
    is_run_start,
    sum_by_group,
    take_or_default,
)
from peerlake.llm.parcels import receive, send
from peerlake.llm.segments import (
    Segments,
    Sets,
    Similarity,
    allocate_units,
    diff_from_majority,
    hashed_shingles,
    numbered_shingles,
    build_segments,
)
from peerlake.llm.words import encode_rows, text_slices

SHARED = "key bigint, spare bigint, shared bigint"
INDEXED = (
    "node bigint, text string, size bigint, shared bigint, reach bigint, oddity double, "
    "lists array<bigint>, weights array<bigint>, probes array<bigint>"
)
SEATED = "node bigint, dst bigint, slack bigint"
LINKS = "src bigint, dst bigint"
PARTNERS = "node bigint, partners bigint"

# A block's index entries are generated in chunks of about this many shingles.
PIECE_SHINGLES = 1 << 19

_SUBSET, _DELETION, _SHINGLE = range(3)
_KNOWN_SHARED = 0
_NEVER = np.iinfo(np.int64).max


def emit_segment_signatures(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield parcels of (signature, text key, spare segments) for every segment of every text.

    A set cannot match if it has at least as many unshared segments as units. `spare` encodes how
    many segments it can share and still be pruned: twice that count, plus 1 in its lower band.
    """
    for batch in batches:
        for rows in text_slices(batch["text"]):
            keys, unique_indices = np.unique(
                batch["key"][rows].to_numpy(), return_index=True
            )
            sets = hashed_shingles(
                batch["text"][rows].take(unique_indices), similarity.words
            )
            segments = build_segments(sets, similarity)
            sizes = sets.sizes[segments.sets]
            is_lower_band = sizes > segments.tops
            max_match_sizes = np.where(
                is_lower_band, segments.tops, similarity.largest_partner(sizes, sizes)
            )
            spare = (
                segments.counts
                - similarity.most_differences(sizes, max_match_sizes)
                - 1
            )
            payload = np.repeat(
                [keys[segments.sets], 2 * spare + is_lower_band],
                segments.counts,
                axis=1,
            )

            # Truncating signatures is safe: a collision only passes an extra text to the index.
            hashes = mix64(segments.sums)
            targets = scale(hashes, parts)
            signatures = hashes & 0xFFFFFFFF
            # Two occurrences prove a signature is shared. Route the rest by text key to avoid skew.
            sorted_keys, order = sort_with_indices(
                targets << 32 | signatures, stable=False
            )
            excess = order[2:][sorted_keys[2:] == sorted_keys[:-2]]
            targets[excess], signatures[excess] = (
                scale(payload[0][excess], parts),
                _KNOWN_SHARED,
            )
            yield from send(
                0, targets, np.stack([signatures, *payload]), parts
            ).to_batches()


def count_shared(parcels: pa.Table) -> pa.Table:
    """Count each text's segments in this partition that also occur in another text."""
    *_, (signatures, keys, spare) = receive(parcels, 3)
    first, ranks = distinct(signatures)
    is_shared = signatures[first] == _KNOWN_SHARED
    is_shared[ranks[keys != keys[first][ranks]]] = True
    mask = is_shared[ranks]
    shared_segments = pa.table({"key": keys[mask], "spare": spare[mask]})
    counts = shared_segments.group_by(["key", "spare"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "shared"})


class _IndexEntries(NamedTuple):
    """A chunk of index entries: subsets of a range of segments, their deletions, then shingles."""

    signatures: np.ndarray
    run: slice
    # Segment index (within `run`) of each subset and deletion, and text index of each shingle.
    segment_of: np.ndarray
    text_of: np.ndarray


def _iter_index_entries(sets: Sets, segments: Segments) -> Iterator[_IndexEntries]:
    """Yield a block's index entries in chunks that stay small regardless of text length."""
    num_chunks = len(segments.shingles) // PIECE_SHINGLES + 1
    chunk_bounds = (
        np.outer(np.arange(num_chunks + 1), [len(segments.sums), len(sets.members)])
        // num_chunks
    )
    offsets = lengths_to_offsets(segments.sizes)
    for (segment_start, start), (segment_stop, stop) in pairwise(chunk_bounds):
        sums = segments.sums[segment_start:segment_stop]
        sizes = segments.sizes[segment_start:segment_stop]
        parents = lengths_to_parent_indices(sizes)
        # Deleting a segment's only shingle gives the empty subset, which is a hot key. So segments
        # with fewer than two shingles have no deletions, and never get a second unit.
        deletable = sizes[parents] > 1
        parents = parents[deletable]
        deleted = segments.shingles[offsets[segment_start] : offsets[segment_stop]][
            deletable
        ]
        signatures = [
            mix64(sums) & ~3 | _SUBSET,
            mix64(sums[parents] - deleted) & ~3 | _DELETION,
            sets.members[start:stop] & ~3 | _SHINGLE,
        ]
        segment_ids = np.concatenate([np.arange(len(sums)), parents])
        text_ids = lengths_to_parent_indices(np.diff(sets.bounds.clip(start, stop)))
        yield _IndexEntries(
            np.concatenate(signatures),
            slice(segment_start, segment_stop),
            segment_ids,
            text_ids,
        )


def emit_postings(
    block: int, texts: pa.Table, similarity: Similarity, parts: int
) -> pa.Table:
    """Return parcels of (signature, text count, sum of node hashes) for one block of texts."""
    sets = hashed_shingles(texts["text"], similarity.words)
    segments = build_segments(sets, similarity)
    node_hashes = np.repeat(
        mix64(texts["node"].to_numpy() + 1)[segments.sets], segments.counts
    )
    parcels = []
    for signatures, span, segment_ids, _ in _iter_index_entries(sets, segments):
        first, ranks = distinct(signatures)
        hash_sums = sum_by_group(
            ranks[: len(segment_ids)], node_hashes[span][segment_ids], len(first)
        )
        records = np.stack([signatures[first], np.bincount(ranks), hash_sums])
        parcels.append(send(block, scale(records[0], parts), records, parts))
    return pa.concat_tables(parcels)


def compute_posting_list_stats(part: int, parcels: pa.Table, blocks: int) -> pa.Table:
    """Send each block the length and ID of its posting lists, omitting unpaired singletons.

    A list's ID is the sum of its node hashes, which deduplicates lists with the same members. A
    subset's list is *paired* with the list of deletions that equal that subset, and vice versa.
    """
    senders, _, (signatures, text_counts, hash_sums) = receive(parcels, 3)
    first, ranks = distinct(signatures)
    keys = signatures[first]
    lengths, list_ids = (
        sum_by_group(ranks, values, len(keys)) for values in (text_counts, hash_sums)
    )
    counterparts = np.full(len(keys), -1)
    pair_starts = np.flatnonzero(keys[1:] == keys[:-1] ^ (_SUBSET ^ _DELETION))
    counterparts[pair_starts], counterparts[pair_starts + 1] = (
        pair_starts + 1,
        pair_starts,
    )
    selected = np.flatnonzero(((lengths > 1) | (counterparts >= 0))[ranks])
    indices, order = sort_with_indices(ranks[selected])
    selected = selected[order]
    paired_indices = counterparts[indices]
    stats = [keys[indices], lengths[indices], list_ids[indices]]
    stats += [
        take_or_default(lengths, paired_indices, 0),
        take_or_default(list_ids, paired_indices, 0),
    ]
    return send(part, senders[selected], np.stack(stats), blocks)


def choose_probes(
    texts: pa.Table, parcels: pa.Table, similarity: Similarity
) -> pa.Table:
    """Return the texts that may have a match, with their posting `lists` and the lists to probe.

    `reach` is the size of a text's largest possible match. A text probes only for matches no larger
    than itself. `weights` counts how many of its entries each list represents. `oddity` is the mean
    reciprocal document frequency of its shingles.
    """
    sets = hashed_shingles(texts["text"], similarity.words)
    segments = build_segments(sets, similarity)
    stat_rows, (lengths, list_ids, paired_lengths, paired_ids) = _lookup_list_stats(
        _iter_index_entries(sets, segments), parcels
    )

    shared_shingles = np.zeros(len(texts), np.int64)
    rarity = np.zeros(len(texts))
    exact_costs, deletion_costs = np.empty((2, len(segments.sums)), np.int64)
    for (_, span, segment_ids, text_ids), rows in zip(
        _iter_index_entries(sets, segments), stat_rows
    ):
        num_subsets, (rows, shingle_rows) = span.stop - span.start, np.split(
            rows, [len(segment_ids)]
        )
        doc_freqs = lengths[shingle_rows]
        shared_shingles += np.bincount(text_ids[doc_freqs > 0], minlength=len(texts))
        rarity += np.bincount(text_ids, 1 / doc_freqs.clip(min=1), len(texts))
        exact_costs[span] = (lengths[rows[:num_subsets]] - 1).clip(min=0)
        deletion_costs[span] = sum_by_group(
            segment_ids, paired_lengths[rows], num_subsets
        )
    deletion_costs[segments.sizes < 2] = _NEVER

    max_match_sizes = similarity.largest_partner(sets.sizes, shared_shingles)
    sizes = sets.sizes[segments.sets]
    max_probe_sizes = np.minimum.reduce(
        [sizes, max_match_sizes[segments.sets], segments.tops]
    )
    can_match = max_probe_sizes >= np.maximum(
        similarity.smallest_partner(sizes), segments.floors
    )
    units = np.where(
        can_match, similarity.most_differences(sizes, max_probe_sizes) + 1, 0
    )
    allocated = allocate_units(exact_costs, deletion_costs, segments.counts, units)

    segment_text_ids = np.repeat(segments.sets, segments.counts)
    posting_chunks = []
    probe_chunks = []
    for (_, span, segment_ids, _), rows in zip(
        _iter_index_entries(sets, segments), stat_rows
    ):
        rows = rows[: len(segment_ids)]
        text_ids = segment_text_ids[span][segment_ids]
        entry_units = allocated[span][segment_ids]
        has_exact_match = (np.arange(len(rows)) < span.stop - span.start) & (
            lengths[rows] > 1
        )
        is_paired = paired_lengths[rows] > 0
        for chunks, mask, ids in (
            (posting_chunks, has_exact_match | is_paired, list_ids),
            (probe_chunks, has_exact_match & (entry_units > 0), list_ids),
            (probe_chunks, is_paired & (entry_units == 2), paired_ids),
        ):
            ones = np.ones(mask.sum(), np.int64)
            chunks.append(_sum_weights_by_pair(text_ids[mask], ids[rows[mask]], ones))
    posting_text_ids, lists, weights = _sum_weights_by_pair(*np.hstack(posting_chunks))
    probe_text_ids, probes, _ = _sum_weights_by_pair(*np.hstack(probe_chunks))
    columns = {
        "node": texts["node"],
        "text": texts["text"],
        "size": sets.sizes,
        "shared": shared_shingles,
        "reach": max_match_sizes,
        "oddity": rarity / sets.sizes.clip(min=1),
        "lists": to_list_array(lists, posting_text_ids, len(texts)),
        "weights": to_list_array(weights, posting_text_ids, len(texts)),
        "probes": to_list_array(probes, probe_text_ids, len(texts)),
    }
    return pa.table(columns).filter(
        max_match_sizes >= similarity.smallest_partner(sets.sizes)
    )


def _lookup_list_stats(
    chunks: Iterator[_IndexEntries], parcels: pa.Table
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return dictionary-encoded posting list stats: each chunk's entry indices, and the dictionary.

    Index 0 holds all zeros, and is used for entries that are the only member of their list.
    """
    parcels = parcels.sort_by("source")
    keys, indices = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    stats = [np.zeros((1, 4), np.int64)]
    for rows in text_slices(parcels["data"]):
        *_, received = receive(parcels[rows], 5)
        codes, distinct_stats = encode_rows(received[1:].T)
        keys.append(received[0].copy())
        indices.append(codes + sum(map(len, stats)))
        stats.append(distinct_stats)
    keys, indices = np.concatenate(keys), np.concatenate(
        [*indices, np.zeros(1, np.int32)]
    )
    # Relayed parcels contain key ranges from several partitions, so the keys may be unsorted.
    if (keys[1:] < keys[:-1]).any():
        keys, order = sort_with_indices(keys)
        indices[:-1] = indices[order]
    return [indices[find(keys, chunk.signatures)] for chunk in chunks], np.vstack(
        stats
    ).T


def _sum_weights_by_pair(
    text_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the distinct (text ID, value) pairs in order, each with the sum of its weights."""
    first, ranks = distinct(values)
    pairs, ranks = distinct(text_ids * len(first) + ranks)
    return np.stack(
        [text_ids[pairs], values[pairs], sum_by_group(ranks, weights, len(pairs))]
    )


def cluster_local_texts(local_texts: pa.Table, similarity: Similarity) -> pa.Table:
    """Cluster one tile's texts and link each to its cluster's representative, preferring a head.

    A text whose `head` is in the same tile also gets its `slack` relative to that head.
    """
    local_texts = local_texts.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes = local_texts["node"].to_numpy()
    sets = numbered_shingles(local_texts["text"], similarity.words)
    clusters = _merge_similar(
        local_texts, sets, len(nodes), 0, np.arange(len(nodes)), similarity
    )
    order = np.lexsort([nodes, ~local_texts["is_head"].to_numpy(), clusters])
    representatives = order[is_run_start(clusters[order])]
    labels = nodes[representatives][
        np.searchsorted(clusters[representatives], clusters)
    ]
    return pa.table(
        {
            "node": nodes,
            "dst": labels,
            "slack": _compute_slacks(local_texts, sets, similarity),
        }
    )


def _compute_slacks(
    local_texts: pa.Table, sets: Sets, similarity: Similarity
) -> pa.Array:
    """Compute slacks centred on each head's shared shingles, as no other text has the rest."""
    heads = (
        pc.index_in(local_texts["head"], local_texts["node"]).fill_null(-1).to_numpy()
    )
    centre_sizes = local_texts["shared"].to_numpy()[heads]
    overlaps = np.zeros(len(heads), np.int64)
    count_overlaps = _make_overlap_counter(sets)
    sorted_heads, order = sort_with_indices(heads)
    for members in np.split(order, np.flatnonzero(is_run_start(sorted_heads)))[1:]:
        overlaps[members] = count_overlaps(heads[members[0]] % len(heads), members)
    slacks = similarity.slack(
        np.minimum(overlaps, centre_sizes), sets.sizes, centre_sizes
    )
    return pa.array(slacks, mask=heads < 0)


def link_remote_texts(
    local_texts: pa.Table, remote_texts: pa.Table, similarity: Similarity
) -> pa.Table:
    """Return edges connecting the labels of remote texts to those of similar local texts."""
    texts = pa.concat_tables([local_texts, remote_texts], promote_options="default")
    labels, clusters = np.unique(texts["label"].to_numpy(), return_inverse=True)
    sets = numbered_shingles(texts["text"], similarity.words)
    merged = _merge_similar(
        texts, sets, len(local_texts), len(local_texts), clusters.copy(), similarity
    )
    src, dst = np.unique(
        [clusters[clusters != merged], merged[clusters != merged]], axis=1
    )
    return pa.table({"src": labels[src], "dst": labels[dst]})


def count_matches(
    local_texts: pa.Table, remote_texts: pa.Table, similarity: Similarity
) -> pa.Table:
    """Count each text's similar rows on the other side of the join, weighted by `copies`.

    Excludes pairs already proven similar by their `slack` relative to the same `head`.
    """
    texts = pa.concat_tables([local_texts, remote_texts], promote_options="default")
    nodes = texts["node"].to_numpy()
    copies = texts["copies"].to_numpy()
    heads = texts["head"].to_numpy()
    slacks = texts["slack"].to_numpy()
    sets = numbered_shingles(texts["text"], similarity.words)
    deltas = diff_from_majority(sets)
    sizes = sets.sizes
    delta_sizes = deltas.sizes
    count_overlaps = _make_overlap_counter(deltas)
    match_counts = np.zeros(len(texts), np.int64)
    for query, candidates in _iter_candidates(
        texts, len(local_texts), len(local_texts)
    ):
        is_known_match = (heads[candidates] == heads[query]) & (
            slacks[candidates] + slacks[query] >= 0
        )
        candidates = candidates[(nodes[candidates] != nodes[query]) & ~is_known_match]
        differences = (
            delta_sizes[query]
            + delta_sizes[candidates]
            - 2 * count_overlaps(query, candidates)
        )
        overlaps = (sizes[query] + sizes[candidates] - differences) // 2
        matches = candidates[
            similarity.holds(overlaps, sizes[query], sizes[candidates])
        ]
        match_counts[matches] += copies[query]
        match_counts[query] += copies[matches].sum()
    return pa.table({"node": nodes, "partners": match_counts}).filter(match_counts > 0)


def _merge_similar(
    texts: pa.Table,
    sets: Sets,
    num_indexed: int,
    query_start: int,
    clusters: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Merge the clusters of the similar pairs from `_iter_candidates`.

    Candidates are verified against their exact shingles, in batches of increasing size. Those
    already merged into the query's cluster are skipped, so a large group of near-duplicates costs
    only a few comparisons per text.
    """
    sizes = sets.sizes
    count_overlaps = _make_overlap_counter(sets)
    for query, candidates in _iter_candidates(texts, num_indexed, query_start):
        batch_size = 1
        while len(candidates := candidates[clusters[candidates] != clusters[query]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            overlaps = count_overlaps(query, batch)
            matches = batch[similarity.holds(overlaps, sizes[query], sizes[batch])]
            for cluster_id in set(clusters[matches].tolist()):
                clusters[clusters == cluster_id] = clusters[query]
    return clusters


def _iter_candidates(
    texts: pa.Table, num_indexed: int, query_start: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query with its candidates of no greater size in the first `num_indexed` texts."""
    sizes, nodes, max_match_sizes = (
        texts[name].to_numpy() for name in ("size", "node", "reach")
    )
    ranks = np.lexsort([nodes, sizes]).argsort()
    lists = texts["lists"][:num_indexed].combine_chunks()
    probes = texts["probes"].combine_chunks()
    list_ids, order = sort_with_indices(lists.flatten().to_numpy(), stable=False)
    postings = pc.list_parent_indices(lists).to_numpy()[order]
    starts = np.searchsorted(list_ids, probes.flatten().to_numpy())
    lengths = np.searchsorted(list_ids, probes.flatten().to_numpy(), "right") - starts
    probe_offsets = lengths_to_offsets(probes.value_lengths().fill_null(0).to_numpy())
    for query in range(query_start, len(texts)):
        span = slice(probe_offsets[query], probe_offsets[query + 1])
        candidates = np.flatnonzero(
            np.bincount(postings[concat_ranges(starts[span], lengths[span])])
        )
        in_size_range = (sizes[candidates] <= max_match_sizes[query]) & (
            sizes[query] <= max_match_sizes[candidates]
        )
        yield query, candidates[in_size_range & (ranks[candidates] < ranks[query])]


def _make_overlap_counter(sets: Sets) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes a query set's intersection size with each candidate set."""
    in_query = np.zeros(sets.members.max(initial=0) + 1, bool)
    sizes = sets.sizes

    def count_overlaps(query: int, candidates: np.ndarray) -> np.ndarray:
        query_members = sets.members[sets.bounds[query] : sets.bounds[query + 1]]
        in_query[query_members] = True
        is_shared = in_query[
            sets.members[concat_ranges(sets.bounds[candidates], sizes[candidates])]
        ]
        in_query[query_members] = False
        return sum_per_list(is_shared, lengths_to_offsets(sizes[candidates]))

    return count_overlaps
