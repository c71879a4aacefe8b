import random
from itertools import combinations

import numpy as np
import pytest

from peerlake.llm import near_duplicates, queries
from peerlake.llm.near_duplicates import (
    count_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from peerlake.llm.segments import Similarity, allocate_units
from tests.llm.support import (
    make_docs_from_texts,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    make_docs_from_rows,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.tables import assert_rows


def shingles(text, similarity):
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - similarity.words + 1, bool(words)))
    return {" ".join(words[start : start + similarity.words]) for start in starts}


def brute_force_link_counts(rows, similarity):
    """Count each row's near-duplicate links using all-pairs Jaccard similarity."""
    link_counts = [0] * len(rows)
    shingle_sets = [shingles(text, similarity) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
    return link_counts


def brute_force_components(rows, similarity=Similarity()):
    """Find connected components of near-duplicates using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, similarity) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(a), len(b)))
        if (
            min_size
            and 100 * min_size >= similarity.percent * max_size
            and components[i] is not components[j]
        ):
            overlap = len(a & b)
            if 100 * overlap >= similarity.percent * (min_size + max_size - overlap):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        (
            doc_id,
            len(shingle_set),
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        inserted_words = [f"e{rng.randrange(10**6)}"][: rng.randrange(3)]
        words[pos : pos + rng.randrange(2)] = inserted_words
    return " ".join(words)


def generate_near_duplicate_groups(seed):
    """Generate (doc_id, text) rows with varying degrees of overlap.

    Covers clusters near the similarity threshold, a chain of successive edits, prefixes of one text
    and texts that share a passage.
    """
    rng = random.Random(seed)
    texts = []
    for group_index, length in enumerate([3, 8, 13, 30, 45, 70, 110, 160, 400]):
        base = generate_text(seed * 100 + group_index, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 35))
            for _ in range(25)
        ]
    chain_text = generate_text(seed + 7, 120)
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(40)]
    texts += [
        generate_text(seed + 8, length) for length in rng.sample(range(1, 300), 25)
    ]
    passage = generate_text(seed + 9, 90)
    texts += [
        f"{passage} {generate_text(-n, rng.randint(5, 30))}" for n in range(1000, 1040)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(
    ("seed", "similarity", "tile_bytes"),
    [(1, Similarity(), 1 << 20), (2, Similarity(), 3000), (3, Similarity(2, 60), 9000)],
)
def test_components_match_brute_force(spark, seed, similarity, tile_bytes):
    rows = generate_near_duplicate_groups(seed) + make_edge_case_rows()
    docs = make_docs_from_rows(spark, rows).repartition(3)
    result = find_near_duplicates(docs, similarity, tile_bytes=tile_bytes)
    assert_rows(result, brute_force_components(rows, similarity))


@pytest.mark.parametrize(
    ("seed", "similarity", "tile_bytes"),
    [(4, Similarity(), 3000), (5, Similarity(2, 60), 1 << 20)],
)
def test_link_counts_match_brute_force(spark, seed, similarity, tile_bytes):
    rows = generate_near_duplicate_groups(seed) + make_edge_case_rows()
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows)).repartition(3)
    expected = zip(
        brute_force_components(rows, similarity),
        brute_force_link_counts(rows, similarity),
    )
    result = count_links(docs, similarity, tile_bytes=tile_bytes)
    assert_rows(result, [(*row, n_links) for row, n_links in expected])


def test_links_are_counted_once_when_group_spans_many_tiles(spark, without_broadcasts):
    base = generate_text(1, 200)
    texts = (
        [f"{base} extra{n}" for n in range(300)]
        + [base] * 200
        + [base.upper(), generate_text(2, 200)]
    )
    result = count_links(
        make_docs_from_texts(spark, texts).repartition(4), tile_bytes=40_000
    )
    assert_rows(
        result.groupBy("component_id", "n_links").count(), [(0, 500, 501), (501, 0, 1)]
    )


def test_dense_cluster_is_counted_with_few_tile_probes(spark, monkeypatch):
    rng = random.Random(1)
    probe_counts = []
    original_fn = near_duplicates._seat_visitors

    def record_probes(texts, planned_probes, *args):
        probe_counts.append(planned_probes.select("node", "tile").distinct().count())
        return original_fn(texts, planned_probes, *args)

    monkeypatch.setattr(near_duplicates, "_seat_visitors", record_probes)
    texts = [apply_random_edits(rng, generate_text(1, 330), 2) for _ in range(1000)]
    result = count_links(make_docs_from_texts(spark, texts), tile_bytes=30_000)
    assert_rows(result.groupBy("component_id", "n_links").count(), [(0, 999, 1000)])
    assert sum(probe_counts) < len(texts)


def test_pairs_at_threshold_are_linked_in_every_size_band(spark, with_relays):
    texts = []
    for k in range(1, 120):
        texts += [generate_text(k, 4 + 5 * k), generate_text(k, 4 + 4 * k)]
        texts += [
            generate_text(1000 + k, 5 + 5 * k),
            generate_text(1000 + k, 4 + 4 * k),
        ]
    result = find_near_duplicates(make_docs_from_texts(spark, texts), tile_bytes=12_000)
    assert_rows(
        result.drop("n_shingles"), [(n, n - (n % 4 == 1)) for n in range(len(texts))]
    )


def test_group_spanning_many_tiles_forms_one_component(spark, without_broadcasts):
    base = generate_text(1, 200)
    texts = (
        [f"{base} extra{n}" for n in range(600)]
        + [base] * 600
        + [generate_text(2, 200)]
    )
    result = find_near_duplicates(
        make_docs_from_texts(spark, texts).repartition(4), tile_bytes=40_000
    )
    assert_rows(result.groupBy("component_id").count(), [(0, 1200), (1200, 1)])


def test_allocate_units_prefers_shortest_posting_lists():
    first_costs = np.array([0, 50, 3, 9, 9])
    second_costs = np.array([1, 0, 70, 0, 99])
    allocation = allocate_units(
        first_costs, second_costs, counts=np.array([3, 2]), units=np.array([3, 3])
    )
    assert allocation.tolist() == [2, 0, 1, 2, 1]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected_rows = [
        (1, text),
        (1, other_text),
        (5, None),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text.upper()),
        (3, text + " more"),
        (None, text),
        (4, other_text),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(
            make_docs_from_rows(spark, expected_rows + duplicate_rows)
        )
    )
    assert_rows(
        result,
        with_conflicting_columns(make_docs_from_rows(spark, expected_rows)).collect(),
    )


@pytest.mark.parametrize("join", [find_near_duplicates, count_links])
def test_empty_input_returns_no_rows(spark, join):
    assert join(make_docs_from_texts(spark, [])).collect() == []


def test_duplicate_components_query_matches_brute_force_on_sample(spark, corpus):
    rows = read_sample_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (*row, n_links)
        for row, n_links in zip(
            brute_force_components(rows), brute_force_link_counts(rows, Similarity())
        )
    ]
    assert_rows(queries.duplicate_components(spark, corpus), expected)
