import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlake.llm import queries
from peerlake.llm.packing import (
    DEFAULT_COSTS,
    find_cheapest_packing,
    count_tokens,
    fill_sequences,
    plan_sequences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_from_texts,
    reference_token_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, make_df

COSTS = {8: 10, 16: 17, 32: 33}


def make_lengths_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, n_tokens bigint")


def reference_best_fit_cost(sizes, costs, min_capacity):
    """Return the cost of best-fit packing, scanning every open bin for each item."""

    def cheapest_capacity(size):
        return min(sorted(length for length in costs if length >= size), key=costs.get)

    bins = []
    for size in sizes:
        candidates = [open_bin for open_bin in bins if open_bin[0] >= size]
        if candidates:
            bins.remove(best_bin := min(candidates, key=lambda open_bin: open_bin[0]))
        else:
            best_bin = cheapest_capacity(max(size, min_capacity)), 0
        bins.insert(0, (best_bin[0] - size, best_bin[1] + size))
    return sum(costs[cheapest_capacity(load)] for _, load in bins)


def assert_valid_plan(rows, costs):
    """Assert that each sequence has no gaps and uses the smallest capacity that fits.

    Return the token count per document ID and the total capacity.
    """
    sequences = defaultdict(list)
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.n_tokens for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
        token_counts[row.doc_id] += row.n_tokens
    for chunks in sequences.values():
        load = sum(chunk.n_tokens for chunk in chunks)
        assert {chunk.capacity for chunk in chunks} == {
            min(c for c in costs if c >= load)
        }
    return token_counts, sum(chunks[0].capacity for chunks in sequences.values())


@given(st.lists(st.integers(1, 32), min_size=1), st.tuples(*[st.integers(1, 40)] * 3))
def test_packing_cost_matches_cheapest_reference_best_fit(sizes, bin_costs):
    sizes, costs = sorted(sizes, reverse=True), dict(zip(COSTS, bin_costs))
    packing = find_cheapest_packing(sizes, costs)
    cost = sum(map(costs.get, packing.capacities))
    assert cost == min(
        reference_best_fit_cost(sizes, costs, min_capacity) for min_capacity in costs
    )
    for size, bin_index, offset in zip(sizes, packing.bins, packing.offsets):
        assert offset + size <= packing.capacities[bin_index]


def test_last_bin_is_downsized():
    assert find_cheapest_packing([20, 12, 9, 9, 9, 7], COSTS).capacities == [32, 32, 8]


def test_plan_places_each_token_once_and_splits_only_long_documents(spark):
    rng = random.Random(1)
    rows = [(n, 11 if n % 3 else rng.randint(1, 80)) for n in range(600)] + [
        (600, 5000)
    ]
    plan = plan_sequences(make_lengths_df(spark, rows), COSTS, pool_size=100).collect()
    assert assert_valid_plan(plan, COSTS)[0] == dict(rows)
    chunk_starts = [
        (doc_id, start) for doc_id, size in rows for start in range(0, size, 32)
    ]
    assert sorted(row[:2] for row in plan) == chunk_starts


def test_plan_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 5), (4, 5), (None, 3), (None, 3)]
    plan = plan_sequences(
        with_conflicting_columns(make_lengths_df(spark, rows)), COSTS
    ).collect()
    assert assert_valid_plan(plan, COSTS) == ({4: 10, None: 6}, 16)
    assert plan_sequences(make_lengths_df(spark, []), COSTS).collect() == []


def test_token_count_includes_end_token(spark):
    counts_df = count_tokens(
        make_docs_from_texts(spark, EDGE_CASE_TEXTS).selectExpr(
            "*", "'old' AS n_tokens"
        )
    )
    assert_rows(
        counts_df.drop("text"),
        enumerate(len(ids) + 1 for ids in reference_token_ids(EDGE_CASE_TEXTS)),
    )


def test_sequences_are_filled_and_padded(spark):
    docs = make_lengths_df(spark, [(1, 6), (2, 1)])
    plan = plan_sequences(docs, {4: 1})
    ids = F.expr("sequence(10 * doc_id, 10 * doc_id + n_tokens - 1)")
    filled = fill_sequences(plan, docs, ids, pad_id=-1)
    assert [row[1:] for row in filled.orderBy("sequence_id").collect()] == [
        ([10, 11, 12, 13], [1], [0]),
        ([14, 15, 20, -1], [1, 2], [0, 2]),
    ]


def test_query_has_low_padding_overhead_on_sample(spark, corpus):
    ids, texts = zip(*read_sample_rows(corpus, "documents", "doc_id", "text"))
    token_counts, total_capacity = assert_valid_plan(
        queries.packed_sequences(spark, corpus).collect(), DEFAULT_COSTS
    )
    assert token_counts == {
        doc_id: len(token_ids) + 1
        for doc_id, token_ids in zip(ids, reference_token_ids(texts))
    }
    assert token_counts.total() > 0.995 * total_capacity


def test_query_cost_matches_reference_best_fit_on_sample(spark, corpus):
    texts = [text for (text,) in read_sample_rows(corpus, "documents", "text")]
    lengths = [len(ids) + 1 for ids in reference_token_ids(texts)]
    max_capacity = max(DEFAULT_COSTS)
    sizes = [
        min(length - start, max_capacity)
        for length in lengths
        for start in range(0, length, max_capacity)
    ]
    best_cost = min(
        reference_best_fit_cost(sorted(sizes)[::-1], DEFAULT_COSTS, min_capacity)
        for min_capacity in DEFAULT_COSTS
    )
    sequences = (
        queries.packed_sequences(spark, corpus)
        .select("sequence_id", "capacity")
        .distinct()
    )
    assert (
        sum(DEFAULT_COSTS[capacity] for _, capacity in sequences.collect()) == best_cost
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_identical_rows_are_distributed_across_pools(spark, doc_id):
    docs = make_df(spark, [(doc_id, 100)] * 2000, "doc_id bigint, n_tokens bigint")
    plan = plan_sequences(docs, pool_size=100).selectExpr(
        "shiftright(sequence_id, 32) AS pool"
    )
    sizes = [size for _, size in plan.groupBy("pool").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200


def test_rows_with_null_or_duplicate_ids_are_packed_exactly_once(spark):
    rows = [
        (None, 3, 1),
        (None, 3, 2),
        (1, 11, 3),
        (1, 11, 3),
        (1, 8, 4),
        (1, 2, 5),
        (2, 0, 6),
    ]
    docs = make_df(spark, rows, "doc_id bigint, n_tokens int, token int")
    costs = {4: 5, 8: 9}
    ids = F.array_repeat("token", F.col("n_tokens"))
    filled = fill_sequences(plan_sequences(docs, costs), docs, ids, pad_id=0)
    token_counts = (
        filled.selectExpr("explode(ids) AS id").where("id > 0").groupBy("id").count()
    )
    assert dict(token_counts.collect()) == {1: 3, 2: 3, 3: 22, 4: 8, 5: 2}
