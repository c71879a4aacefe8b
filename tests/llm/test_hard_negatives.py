"""Test hard-negative mining against a brute-force comparison of every anchor with every row."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from peerlake.llm import hard_negatives, queries, strassen
from peerlake.llm.hard_negatives import mine_hard_negatives
from peerlake.llm.heaps import NO_SCORE, TopKHeaps
from tests.llm.support import (
    make_embeddings_df,
    quantize_vectors,
    make_edge_case_embeddings,
    random_embeddings,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def reference_triplets(
    rows, anchor_modulus, positives=5, negatives=10, window=(30, 90)
):
    rows = [row for row in quantize_vectors(rows, 256) if None not in row]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % anchor_modulus == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), id_, label)
            for id_, vector, label in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positive_rows = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in positive_rows[:positives]:
            low, high = (percent * positive_score for percent in window)
            negative_rows = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negative_rows[:negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triplets


def every_nth_id(n):
    return F.col("vec_id") % n == 0


@given(st.tuples(*[st.integers(0, 19)] * 3), st.integers(2, 6), st.integers(0, 99))
def test_strassen_matches_naive_matmul_for_any_shape(shape, leaf_size, seed):
    n_rows, dim, n_cols = shape
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**29), 2**29, (count, dim)) for count in (n_rows, n_cols)
    )
    expected = left.astype(object) @ right.T.astype(object)
    assert strassen.inner_products(left, right, leaf_size).tolist() == expected.tolist()


@pytest.mark.parametrize("anchors", [1, 5, hard_negatives.TILE_ANCHORS])
def test_strassen_uses_seven_half_size_products_for_any_tile_height(
    monkeypatch, anchors
):
    shapes, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda *args: shapes.append(args[1].shape) or original_einsum(*args),
    )
    tile_shape = anchors, hard_negatives.TILE_CANDIDATES
    strassen.inner_products(*(np.ones((n_rows, 64), np.int64) for n_rows in tile_shape))
    assert shapes == [((anchors + 1) // 2, 32)] * 7


@given(st.integers(0, 99), st.integers(1, 29), st.integers(1, 6))
def test_merged_heaps_match_global_top_k(seed, split_index, k):
    rng = np.random.default_rng(seed)
    scores = rng.choice([NO_SCORE, -3, 0, 1, 7], (4, 30))
    ids = rng.permutation(30) - 9
    merged, other = TopKHeaps(4, k), TopKHeaps(4, k)
    merged.offer_tile(np.arange(4), scores[:, :split_index], ids[:split_index])
    other.offer_tile(np.arange(4), scores[:, split_index:], ids[split_index:])
    merged.offer(*other.entries())
    expected = [
        (heap_index, -negated_score, id_)
        for heap_index, row in enumerate(scores.tolist())
        for negated_score, id_ in sorted(
            (-s, id_) for s, id_ in zip(row, ids) if s != NO_SCORE
        )[:k]
    ]
    assert list(zip(*merged.entries())) == expected


def test_triplets_match_brute_force_on_sample(spark, corpus):
    rows = read_sample_rows(corpus, "embeddings", "vec_id", "embedding", "label")
    result = mine_hard_negatives(
        queries.read_corpus_table(spark, corpus, "embeddings"), every_nth_id(100)
    )
    expected = reference_triplets(rows, 100)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert expected
    assert_rows(result, expected)


def test_result_is_independent_of_group_shard_and_tile_sizes(
    spark, monkeypatch, without_broadcasts
):
    sizes = {"GROUP_COMPONENTS": 9000, "SHARD_COMPONENTS": 5000, "TILE_CANDIDATES": 47}
    for name, size in (sizes | {"TILE_ANCHORS": 35}).items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = random_embeddings(1, 400, 67)
    options = {"positives": 2, "negatives": 3, "window": (-20, 100)}
    result = mine_hard_negatives(
        make_embeddings_df(spark, rows).repartition(3), every_nth_id(3), **options
    )
    assert_rows(result, reference_triplets(rows, 3, **options))


def test_ties_and_edge_case_rows_match_brute_force(spark):
    rows = (
        random_embeddings(2, 150, 3, values=[-0.5, 0, 0.25, 0.5])
        + make_edge_case_embeddings()
    )
    embeddings = with_conflicting_columns(make_embeddings_df(spark, rows)).selectExpr(
        "*", "1 id", "2 anchor"
    )
    assert_rows(
        mine_hard_negatives(embeddings, every_nth_id(2)), reference_triplets(rows, 2)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 0), (3, [1.0], 0)],
        [(0, [1.0], 0), (1, [0.5], 1)],
        [(0, None, 0)],
    ],
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, rows), every_nth_id(2)).collect()
        == []
    )


def test_score_overflow_raises(spark):
    with pytest.raises(PythonException, match="too long for 64-bit"):
        mine_hard_negatives(
            make_embeddings_df(spark, [(0, [1e30], 0)]), every_nth_id(2)
        )
