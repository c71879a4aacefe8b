"""Test that vector codes computed with distance bounds match brute-force k-means."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from peerlake.llm import queries, vector_codes
from peerlake.llm.nearest_entries import search_exhaustive, search_near
from peerlake.llm.vector_codes import compress_vectors
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_embeddings_df,
    quantize_vectors,
    make_edge_case_embeddings,
    random_embeddings,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def squared_distances(points, codebook):
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def reference_codes(rows, parts=4, entries=256, rounds=4):
    """Return the codebooks and a (vec_id, label, code, error) tuple for each valid row."""
    rows = sorted(
        quantize_vectors(rows, 1024), key=lambda row: (row[0] is None, *row[:2])
    )
    padded_dim = -(-max(len(row[1]) for row in rows) // parts) * parts
    vectors = np.array(
        [vector + [0] * (padded_dim - len(vector)) for _, vector, _ in rows]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(vectors, parts):
        codebook = points[:entries].copy()
        for _ in range(rounds):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codebooks.append(codebook)
        codes.append(squared_distances(points, codebook).argmin(axis=1).tolist())
        errors += squared_distances(points, codebook).min(axis=1)
    encoded = zip(rows, map(bytes, zip(*codes)), errors.tolist())
    return np.array(codebooks), [
        (row[0], row[2], code, error) for row, code, error in encoded
    ]


def reference_digests(rows):
    codebooks, encoded = reference_codes(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded:
        error_by_label[label] += error
    return [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded
    ]


@given(st.integers(0, 999), st.integers(1, 12), st.sampled_from([2, 40, 2**26]))
def test_search_maintains_valid_bounds_and_finds_nearest_centroid(
    seed, n_centroids, spread
):
    rng = np.random.default_rng(seed)
    points, codebook = (
        rng.integers(-spread, spread, (count, 3)) for count in (60, n_centroids)
    )
    bounds = search_exhaustive(points, codebook, n_centroids - 1)
    for n_closest in sorted(rng.integers(0, n_centroids, 5), reverse=True):
        step = spread // 8 + 1
        updated_codebook = codebook + rng.integers(-step, step + 1, codebook.shape)
        bounds, _ = search_near(
            points, codebook, updated_codebook, bounds.keeping(n_closest)
        )
        codebook = updated_codebook
        exact_distances = squared_distances(points, updated_codebook)
        assert bounds.entries[:, 0].tolist() == exact_distances.argmin(axis=1).tolist()
        assert (np.diff(bounds.lower) >= 0).all()
        for entries, lower in zip(bounds.entries.T, bounds.lower.T):
            exact_distances[np.arange(len(points)), entries] = 2**62
            assert (lower**2 <= exact_distances.min(axis=1)).all()


def test_small_centroid_shifts_require_few_distance_computations():
    rng = np.random.default_rng(0)
    points, codebook = (rng.integers(-500, 500, (count, 16)) for count in (2000, 256))
    updated_codebook = codebook + rng.integers(-2, 3, codebook.shape)
    _, failed_bounds = search_near(
        points, codebook, updated_codebook, search_exhaustive(points, codebook, 16)
    )
    assert failed_bounds.max() <= 16 and failed_bounds.mean() < 1


def test_query_matches_reference_kmeans_on_sample(spark, corpus):
    result = queries.compressed_vectors(spark, corpus)
    assert result.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert_rows(
        result,
        reference_digests(
            read_sample_rows(corpus, "embeddings", "vec_id", "embedding", "label")
        ),
    )


def test_null_labels_form_one_group_even_with_fewer_rows_than_centroids(
    spark, tmp_path, without_broadcasts
):
    rows = [
        (vec_id, vector, label or None)
        for vec_id, vector, label in random_embeddings(4, 300, 8)
    ]
    for count in (300, 9):
        data_dir = tmp_path / str(count)
        make_embeddings_df(spark, rows[:count]).write.parquet(
            str(data_dir / "embeddings.parquet")
        )
        assert_rows(
            queries.compressed_vectors(spark, str(data_dir)),
            reference_digests(rows[:count]),
        )


def test_tracks_fewer_centroids_as_codebooks_converge(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 300)
    rows = random_embeddings(1, 3000, 6)
    options = {"parts": 2, "entries": 100, "rounds": 6}
    result = compress_vectors(make_embeddings_df(spark, rows).repartition(3), **options)
    codebooks, expected = reference_codes(rows, **options)
    assert result.codebooks.tolist() == codebooks.tolist()
    assert_rows(result.rows, expected)
    assert result.closest[0] == vector_codes.FIRST_CLOSEST > result.closest[-1]
    vectors = {vec_id: vector for vec_id, vector, _ in quantize_vectors(rows, 1024)}
    for vec_id, _, code, error in expected[:20]:
        assert ((result.decode(code) - vectors[vec_id]) ** 2).sum() == error


@pytest.mark.parametrize(
    "options", [{"entries": 9}, {"entries": 1}, {"entries": 5, "rounds": 0}]
)
def test_ties_and_edge_case_rows_match_reference_kmeans(spark, options):
    rows = (
        random_embeddings(2, 200, 7, values=[-0.002, 0, 0.001, 0.003])
        + make_edge_case_embeddings()
    )
    df = with_conflicting_columns(
        make_embeddings_df(spark, rows).selectExpr("*", "1 code", "2 error")
    )
    result = compress_vectors(df, **options).rows
    passthrough_values = ("mine",) * len(CONFLICTING_COLUMNS)
    assert_rows(
        result,
        [(*row, *passthrough_values) for row in reference_codes(rows, **options)[1]],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_input_without_valid_vectors_returns_no_rows(spark, rows):
    result = compress_vectors(make_embeddings_df(spark, rows))
    assert result.rows.collect() == [] and not result.codebooks.size
