"""Test that chunked indexing bounds memory on long texts without changing postings or probes."""

import random
import tracemalloc
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from peerlake.llm import segment_index
from peerlake.llm.segment_index import (
    choose_probes,
    compute_posting_list_stats,
    emit_postings,
)
from peerlake.llm.segments import Similarity
from peerlake.llm.words import text_slices


def make_near_duplicates(length, count):
    """Return copies of a synthetic text, each with a different word replaced."""
    rng = random.Random(length)
    words = [f"{rng.randrange(5000):05x}" for _ in range(length)]
    return [
        " ".join([*words[:pos], "other", *words[pos + 1 :]]) for pos in range(count)
    ]


def make_blocks(texts, n_blocks):
    table = pa.table({"node": range(len(texts)), "text": pa.array(texts, pa.string())})
    return [table[start::n_blocks] for start in range(n_blocks)]


def measure_block_lists(blocks):
    def partition_by_target(tables):
        parcels = pa.concat_tables(tables)
        return [
            parcels.filter(pc.field("target") == target)
            for target in range(len(blocks))
        ]

    n_partitions = len(blocks)
    postings = partition_by_target(
        emit_postings(n, block, Similarity(), n_partitions)
        for n, block in enumerate(blocks)
    )
    return partition_by_target(
        compute_posting_list_stats(n, parcels, n_partitions)
        for n, parcels in enumerate(postings)
    )


def indexed(blocks, posting_stats):
    return pa.concat_tables(
        choose_probes(*pair, Similarity()) for pair in zip(blocks, posting_stats)
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_small_chunks_produce_same_index(monkeypatch, in_order):
    texts = [
        text for length in (3, 40, 150, 900) for text in make_near_duplicates(length, 4)
    ]
    blocks = make_blocks([*texts, "", None], 3)
    baseline = indexed(blocks, measure_block_lists(blocks))
    assert pc.list_flatten(baseline["probes"]).length() > 0

    monkeypatch.setattr(segment_index, "PIECE_SHINGLES", 37)
    monkeypatch.setattr(segment_index, "text_slices", partial(text_slices, size=1))
    posting_stats = measure_block_lists(blocks)
    if not in_order:
        posting_stats = [
            table.set_column(0, "source", pc.negate(table["source"]))
            for table in posting_stats
        ]
    chunked = indexed(blocks, posting_stats)
    assert chunked.drop_columns("oddity").equals(baseline.drop_columns("oddity"))
    assert chunked["oddity"].to_pylist() == pytest.approx(
        baseline["oddity"].to_pylist()
    )


def test_block_without_posting_stats_has_no_candidates():
    blocks = make_blocks(make_near_duplicates(50, 1) + make_near_duplicates(500, 1), 2)
    posting_stats = measure_block_lists(blocks)
    assert not any(map(len, posting_stats))
    assert not len(indexed(blocks, posting_stats))


def test_chunking_halves_peak_memory_for_long_near_duplicates(monkeypatch):
    blocks = make_blocks(make_near_duplicates(50_000, 2), 2)

    def measure_peak_memory():
        tracemalloc.start()
        try:
            emit_postings(0, blocks[0], Similarity(), 2)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_peak = measure_peak_memory()
    monkeypatch.setattr(segment_index, "PIECE_SHINGLES", 5_000)
    assert measure_peak_memory() < baseline_peak / 2
