"""Test that seed-and-extend deduplication removes the same words as brute-force window counting."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from peerlake.llm import queries, repeats
from peerlake.llm.repeats import remove_duplicate_spans
from peerlake.llm.seeds import winnow
from peerlake.llm.words import split_words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    make_docs_from_rows,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.tables import assert_rows


def reference_remove_repeats(rows, window):
    """Yield (doc_id, deduplicated text, original word count, removed spans) for each row."""
    texts = [tuple(words_of(text)) for _, text in rows]
    starts_per_doc = [range(len(words) - window + 1) for words in texts]
    window_counts = Counter(
        words[pos : pos + window]
        for words, starts in zip(texts, starts_per_doc)
        for pos in starts
    )
    for (doc_id, _), words, starts in zip(rows, texts, starts_per_doc):
        removed = {
            pos + n
            for pos in starts
            if window_counts[words[pos : pos + window]] > 1
            for n in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, deduped_text, len(words), tuple(
            (span[0], len(span)) for span in spans
        )


def assert_matches_reference(result, rows, window):
    actual = [
        (
            row.doc_id,
            " ".join(words_of(row.text)),
            row.n_words,
            tuple(map(tuple, row.repeats)),
        )
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, window))


@given(
    st.lists(st.text("ab ", max_size=60), max_size=5),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_identical_windows_have_same_anchor_and_offset(texts, anchor_words, max_offset):
    window = anchor_words + max_offset
    seeds = winnow(split_words(pa.array(texts, pa.string())), window, anchor_words)
    anchors, covered = {}, []
    for text_index, anchor, first_start, n_windows, anchor_offset in zip(*seeds):
        for start in range(first_start, first_start + n_windows):
            words = tuple(words_of(texts[text_index])[start : start + window])
            offset = first_start + anchor_offset - start
            assert 0 <= offset <= max_offset
            assert anchors.setdefault(words, (anchor, offset)) == (anchor, offset)
            covered.append((text_index, start))
    counts = [len(words_of(text)) - window + 1 for text in texts]
    assert covered == [
        (text_index, start)
        for text_index, count in enumerate(counts)
        for start in range(count)
    ]


def test_query_matches_reference_on_sample(spark, corpus):
    rows = read_sample_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            sum(span[1] for span in spans),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, deduped_text, n_words, spans in reference_remove_repeats(rows, 35)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(queries.unrepeated_texts(spark, corpus), expected)


def test_removes_only_full_windows_and_preserves_remaining_whitespace(spark):
    long = generate_text(1, 35)
    short = generate_text(2, 34)
    texts = [
        f" Before\n\n{long}\tafter  this\n{short} one",
        f"{long.replace(' ', chr(10))} {short}",
        long.upper(),
        None,
    ]
    assert_rows(
        remove_duplicate_spans(make_docs_from_texts(spark, texts)).select(
            "doc_id", "text"
        ),
        enumerate([f" Before\n\nafter  this\n{short} one", short, long.upper(), None]),
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (4, 9), (13, 2), (35, 1)])
def test_overlapping_and_periodic_repeats_match_reference(spark, window, vocabulary):
    rows = [(n, generate_text(n, n % 90, vocabulary)) for n in range(120)]
    assert_matches_reference(
        remove_duplicate_spans(
            make_docs_from_rows(spark, rows).repartition(3), window=window
        ),
        rows,
        window,
    )


def test_skewed_anchors_are_split_without_losing_matches(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(repeats, "CROWD_BYTES", 3000)
    monkeypatch.setattr(repeats, "PART_BYTES", 3000)
    max_group_sizes = []
    original_extend = repeats._extended

    def extend_spy(contexts, *args):
        sizes = (
            contexts.selectExpr("anchor", "length(text) AS size")
            .groupBy("anchor")
            .sum("size")
        )
        max_group_sizes.append(max((size for _, size in sizes.collect()), default=0))
        return original_extend(contexts, *args)

    monkeypatch.setattr(repeats, "_extended", extend_spy)
    rng = random.Random(0)
    lines = [generate_text(-length, length) for length in (20, 33, 60)]
    rows = [
        (
            n,
            f"{generate_text(rng.randrange(150), 25, 4)} {lines[n % 3]} {generate_text(n + 1000, 25, 4)}",
        )
        for n in range(600)
    ]
    rows += [(n, rows[0][1]) for n in range(600, 900)]
    assert_matches_reference(
        remove_duplicate_spans(make_docs_from_rows(spark, rows)), rows, 35
    )
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 3000


@pytest.mark.parametrize("window", [2, 35])
def test_handles_edge_case_rows_and_conflicting_columns(spark, window):
    rows = [
        *make_edge_case_rows(),
        *[(7, generate_text(5, 40))] * 2,
        (None, generate_text(6, 50)),
        (None, generate_text(6, 45)),
    ]
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows)).selectExpr(
        "*", "1 stretches", "2 n_words"
    )
    result = remove_duplicate_spans(docs, window=window)
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "stretches",
        "n_words",
        "repeats",
    ]
    assert_matches_reference(result, rows, window)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_docs_from_texts(spark, [])).collect() == []
