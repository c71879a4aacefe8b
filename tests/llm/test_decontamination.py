import random
import re
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from peerlake.llm import queries
from peerlake.llm.decontamination import drop_contaminated, find_contamination
from peerlake.llm.wu_manber import WuManber
from peerlake.sources.scratch import scratch_path, temporary_tables
from tests.llm.support import (
    make_docs_from_texts,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    make_docs_from_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, make_df


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def reference_overlap(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - 12, 1)):
                item_ids_by_ngram[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        ids_csv = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(hit_positions), ids_csv, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@given(st.data(), st.integers(1, 6), st.lists(st.integers(-1, 2), max_size=60))
def test_wu_manber_finds_all_occurrences(data, pattern_length, base_tokens):
    patterns = sorted(
        data.draw(st.sets(st.tuples(*[st.integers(0, 2)] * pattern_length), min_size=1))
    )
    tokens = base_tokens * 20
    starts, pattern_ids = WuManber(np.array(patterns)).find(np.array(tokens, np.int32))
    windows = enumerate(zip(*[tokens[offset:] for offset in range(pattern_length)]))
    expected = [
        (pos, patterns.index(window)) for pos, window in windows if window in patterns
    ]
    assert sorted(zip(starts, pattern_ids)) == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 250])
def test_overlap_matches_reference(spark, part_bytes):
    rng = random.Random(2)
    items = [(n, generate_text(n, 12 + n, vocabulary=2)) for n in range(1, 12)]
    items += [
        items[0],
        (20, "W1, w2; w3"),
        (21, "É"),
        (22, None),
        (23, "?"),
        (None, "one"),
    ]
    docs = make_edge_case_rows() + [
        (100 + n, generate_text(-n - 50, 900, vocabulary=2)) for n in range(20)
    ]
    docs += [(200 + n, f"x {rng.choice(items[:11])[1].upper()}-y") for n in range(20)]
    docs += [(300, "so w1"), (301, "w2 w3 not across texts")]
    benchmark = make_benchmark_df(spark, items)
    result = find_contamination(
        make_docs_from_rows(spark, docs), benchmark, part_bytes=part_bytes
    )
    columns = [
        "doc_id",
        "n_words",
        "n_hit",
        "array_join(item_ids, ',')",
        "contaminated",
    ]
    assert_rows(result.selectExpr(columns), reference_overlap(docs, items))


def test_multipart_benchmark_does_not_write_document_text_to_scratch(
    spark, without_broadcasts
):
    items = [(n, generate_text(n, 20)) for n in range(25)]
    docs = [
        (n, f"{generate_text(-n - 50, 9000)} {items[n % 25][1]} {items[n % 7][1]}")
        for n in range(100)
    ]
    columns = [
        "doc_id",
        "n_words",
        "n_hit",
        "array_join(item_ids, ',')",
        "contaminated",
    ]
    with temporary_tables(spark):
        result = find_contamination(
            make_docs_from_rows(spark, docs),
            make_benchmark_df(spark, items),
            part_bytes=100,
        )
        assert_rows(result.selectExpr(columns), reference_overlap(docs, items))
        scratch_files = list(
            Path(scratch_path(spark, "any").removeprefix("file:")).parent.rglob("*.*")
        )
        assert len([file for file in scratch_files if file.suffix == ".pickle"]) == 25
        assert (
            sum(file.stat().st_size for file in scratch_files)
            < sum(len(t) for _, t in docs) / 5
        )


def test_hit_spans_and_contamination_threshold(spark):
    texts = ["a b x a b a b", "a b" + " x" * 38, "a b" + " x" * 39]
    result = find_contamination(
        make_docs_from_texts(spark, texts), make_benchmark_df(spark, [(1, "a b")])
    )
    rows = result.orderBy("doc_id").collect()
    assert rows[0].hit_spans == [(0, 2), (3, 7)]
    assert [row.contaminated for row in rows] == [True, True, False]


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs = with_conflicting_columns(
        make_docs_from_texts(spark, ["leak", "ok", None])
    ).selectExpr("*", "7 AS n_hit")
    benchmark = make_benchmark_df(spark, [(1, "leak")])
    assert_rows(drop_contaminated(docs, benchmark), docs.where("doc_id > 0").collect())
    assert_rows(drop_contaminated(docs, make_benchmark_df(spark, [])), docs.collect())
    assert drop_contaminated(make_docs_from_texts(spark, []), benchmark).collect() == []


def test_benchmark_overlap_query_matches_reference_on_sample(spark, corpus):
    docs = read_sample_rows(corpus, "documents", "doc_id", "text")
    items = read_sample_rows(corpus, "benchmark", "item_id", "text")
    expected = [
        (
            *id_and_counts,
            len(ids.split(",")) if ids else 0,
            sha256(ids.encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, ids, is_contaminated in reference_overlap(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, corpus), expected)
