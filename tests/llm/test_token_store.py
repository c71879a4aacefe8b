import json
import weakref
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerlake.llm import queries
from peerlake.llm.arrays import lengths_to_offsets
from peerlake.llm.grammar import compress
from peerlake.llm.piece_cache import PieceCache
from peerlake.llm.token_store import open_shard, read_tokens, write_tokens
from peerlake.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import (
    make_docs_from_texts,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    make_docs_from_rows,
    read_sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support.tables import settings

# Strings whose pre-tokenization boundaries are easy to get wrong.
EDGE_CASE_CHARS = [*" \n\t\r.,'aZ1é×ß😀\0\x1f\x85\xa0\u2003\u2028\u3000\u0301"]
EDGE_CASE_CHARS += [
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
    *"!#)÷ÿ",
    "\0" * 24,
    "abcdefghijk",
]


def build_grammar(documents):
    ids = np.array([token for document in documents for token in document], np.int64)
    return compress(
        ids, lengths_to_offsets(np.array([len(document) for document in documents]))
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr("peerlake.llm.tokens.CACHE_BYTES", 300_000)
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    rng = np.random.default_rng(1)
    for _ in range(3):
        sampled_indices = [
            rng.integers(len(EDGE_CASE_CHARS), size=n % 14) for n in range(4000)
        ]
        texts = [None] + [
            "".join(EDGE_CASE_CHARS[n] for n in indices) for indices in sampled_indices
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_encoder_is_freed_immediately_when_unreferenced():
    encoder_ref = weakref.ref(Encoder(Path(tokenizer_path()).read_text()))
    assert encoder_ref() is None


@pytest.mark.parametrize(
    "change", ["whole words", "merged break", "special token with a mark"]
)
def test_encoder_matches_library_for_nonstandard_tokenizers(change):
    config = json.loads(Path(tokenizer_path()).read_text())
    model = config["model"]
    special_token = config["added_tokens"][0]
    if change == "whole words":
        model["ignore_merges"] = True
        model["vocab"]["Ġqzxv"] = len(model["vocab"])
    elif change == "merged break":
        model["vocab"]["vÿ"] = len(model["vocab"])
        model["merges"].insert(
            0, "v ÿ" if isinstance(model["merges"][0], str) else ["v", "ÿ"]
        )
    else:
        config["added_tokens"] += [
            special_token | {"id": len(model["vocab"]), "content": "<a:b>"}
        ]
    text = "one qzxv two <a:b> three"
    expected = Tokenizer.from_str(json.dumps(config)).encode(
        text, add_special_tokens=False
    )
    assert (
        Encoder(json.dumps(config)).encode(pa.array([text]))[0].tolist() == expected.ids
    )


@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from([0, 7, 15, 22, 23]), st.text("a\0é", min_size=1))
        )
    ),
    st.sampled_from([32, 200, 100_000]),
)
def test_cache_returns_correct_ids_for_each_piece(batches, cache_size):
    def bytes_as_ids(pieces):
        return pa.array(
            [[*piece.encode()] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(cache_size)
    for batch in batches * 2:
        pieces = [
            ("a" * prefix_length + suffix).encode() for prefix_length, suffix in batch
        ]
        lengths = [len(piece) for piece in pieces]
        starts = lengths_to_offsets(np.array(lengths, int))[:-1]
        ids, counts = cache.ids_of(b"".join(pieces), starts, bytes_as_ids)
        assert (ids.tolist(), counts.tolist()) == ([*b"".join(pieces)], lengths)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 6),
    st.slices(70).filter(lambda span: span.step in (None, 1)),
)
def test_grammar_decodes_any_document_slice(documents, copies, span):
    documents = documents * copies
    grammar = build_grammar(documents)
    ids, offsets = grammar.expand()
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == documents
    for doc_index, document in enumerate(documents):
        assert (
            grammar.document(doc_index, span.start, span.stop).tolist()
            == document[span]
        )


def test_rare_duplicate_documents_compress_to_one_symbol():
    documents = [list(range(1000, 101_000)), *[list(range(200))] * 4]
    grammar = build_grammar(documents)
    assert np.diff(grammar.bounds).tolist() == [100_000, 1, 1, 1, 1]
    assert grammar.document(4).tolist() == documents[4]


def test_self_overlapping_pair_does_not_stop_compression():
    grammar = build_grammar([[1, 2, 2, 2, 2, 2, 2], *[[1, 2]] * 3])
    assert (grammar.left.tolist(), grammar.right.tolist()) == ([1], [2])


def test_repeats_become_nested_rules():
    for documents in ([[7] * 4096], [list(range(200))] * 50):
        grammar = build_grammar(documents)
        assert (
            len(grammar.symbols) + 3 * len(grammar.left) < sum(map(len, documents)) / 10
        )
        assert grammar.lengths.max() > 100


def test_store_round_trips_token_ids_in_order(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (-n, generate_text(n, 300, vocabulary=40)) for n in range(1, 60)
    ]
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows))
    write_tokens(docs, str(tmp_path), end_id=70_000, shard_bytes=9000)
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    expected = [[*ids, 70_000] for ids in reference_token_ids(text for _, text in rows)]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected))][:-1]
    last_row = actual[-1]
    assert (
        open_shard(last_row.uri).document(last_row.position, 500, 520).tolist()
        == expected[-1][500:520]
    )
    stored_bytes = sum(path.stat().st_size for path in tmp_path.glob("*.repair"))
    assert stored_bytes < 2 * sum(map(len, expected))


def test_texts_with_same_id_are_written_in_order_by_multiple_tasks(spark, tmp_path):
    texts = sorted(f"{generate_text(n % 50, 20)} {n}" for n in range(200))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            make_docs_from_rows(spark, [(None, text) for text in texts[::-1]]),
            str(tmp_path),
            2,
        )
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        np.frombuffer(row.ids, "<u4").tolist()[:-1] for row in actual
    ] == reference_token_ids(texts)
    assert len({row.uri for row in actual}) > 1


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(make_docs_from_texts(spark, []), str(tmp_path), end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_on_sample(spark, corpus):
    ids, texts = zip(*sorted(read_sample_rows(corpus, "documents", "doc_id", "text")))
    tokens = [
        np.array([*token_ids, 2], "<u4") for token_ids in reference_token_ids(texts)
    ]
    starts = accumulate(map(len, tokens), initial=0)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for doc_id, start, token_ids in zip(ids, starts, tokens)
    ]
    assert queries.stored_tokens(spark, corpus).orderBy("start").collect() == expected
