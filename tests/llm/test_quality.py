import random
import re
from collections import Counter

import pytest

from peerlake.llm import queries
from peerlake.llm.quality import Rule, apply_rules, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_from_texts,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.tables import assert_rows, executed_plan

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_LINES = [f"The item{n} is near place{n} with thing{n}." for n in range(10)]
CLEAN_TEXT = "\n".join(CLEAN_LINES)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", " ", "#", "é😀 "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=n % 40)) for n in range(400)
    ]
    actual = apply_rules(make_docs_from_texts(spark, texts)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_rows(actual, [(n, *reference_counts(text)) for n, text in enumerate(texts)])


def test_each_rule_flags_only_its_target_defect(spark):
    # Deliberately degraded variants of a synthetic text.
    cases = {
        None: CLEAN_TEXT,
        "too_short": CLEAN_LINES[0],
        "word_length": CLEAN_TEXT.replace("thing", "thing" * 12),
        "symbols": CLEAN_TEXT.replace("item", "#item"),
        "exclamations": CLEAN_TEXT.replace(".", "!!"),
        "few_stop_words": re.sub("The|is|with", "zzz", CLEAN_TEXT),
        "repeated_phrases": " ".join([CLEAN_LINES[0]] * 10),
        "repeated_lines": CLEAN_TEXT
        + "".join(f"\nNext\nto{n}\nNext" for n in range(30)),
        "bullet_lines": "\n".join(f"- {line}" for line in CLEAN_LINES),
        "ellipsis_lines": CLEAN_TEXT.replace(".", "..."),
    }
    verdicts = (
        apply_rules(make_docs_from_texts(spark, cases.values()))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in verdicts] == [
        [rule] if rule else [] for rule in cases
    ]
    assert [row.kept for row in verdicts] == [rule is None for rule in cases]


def test_custom_rule_thresholds_are_inclusive(spark):
    rules = [Rule("dense", "n_symbols", "n_words", high=0.5)]
    verdicts = apply_rules(make_docs_from_texts(spark, ["a #", "# #", None]), rules)
    assert_rows(verdicts.select("doc_id", "kept"), [(0, True), (1, False), (2, True)])
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(verdicts, [Rule("odd", "n_vowels")])


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_docs_from_texts(spark, [CLEAN_TEXT, None, ""])
    ).selectExpr("*", "'x' AS kept")
    assert_rows(
        filter_by_quality(docs.union(docs)), docs.where("doc_id = 0").collect() * 2
    )
    assert dict(apply_rules(docs).dtypes)["kept"] == "boolean"
    assert filter_by_quality(make_docs_from_texts(spark, [])).collect() == []


def test_query_matches_labels_without_python_workers_or_shuffles(spark, corpus):
    result = queries.quality_verdicts(spark, corpus)
    assert not uses_python_workers(result) and "Exchange" not in executed_plan(result)
    verdicts = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows(corpus, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = counts = reference_counts(text)
        assert verdicts[doc_id][1:7] == (
            *counts,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    for doc_id, quality in read_sample_rows(corpus, "labels", "doc_id", "quality"):
        assert verdicts[doc_id].kept == (
            quality == 1 and not verdicts[doc_id].base_failed
        )
