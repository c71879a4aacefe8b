import math
import random
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peerlake.llm import quality, queries
from peerlake.llm.language_model import KatzModel, train_and_score
from peerlake.llm.ngram_blocks import RESERVED_MASS, compute_good_turing_discounts
from peerlake.llm.spelling import Spelling, byte_kinds
from tests.llm.support import (
    make_docs_from_texts,
    lower_ascii,
    make_edge_case_rows,
    make_docs_from_rows,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)

START = "<start> "
END = "<end> "
UNKNOWN = "<unknown> "


def kind_of(byte):
    if byte < 0x80:
        return (
            "letter"
            if chr(byte).isalpha()
            else "digit" if chr(byte).isdigit() else "sign"
        )
    return "later" if byte < 0xC0 else "first"


BYTE_COUNTS_BY_KIND = Counter(
    map(kind_of, set(bytes(range(256)).lower()) - set(b" \t\n\v\f\r"))
)


def tokens_of(text):
    return (START, *words_of(lower_ascii(text)), END)


class ReferenceKatzModel:
    """Reference Katz backoff model that follows the definition directly, one token at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for pos in range(1, len(tokens)):
                for start in range(max(pos - order + 1, 0), pos + 1):
                    self.followers[tokens[start:pos]][tokens[pos]] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.discounts = [
            compute_good_turing_discounts([count_of_counts[n, r] for r in range(1, 7)])
            for n in range(order)
        ]
        self.total = cache(lambda context: self.followers[context].total())
        self.weight = cache(self._weight)
        self.kinds = Counter([*BYTE_COUNTS_BY_KIND, END])
        word_counts = {
            word: count for word, count in self.followers[()].items() if word != END
        }
        for word, count in word_counts.items():
            for kind in [*map(kind_of, word.encode()), END]:
                self.kinds[kind] += count
        self.unknown_mass = 1 - math.fsum(
            10 ** self.spelling(word) for word in word_counts
        )

    def spelling(self, word):
        total = self.kinds.total()
        end_count = self.kinds[END]
        byte_probs = [
            self.kinds[k] / total / BYTE_COUNTS_BY_KIND[k]
            for k in map(kind_of, word.encode())
        ]
        return math.fsum(
            map(math.log10, [*byte_probs, end_count / (total - end_count)])
        )

    def probability(self, context, token):
        if count := self.followers[context][token]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.total(
                context
            )
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def _weight(self, context):
        seen_tokens = self.followers[context]
        leftover_mass = 1 - math.fsum(
            self.probability(context, token) for token in seen_tokens
        )
        if not context:
            return leftover_mass
        return leftover_mass / (
            1 - math.fsum(self.probability(context[1:], token) for token in seen_tokens)
        )

    def scores(self, text):
        tokens = tokens_of(text)
        unigram_counts = self.followers[()]
        contexts = [
            tokens[max(pos - self.order + 1, 0) : pos] for pos in range(1, len(tokens))
        ]
        add_one_probs = [
            (unigram_counts[token] + 1) / (self.total(()) + len(unigram_counts) + 1)
            for token in tokens[1:]
        ]
        oov_words = [token for token in tokens[1:] if token not in unigram_counts]
        return (
            len(tokens) - 1,
            sum(token in unigram_counts for token in tokens[1:]),
            sum(map(math.log10, add_one_probs)),
            sum(map(math.log10, map(self.probability, contexts, tokens[1:])))
            + sum(
                self.spelling(word) - math.log10(self.unknown_mass)
                for word in oov_words
            ),
        )


def generate_markov_texts(seed, n_texts):
    """Yield texts from a Markov chain in which each word depends on the previous word."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        word_id, words = 0, []
        for _ in range(rng.randrange(60)):
            word_id = (word_id * 7 + int(rng.paretovariate(0.7))) % 300
            words.append(f"w{word_id}")
        yield " ".join(words)


def assert_scores(result, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: str(row[:3]))

    for actual_row, expected_row in zip(
        sort_rows(result.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(expected_row[-2:], rel=1e-8)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rows = make_edge_case_rows() + list(
        enumerate(generate_markov_texts(1, 300), start=100)
    )
    is_training = F.col("doc_id") % 5 != 0
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows))
    _, scores = train_and_score(
        docs, is_training, order, block_bytes=20_000, part_size=7000
    )
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id and doc_id % 5], order
    )
    assert_scores(scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows])


def test_saved_model_scores_unseen_texts_and_prefers_original_word_order(
    spark, tmp_path, with_relays
):
    train_texts = list(generate_markov_texts(2, 400))
    unseen_texts = [text for text in generate_markov_texts(3, 40) if len(text) > 100]
    texts = (
        unseen_texts
        + [" ".join(reversed(text.split())) for text in unseen_texts]
        + ["never seen", None]
    )
    sizes = {"block_bytes": 5000, "part_size": 1500}
    model, train_scores = train_and_score(
        make_docs_from_texts(spark, train_texts), F.lit(True), 3, **sizes
    )
    model.save(str(tmp_path))
    scores = KatzModel.load(spark, str(tmp_path)).score(
        make_docs_from_texts(spark, texts)
    )

    reference = ReferenceKatzModel(train_texts, 3)
    expected = [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    assert_scores(scores, expected)
    assert_scores(
        train_scores,
        [(n, *reference.scores(text)) for n, text in enumerate(train_texts)],
    )
    for forward, backward in zip(
        expected[: len(unseen_texts)], expected[len(unseen_texts) :]
    ):
        assert forward[-1] > max(forward[-2], backward[-1])


def test_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatzModel(
        [*generate_markov_texts(4, 200), *["always this"] * 9], 3
    )
    vocabulary = [*reference.followers[()], UNKNOWN]
    for context in [
        (),
        (START,),
        ("always",),
        (START, "w1"),
        ("w1", "w8"),
        ("w5", UNKNOWN),
    ]:
        assert sum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1)


def test_spelling_probabilities_sum_to_one():
    spelling = Spelling.learned(100, [400, 20, 30, 8, 7])
    single_byte_words = pa.array(
        [bytes([b]) for b in set(bytes(range(256)).lower()) - set(b" \t\n\v\f\r")]
    )
    single_byte_mass = (10 ** spelling.scores(byte_kinds(single_byte_words))).sum()
    continuation_prob = single_byte_mass / 10**spelling.per_word
    assert single_byte_mass / (1 - continuation_prob) == pytest.approx(1)


def test_gibberish_scores_below_held_out_prose(spark, corpus):
    rng = random.Random(0)
    rows = read_sample_rows(corpus, "documents", "doc_id", "text")
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)
    )
    docs = make_docs_from_rows(spark, [*rows, (-7, gibberish)])
    is_held_out = F.col("doc_id") % 7 == 0
    _, scores = train_and_score(docs, ~is_held_out)
    per_token_scores = dict(scores.selectExpr("doc_id", "score / n_tokens").collect())
    prose_scores = [
        per_token_scores[row.doc_id]
        for row in quality.filter_by_quality(docs.where(is_held_out)).collect()
    ]
    assert len(prose_scores) > 100 and per_token_scores[-7] < min(prose_scores)


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = [1000, 300, 140, 80, 52, 36]
    discounts = compute_good_turing_discounts(count_of_counts)
    assert sum(
        n * d for n, d in zip(count_of_counts[:5], discounts[1:])
    ) == pytest.approx(1000)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.216) / (1 - 0.216))
    assert set(compute_good_turing_discounts([3, 0, 0, 0, 0, 0])[1:]) == {RESERVED_MASS}


def test_handles_empty_training_set_and_empty_input(spark):
    _, scores = train_and_score(
        make_docs_from_texts(spark, ["a b", None]), F.lit(False)
    )
    assert_scores(scores, [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0)])
    assert (
        train_and_score(make_docs_from_texts(spark, []), F.lit(True))[1].collect() == []
    )


def test_language_scores_query_matches_reference_on_sample(spark, corpus):
    rows = read_sample_rows(corpus, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 2
    )
    scored = [(doc_id, reference.scores(text)) for doc_id, text in rows]
    expected = [
        (doc_id, doc_id in held_out_ids, *scores[:2], reference.total(()), *scores[2:])
        for doc_id, scores in scored
    ]
    assert_scores(queries.language_scores(spark, corpus), expected)
