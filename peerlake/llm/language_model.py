"""Score texts with a Katz backoff n-gram model trained on the corpus itself.

An observed n-gram's probability is its Good-Turing discounted count divided by its context count.
An unseen n-gram backs off to the probability of its suffix, times a weight that normalizes the
context's probabilities to one (Katz, "Estimation of probabilities from sparse data", 1987). The
discounted unigram mass is distributed over out-of-vocabulary words by the `spelling` model, so
that gibberish scores low.

Every training n-gram is stored, in tables with partitions of bounded size. Nothing is pruned or
broadcast, and only a few totals per order are collected to the driver.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.frames import (
    cogroup,
    column,
    limit_arrow_batches,
    num_partitions_for,
    short_lived_shuffles,
)
from peerlake.llm.ngram_blocks import (
    BLOCKS_SCHEMA,
    COUNTS_SCHEMA,
    MAX_DISCOUNTED_COUNT,
    SCORES_SCHEMA,
    WEIGHTS_SCHEMA,
    Block,
    Layout,
    add_weights,
    compute_context_sums,
    count_partition,
    compute_good_turing_discounts,
    look_up_part,
    make_blocks,
    compute_partition_weights,
)
from peerlake.llm.parcels import MESSAGE_SCHEMA, relay
from peerlake.llm.spelling import NUM_CHAR_CLASSES, Spelling
from peerlake.sources import files
from peerlake.sources.scratch import materialize, materialize_with

DEFAULT_ORDER = 2
BLOCK_BYTES = 6 << 20
NGRAMS_PER_PART = 1_000_000

_SUMMARY_FILE = "model.json"


class _Blocks(NamedTuple):
    """A corpus split into blocks, with summary counts.

    `tokens` counts all tokens, `words` sums each block's distinct words, and `learned` counts
    training tokens.
    """

    rows: DataFrame
    count: int
    tokens: int
    words: int
    learned: int
    spelling: Spelling


@dataclass(frozen=True)
class KatzModel:
    """N-gram counts for each order starting at 1, and backoff weights for all but the highest."""

    counts: Sequence[DataFrame]
    weights: Sequence[DataFrame]
    layouts: Sequence[Layout]
    train_tokens: int
    vocabulary_size: int
    unknown_probability: float
    spelling: Spelling

    def score(
        self, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score new documents, returning the same columns as `train_and_score`."""
        with short_lived_shuffles(docs.sparkSession):
            blocks = _blocks(docs, doc_id, text, F.lit(False), BLOCK_BYTES)
            responses = []
            for order, (table, layout) in enumerate(
                zip(self.counts, self.layouts), start=1
            ):
                requests = _build_ngram_requests(
                    blocks, responses, self.layouts[:order], self.train_tokens
                )
                look_up = partial(look_up_part, layout=layout, blocks=blocks.count)
                responses.append(
                    materialize(_cogroup_with_table(requests, "target", table, look_up))
                )
        return self._evaluate(blocks, responses)

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        for name, tables in (("counts", self.counts), ("weights", self.weights)):
            for order, table in enumerate(tables, start=1):
                table.write.parquet(files.join(folder, f"{name}-{order}"))
        summary = [
            self.layouts,
            self.train_tokens,
            self.vocabulary_size,
            self.unknown_probability,
        ]
        summary.append(self.spelling)
        files.Folder(self.counts[0].sparkSession, folder).create_text(
            _SUMMARY_FILE, json.dumps(summary)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        layouts, *totals, spelling = json.loads(
            files.Folder(spark, folder).read_text(_SUMMARY_FILE)
        )

        def read_tables(name: str, num_orders: int) -> list[DataFrame]:
            paths = [
                files.join(folder, f"{name}-{order + 1}") for order in range(num_orders)
            ]
            return [spark.read.parquet(path) for path in paths]

        counts = read_tables("counts", len(layouts))
        weights = read_tables("weights", len(layouts) - 1)
        layouts = [Layout(*layout) for layout in layouts]
        return cls(counts, weights, layouts, *totals, Spelling(*spelling))

    def _evaluate(self, blocks: _Blocks, responses: Sequence[DataFrame]) -> DataFrame:
        attach_weights = partial(add_weights, blocks=blocks.count)
        weighted_responses = [
            _cogroup_with_table(
                order_responses,
                "source",
                weights,
                partial(attach_weights, layout=layout),
            )
            for order_responses, weights, layout in zip(
                responses, self.weights, self.layouts
            )
        ]
        layouts = self.layouts
        train_tokens = self.train_tokens
        scoring_args = self.vocabulary_size, self.unknown_probability, self.spelling
        return _map_blocks(
            blocks,
            [*weighted_responses, responses[-1]],
            lambda row, block_responses: Block(
                row, block_responses, layouts, train_tokens
            ).scores(*scoring_args),
            SCORES_SCHEMA,
        )


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    order: int = DEFAULT_ORDER,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    part_size: int = NGRAMS_PER_PART,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows matching `train_filter`, and score all rows in the same passes.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Words are
    identified by a 64-bit hash. Each output row has the `doc_id`, its `n_tokens`, how many of those
    were seen in training (`n_known`), the model's log10 probability of the text (`score`) and, as a
    baseline, that of a unigram model with add-one smoothing (`add_one_score`).

    Null or empty text yields only the end token, and a null `train_filter` is treated as false. Null
    and duplicate ids are scored normally, and duplicate rows each count in training. Without
    training rows, every token is unknown and scores 0. Empty input gives empty output. Other columns
    are ignored. A very long text gets its own block, which uses about 25 times its size in memory.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    with short_lived_shuffles(docs.sparkSession):
        blocks = _blocks(docs, doc_id, text, train_filter, block_bytes)
        layouts = []
        counts = []
        responses = []
        summaries = []
        for n in range(1, order + 1):
            if layouts:
                id_bound = (summaries[-1].largest + 1) * layouts[-1].parts
                layout = Layout(num_partitions_for(blocks.tokens, part_size), id_bound)
            else:
                layout = Layout(num_partitions_for(blocks.words, part_size))
            requests = _build_ngram_requests(
                blocks, responses, [*layouts, layout], blocks.learned
            )
            spelling = blocks.spelling if n == 1 else None
            counts_df, summary = _count_ngrams(
                requests, layout, blocks.count, n < order, spelling
            )
            layouts.append(
                layout._replace(
                    discounts=compute_good_turing_discounts(summary.count_of_counts)
                )
            )
            counts.append(counts_df.where("target IS NULL").select("source", "data"))
            responses.append(
                counts_df.where("target IS NOT NULL").select("source", "target", "data")
            )
            summaries.append(summary)
        weights = [
            _compute_backoff_weights(counts[n], layouts[n], layouts[n - 1])
            for n in range(1, order)
        ]
    unigram_summary = summaries[0]
    unknown_prob = 1.0
    spelling = Spelling()
    if blocks.learned:
        unknown_prob = (
            _total_discounted_mass(unigram_summary, layouts[0]) / blocks.learned
        )
        spelling = blocks.spelling.without(unigram_summary.known_spellings)
    model = KatzModel(
        counts,
        weights,
        layouts,
        blocks.learned,
        unigram_summary.size,
        unknown_prob,
        spelling,
    )
    return model, model._evaluate(blocks, responses)


def _blocks(
    docs: DataFrame, doc_id: str, text: str, train_filter: Column, block_bytes: int
) -> _Blocks:
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        column(text).alias("text"),
        F.coalesce(train_filter, F.lit(False)).alias("learn"),
    )
    blocks = texts.mapInArrow(
        lambda batches: make_blocks(batches, block_bytes), BLOCKS_SCHEMA
    )
    blocks_with_ids = blocks.withColumn("block", F.monotonically_increasing_id())
    size_aggs = [
        F.zeroifnull(F.sum(name)) for name in ("n_tokens", "n_words", "n_learned")
    ]
    spelling_aggs = [
        F.zeroifnull(F.sum(F.get("learned_spelling", n)))
        for n in range(1 + NUM_CHAR_CLASSES)
    ]
    blocks_df, totals = materialize_with(
        blocks_with_ids, F.array(F.count("*"), *size_aggs, *spelling_aggs)
    )
    (*totals, num_words), char_class_totals = (
        totals[:-NUM_CHAR_CLASSES],
        totals[-NUM_CHAR_CLASSES:],
    )
    return _Blocks(blocks_df, *totals, Spelling.learned(num_words, char_class_totals))


def _build_ngram_requests(
    blocks: _Blocks,
    responses: Sequence[DataFrame],
    layouts: Sequence[Layout],
    train_tokens: int,
) -> DataFrame:
    def to_requests(row: pa.Table, block_responses: pa.Table | None = None) -> pa.Table:
        return Block(row, block_responses, layouts, train_tokens).questions()

    requests = (
        _map_blocks(blocks, responses, to_requests, MESSAGE_SCHEMA)
        if responses
        else _map_rows(blocks.rows, to_requests)
    )
    return relay(requests, layouts[-1].parts)


def _count_ngrams(
    requests: DataFrame,
    layout: Layout,
    blocks: int,
    with_ids: bool,
    spelling: Spelling | None,
) -> tuple[DataFrame, Row]:
    """Return one order's count table and responses, plus its n-gram total and counts of counts."""
    counts_df = requests.groupBy("target").applyInArrow(
        lambda key, messages: count_partition(
            key[0].as_py(), messages, layout, blocks, with_ids, spelling
        ),
        COUNTS_SCHEMA,
    )
    count_of_counts = [
        F.zeroifnull(F.sum(F.get("count_of_counts", r)))
        for r in range(MAX_DISCOUNTED_COUNT + 1)
    ]
    summary = F.struct(
        F.zeroifnull(F.sum("size")).alias("size"),
        F.zeroifnull(F.max("size")).alias("largest"),
        F.array(*count_of_counts).alias("count_of_counts"),
        F.zeroifnull(F.sum("known_spellings")).alias("known_spellings"),
    )
    return materialize_with(counts_df, summary)


def _compute_backoff_weights(
    counts: DataFrame, layout: Layout, lower_layout: Layout
) -> DataFrame:
    sums = relay(
        _map_rows(
            counts, lambda part: compute_context_sums(part, layout, lower_layout)
        ),
        lower_layout.parts,
    )
    return materialize(
        sums.groupBy("target").applyInArrow(
            lambda key, messages: compute_partition_weights(
                key[0].as_py(), messages, lower_layout
            ),
            WEIGHTS_SCHEMA,
        )
    )


def _total_discounted_mass(summary: Row, layout: Layout) -> float:
    """Return the total count that discounting removes from all n-grams of one order."""
    count_of_counts = summary.count_of_counts[:MAX_DISCOUNTED_COUNT]
    histogram = [0, *count_of_counts, summary.size - sum(count_of_counts)]
    return sum(
        num_ngrams * discount
        for num_ngrams, discount in zip(histogram, layout.discounts)
    )


def _map_rows(df: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

    return df.mapInArrow(apply_per_row, MESSAGE_SCHEMA)


def _map_blocks(
    blocks: _Blocks,
    responses: Sequence[DataFrame],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    tagged_responses = [
        relay(order_responses, blocks.count).withColumn("order", F.lit(order))
        for order, order_responses in enumerate(responses, start=1)
    ]
    responses_by_block = reduce(DataFrame.union, tagged_responses).groupBy("target")
    cogrouped = blocks.rows.drop("words").groupBy("block").cogroup(responses_by_block)
    return cogrouped.applyInArrow(
        lambda row, block_responses: func(row, block_responses), schema
    )


def _cogroup_with_table(
    messages: DataFrame,
    partition_col: str,
    table: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Cogroup messages with the table partition given by `partition_col`, and apply `func`."""
    cogrouped = cogroup(messages, [partition_col], table, ["source"])
    return cogrouped.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), MESSAGE_SCHEMA
    )
