"""Pack documents into training sequences of several allowed lengths, with little padding.

Best-fit decreasing keeps documents whole (Ding et al., "Fewer truncations improve language
modeling", 2024). Sequence length selection follows Kang and Park, "Algorithms for the variable
sized bin packing problem" (2003).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.frames import (
    column,
    limit_arrow_batches,
    num_partitions_for,
    with_fields,
)
from peerlake.llm.tokens import shared_encoder
from peerlake.llm.words import map_texts
from peerlake.operators.joins import flag_members
from peerlake.operators.timeline import in_hot_group, number_rows
from peerlake.sources.scratch import materialize_counted, materialize_with

# Cost of each allowed sequence length: its token count, including padding, plus a fixed overhead.
DEFAULT_COSTS = {length: length + 16 for length in (512, 1024, 2048, 4096, 8192)}
PIECES_PER_POOL = 20_000

_PLAN_SCHEMA = "doc_id bigint, token_start bigint, n_tokens int, sequence_id bigint, capacity int, offset int"


class Packing(NamedTuple):
    """A bin packing solution: the bin and offset of each item, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`: the token count of the full text (0 if null), plus one for the end token."""
    limit_arrow_batches(docs.sparkSession)
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    counts = map_texts(
        lambda texts: pa.array(np.diff(encoder().encode(texts)[1]) + 1),
        "bigint",
        column(text),
    )
    return with_fields(docs, F.struct(counts.alias("n_tokens")))


def plan_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    doc_id: str = "doc_id",
    length: str = "n_tokens",
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and offset.

    `costs` maps each allowed sequence length to its cost. A document is split only if it exceeds
    the maximum length. The chunk of `n_tokens` tokens starting at `token_start` is placed at
    `offset` in sequence `sequence_id`, which holds up to `capacity` tokens.

    Chunks are hash-partitioned into pools of about `pool_size`, which are packed independently.
    Every token is placed exactly once. Documents of null, zero or negative length have no chunks.
    Null and duplicate ids are distributed across pools like any others, and ties are broken by id.
    Empty input gives empty output. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    costs, max_length = dict(costs), max(costs)
    lengths = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        column(length).cast("bigint").alias("length"),
    )
    chunks, num_chunks = materialize_counted(
        _split_into_pieces(lengths, max_length).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        order = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        pool = pool.drop_columns("pool").sort_by(order)
        packing = find_cheapest_packing(pool["n_tokens"].to_numpy().tolist(), costs)
        bins = np.array(packing.bins)
        return (
            pool.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
            .append_column(
                "capacity", pa.array(np.array(packing.capacities, np.int32)[bins])
            )
            .append_column("offset", pa.array(packing.offsets, pa.int32()))
        )

    pooled = _assign_pools(chunks, num_partitions_for(num_chunks, pool_size))
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PLAN_SCHEMA)


def _split_into_pieces(docs: DataFrame, max_length: int) -> DataFrame:
    """Explode documents into (`token_start`, `n_tokens`) chunks of at most `max_length` tokens."""
    return (
        docs.where("length > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, length - 1, {max_length}L)) AS token_start"
        )
        .withColumn(
            "n_tokens", F.expr(f"int(least(length - token_start, {max_length}))")
        )
        .drop("length")
    )


def _assign_pools(chunks: DataFrame, num_pools: int) -> DataFrame:
    """Hash-partition chunks into pools.

    Chunks with a null or duplicate id may be otherwise identical, so they are hashed by their
    unique row id, `place`, to avoid skew.
    """
    id_counts = chunks.where("token_start = 0").groupBy("doc_id").count()
    flagged = flag_members(
        chunks, id_counts.where("count > 1").select("doc_id"), "is_repeated"
    )
    hash_key = F.expr("if(is_repeated OR doc_id IS NULL, place, doc_id)")
    pool = F.pmod(F.xxhash64(hash_key, "token_start", "n_tokens"), F.lit(num_pools))
    return flagged.select("doc_id", "token_start", "n_tokens", pool.alias("pool"))


def fill_sequences(
    plan: DataFrame, docs: DataFrame, token_ids: Column, pad_id: int
) -> DataFrame:
    """Build the padded sequences of a plan as (sequence_id, ids, doc_ids, offsets).

    `docs` are the documents the plan was built from, and `token_ids` is their array of token ids.
    Null and duplicate document ids are allowed: chunks with the same join key are matched
    one-to-one with that key's rows in the plan.
    """

    def add_join_keys(chunks: DataFrame, *order_by: str) -> DataFrame:
        join_key = F.struct(
            F.col("doc_id").cast("bigint").alias("id"), "token_start", "n_tokens"
        )
        chunks = chunks.withColumn("alike", join_key)
        return number_rows(
            chunks, ["alike"], order_by, "turn", in_hot_group(chunks, ["alike"])
        )

    plan, max_length = materialize_with(plan, F.max("n_tokens"))
    tokens = docs.select(column("doc_id"), token_ids.alias("ids")).withColumn(
        "length", F.size("ids")
    )
    chunk = F.slice("ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens"))
    chunks = add_join_keys(
        _split_into_pieces(tokens, max_length or 1).withColumn("ids", chunk), "ids"
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("used")).cast("int")
    )
    return (
        add_join_keys(plan, "sequence_id", "offset")
        .join(chunks.select("alike", "turn", "ids"), ["alike", "turn"])
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
            F.sum("n_tokens").alias("used"),
        )
        .select(
            "sequence_id",
            F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def find_cheapest_packing(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Run best-fit with each length as the minimum new bin size and return the cheapest packing.

    Small bins avoid wasting space on rare sizes, while large bins combine items better. The best
    choice depends on `costs` and `sizes`. `sizes` must be sorted in descending order.
    """
    packings = (
        _pack_best_fit(sizes, costs, min_capacity) for min_capacity in sorted(costs)
    )
    return min(
        packings, key=lambda packing: sum(costs[size] for size in packing.capacities)
    )


def _pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_capacity: int
) -> Packing:
    lengths = sorted(costs)
    cheapest_lengths = [
        min(lengths[start:], key=costs.get) for start in range(len(lengths))
    ]

    def get_cheapest_capacity(size: int) -> int:
        return cheapest_lengths[bisect_left(lengths, size)]

    bins, offsets, loads = [], [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            free_space = get_cheapest_capacity(max(size, min_capacity))
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return Packing(bins, offsets, [get_cheapest_capacity(load) for load in loads])
