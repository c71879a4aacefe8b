import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from peerlake.llm import queries
from peerlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import make_df


def shard(spark, rows, shards, **options):
    df = make_df(spark, rows, "id bigint, topic string, bytes bigint")
    columns = {"size": F.col("bytes"), "group": F.col("topic"), "order": F.col("id")}
    return assign_shards(df, shards, **columns, **options)


def optimal_max_load(sizes, shards):
    @cache
    def minimize_max_load(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        stops = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:stop]), minimize_max_load(stop, remaining_shards - 1))
            for stop in stops
        )

    return minimize_max_load(0, shards)


def compute_shard_loads(rows, size="bytes"):
    loads, slots = Counter(), defaultdict(list)
    for row in rows:
        loads[row.shard] += row[size] or 1
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return loads


@pytest.mark.parametrize(("seed", "shards"), [(1, 7), (2, 1), (3, 19)])
def test_shard_boundaries_minimize_max_load(spark, seed, shards):
    rng = random.Random(seed)
    rows = [(n, f"t{rng.randrange(90)}", rng.randint(1, 99) ** 2) for n in range(200)]
    actual = (
        shard(spark, rows, shards, groups_per_cell=2).orderBy("shard", "slot").collect()
    )

    sizes = Counter()
    for _, topic, size in rows:
        sizes[topic] += size
    assert max(compute_shard_loads(actual).values()) == optimal_max_load(
        [*sizes.values()], shards
    )
    assert [row[:3] for row in actual] == sorted(
        rows, key=lambda row: [*sizes].index(row[1])
    )
    assert len({(row.topic, row.shard) for row in actual}) == len(sizes)


def test_hot_group_gets_dedicated_shard_and_others_stay_balanced(spark, as_if_large):
    rows = [(n, "hot" if n % 3 == 0 else f"t{n}", 10) for n in range(300)]
    assert sorted(compute_shard_loads(shard(spark, rows, 9).collect()).values()) == [
        250
    ] * 8 + [1000]


def test_spare_capacity_is_distributed_to_avoid_empty_shards(spark):
    loads = compute_shard_loads(
        shard(spark, [(n, f"t{n}", 10) for n in range(25)], 24).collect()
    )
    assert sorted(loads.values()) == [10] * 23 + [20]


def test_assigns_slots_to_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, None), (1, None, 0), (2, "a", 5), (2, "a", 5), (2, "b", 7)]
    actual = shard(spark, rows, 24).collect()
    assert compute_shard_loads(actual) == {0: 2, 1: 10, 2: 7}
    assert Counter(row[:3] for row in actual) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert shard(spark, [], 3).collect() == []


def test_preserves_other_columns_and_writes_shards_in_order(spark, tmp_path):
    df = with_conflicting_columns(spark.range(20).withColumn("shard", F.lit("old")))
    sharded = assign_shards(df, 2, size=F.lit(1), group=F.col("id"), order=-F.col("id"))
    assert sharded.columns == ["id", "shard", *CONFLICTING_COLUMNS, "slot"]
    write_shards(sharded, str(tmp_path / "shards"))
    second_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=1")).collect()
    assert [(row.id, row["size"]) for row in second_shard] == [
        (n, "mine") for n in range(9, -1, -1)
    ]


def test_query_balances_shards_on_sample(spark, corpus):
    texts = dict(read_sample_rows(corpus, "documents", "doc_id", "text"))
    actual = queries.balanced_shards(spark, corpus).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in actual) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    loads = compute_shard_loads(actual, "size")
    assert sorted(loads) == list(range(24))
    assert all(0.85 < 24 * load / loads.total() < 1.05 for load in loads.values())
