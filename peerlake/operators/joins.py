"""Skew-aware joins that stay parallel when one key holds much of the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.titles import contains_pattern

MATCHES_PER_SHARD = 1_000

_KEY_BIT = "_key_bit"
_ANCHOR_LENGTH = 3


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be skewed, to `lookup_df`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. That rules out most joins
    adjacent to an aggregation on the same key. Adding one bit of the key's hash to the join keys
    gives the join its own partitioning, so it can be split. Spark still broadcasts a small side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_bit = F.xxhash64(*keys) > 0
    return (
        df.withColumn(_KEY_BIT, key_bit)
        .join(lookup_df.withColumn(_KEY_BIT, key_bit), [*keys, _KEY_BIT], how)
        .drop(_KEY_BIT)
    )


def flag_members(df: DataFrame, members_df: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows that match `members_df` on all of its columns. `members_df` must be distinct."""
    joined_df = lookup(
        df, members_df.withColumn(flag_col, F.lit(True)), members_df.columns
    )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def join_many(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a salted inner join for keys that may have many distinct rows on both sides.

    AQE sizes tasks by their input, but a many-to-many join is dominated by its output. Each key's
    rows are therefore hashed into shards and replicated once per shard of the other side. The shard
    pairs are spread over a fixed number of partitions that AQE does not coalesce.
    """
    sides = {"_left": left_df, "_right": right_df}
    shard_counts = [
        side_df.groupBy(*on).agg(F.ceil(F.count("*") / MATCHES_PER_SHARD).alias(name))
        for name, side_df in sides.items()
    ]
    shard_counts_df = shard_counts[0].join(shard_counts[1], list(on))
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return (
            lookup(sides[side], shard_counts_df, on, "inner")
            .withColumn(side, F.pmod(F.xxhash64(*sides[side].columns), side))
            .withColumn(other_side, F.expr(f"explode(sequence(0L, {other_side} - 1))"))
            .repartition(num_partitions, *on, *sides)
        )

    # Spark's size estimate ignores the replication, so force a sort-merge join over a broadcast.
    salted_right_df = salt_and_replicate("_right", "_left").hint("merge")
    return (
        salt_and_replicate("_left", "_right")
        .join(salted_right_df, [*on, *sides])
        .drop(*sides)
    )


def join_on_pattern(
    texts_df: DataFrame, text_col: str, patterns_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each text to the wildcard patterns it contains, avoiding a cross join.

    A pattern can only match a text that contains its first few literal characters. These are
    equi-joined to the text's n-grams, and only the resulting candidate pairs are tested.
    """
    anchor = F.regexp_extract(pattern_col, rf"[^_%\\]{{1,{_ANCHOR_LENGTH}}}", 0)
    ngrams = F.transform(
        F.sequence(F.lit(1), F.length(text_col) + 1),
        lambda pos: F.array(
            *[F.substring(text_col, pos, n + 1) for n in range(_ANCHOR_LENGTH)]
        ),
    )
    return (
        texts_df.withColumn("_anchor", F.explode(F.array_distinct(F.flatten(ngrams))))
        .join(patterns_df.withColumn("_anchor", anchor), "_anchor")
        .where(contains_pattern(text_col, pattern_col))
        .drop("_anchor")
    )
