"""Running aggregates over ordered rows, for groups of any size.

A standard window processes each group in one task. Groups too large for that are range-partitioned
by (keys, order) into equal slices instead. Each slice evaluates its own window, then merges in the
carryover that its first group accumulated in earlier slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from peerlake.sources.scratch import materialize

# Groups of up to this many rows are never split.
TASK_ROWS_SETTING = "spark.peerlake.taskRows"
DEFAULT_TASK_ROWS = 100_000

_BUCKETS_PER_PARTITION = 16

# Which groups to split into slices: all, none, or those matching a predicate. Exclude a group only
# after checking its size with `in_hot_group` or `fits_one_task`.
Split = bool | Column


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` that ignores nulls and can be computed per slice, then merged."""

    value: Column
    running: Callable[[Column], Column]
    per_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def latest(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        running=lambda v: F.last(v, ignorenulls=True),
        per_slice=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        merge=lambda earlier, later: F.coalesce(later, earlier),
    )


def highest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def lowest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), F.least)


def total(value: Column) -> RunningAggregate:
    """Build a running sum of a numeric column, or a running count of a condition, starting at 0."""
    return RunningAggregate(
        value.cast("bigint"),
        running=F.sum,
        per_slice=lambda v, _: F.sum(v),
        merge=lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    return row_count <= int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def in_hot_group(df: DataFrame, keys: Sequence[str | Column]) -> Split:
    """Return a predicate covering every skewed group in `df`, or False if no skew is detected.

    A group is skewed if it exceeds both the average shuffle partition size and the per-task row
    limit. Rows are counted per hash bucket of the keys, which gives an upper bound on each group's
    size and keeps the shuffle small regardless of key cardinality.
    """
    spark = df.sparkSession
    num_partitions = _shuffle_partitions(spark)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    sizes = dict(df.groupBy(bucket).count().collect())
    avg_partition_size = sum(sizes.values()) / num_partitions
    skewed_buckets = [
        n
        for n, size in sizes.items()
        if size > avg_partition_size and not fits_one_task(spark, size)
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else False


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
    split: Split = True,
) -> DataFrame:
    """Add a column for each aggregate in `folds`, computed over the group's preceding rows.

    `order` is ascending and must be unique within a group. `split` does not affect the result.
    """
    if isinstance(split, Column):
        unsplit_df = look_back(df.where(~split), keys, order, folds, split=False)
        return unsplit_df.union(
            look_back(df.where(split), keys, order, folds, split=True)
        )
    if split:
        return _running_aggregates_by_slice(df, keys, order, folds)
    return _apply_running_aggregates(
        df, _rows_before(keys, order), folds, lambda _: F.lit(None)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    split: Split = True,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = look_back(df, keys, order, {output_col: total(F.lit(1))}, split)
    return counted_df.withColumn(output_col, F.col(output_col) + 1)


def _rows_before(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_running_aggregates(
    df: DataFrame,
    window: WindowSpec,
    folds: Mapping[str, RunningAggregate],
    get_carryover: Callable[[str], Column],
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.merge(get_carryover(name), agg.running(agg.value).over(window))
            for name, agg in folds.items()
        }
    )


def _running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    num_slices = _shuffle_partitions(df.sparkSession)
    ranged_df = df.repartitionByRange(num_slices, *keys, *order)
    # Range boundaries are nondeterministic, so materialize the slices before reusing them.
    sliced_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    # Struct comparison is null-safe. The first field yields a single group when `keys` is empty.
    group_key = F.struct(F.isnotnull("_slice").alias("_any"), *keys)
    carryover_df = _compute_slice_carryover(
        sliced_df.withColumn("_group", group_key), order, folds
    )
    joined_df = (
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumn("_group", group_key)
        .join(F.broadcast(carryover_df), ["_slice", "_group"], "left")
    )
    window = _rows_before([*keys, "_slice"], order)
    return _apply_running_aggregates(
        joined_df, window, folds, F.col("_carried").getField
    ).select(*df.columns, *folds)


def _compute_slice_carryover(
    sliced_df: DataFrame, order: Sequence[str], folds: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate earlier slices for each slice's first and last group (up to two rows per slice)."""
    boundary_groups_df = (
        sliced_df.groupBy("_slice")
        .agg(F.array(F.min("_group"), F.max("_group")).alias("ends"))
        .select("_slice", F.explode("ends").alias("_group"))
    )
    sort_key = F.struct(*order)
    partial_aggs_df = (
        sliced_df.join(
            F.broadcast(boundary_groups_df), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(
            *[
                agg.per_slice(agg.value, sort_key).alias(name)
                for name, agg in folds.items()
            ]
        )
    )
    window = _rows_before(["_group"], ["_slice"])
    carryover = [
        agg.running(F.col(name)).over(window).alias(name) for name, agg in folds.items()
    ]
    return partial_aggs_df.select(
        "_slice", "_group", F.struct(*carryover).alias("_carried")
    )
