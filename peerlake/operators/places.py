"""Conditional counts of preceding rows, without a separate sort for each count.

Rows are sorted once and assigned ordinals. Each condition is encoded as a bitmap, with one word
per 64 consecutive ordinals. The prefix sum runs over the words only, and each row is then joined
to its word.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.operators.timeline import fits_one_task, look_back, number_rows, total
from peerlake.sources.scratch import materialize, materialize_counted

ORDINAL = "_place"

# An ordinal's low bits hold the row index within its partition; the rest hold the partition ID.
_ROW_BITS = 33


def with_ordinals(df: DataFrame, order_col: str, distinct: bool = False) -> DataFrame:
    """Add an `ORDINAL` column that increases with `order_col`, with gaps only between partitions.

    Ordinals are nondeterministic, so the result must be materialized before it is reused. With
    `distinct`, rows are deduplicated in the same shuffle.
    """
    ranged_df = df.repartitionByRange(order_col)
    sorted_df = (ranged_df.distinct() if distinct else ranged_df).sortWithinPartitions(
        order_col
    )
    return sorted_df.withColumn(ORDINAL, F.monotonically_increasing_id())


def with_global_row_number(
    df: DataFrame, order_col: str, output_col: str, split: bool = True
) -> DataFrame:
    """Add a 1-based global row number. If `split` is False, it is computed in a single task."""
    if not split:
        return number_rows(df, [], [order_col], output_col, split=False)
    indexed_df = materialize(with_ordinals(df, order_col))
    partition_id = F.shiftright(ORDINAL, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in offsets)})"), partition_id
    )
    return indexed_df.withColumn(
        output_col, offset + F.col(ORDINAL) % (1 << _ROW_BITS)
    ).drop(ORDINAL)


def count_preceding(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add a count of matching rows with a lower `ORDINAL` for each condition. Scans `df` twice."""
    word_index = F.shiftright(ORDINAL, 6)
    bit = F.expr(f"shiftleft(1L, int({ORDINAL} & 63))")
    mask_cols = {name: f"_bits_{name}" for name in conditions}
    bitmap_df, count = materialize_counted(
        df.groupBy(word_index.alias("_word")).agg(
            *[
                F.bit_or(F.when(condition, bit).otherwise(0)).alias(mask_cols[name])
                for name, condition in conditions.items()
            ]
        )
    )
    aggs = {name: total(F.bit_count(mask_col)) for name, mask_col in mask_cols.items()}
    prefix_sums_df = look_back(
        bitmap_df, [], ["_word"], aggs, not fits_one_task(df.sparkSession, count)
    )
    lower_bits = F.expr(f"~shiftleft(-1L, int({ORDINAL} & 63))")
    counts = [
        (F.col(name) + F.bit_count(lower_bits.bitwiseAND(F.col(mask_col)))).alias(name)
        for name, mask_col in mask_cols.items()
    ]
    joined_df = df.withColumn("_word", word_index).join(prefix_sums_df, "_word", "left")
    return joined_df.select(*df.columns, *counts)
