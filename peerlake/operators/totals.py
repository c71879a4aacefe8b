"""Incremental maintenance of aggregate tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame


def merge_totals(
    existing_df: DataFrame,
    increments_df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge `increments_df` into `existing_df`, the current totals for the affected keys.

    `agg_funcs` maps each measure to the aggregate function that merges it, such as `sum` or `max`.
    """
    return (
        existing_df.unionByName(increments_df)
        .groupBy(*keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .select(increments_df.columns)
    )
