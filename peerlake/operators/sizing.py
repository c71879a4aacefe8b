"""Partition sizing for intermediate tables, based on actual row counts.

Adaptive query execution coalesces a small table's partitions only after shuffling them, so each
aggregation and window still runs as a separate job. A single-partition table needs no shuffle for
either. Larger tables keep their partitioning, and the choice never affects results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.operators.timeline import fits_one_task
from peerlake.sources.scratch import materialize_with


def coalesce_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow, materialized table to one partition if `row_count` fits in one task."""
    return df.coalesce(1) if fits_one_task(df.sparkSession, row_count) else df


def materialize_coalesced(
    df: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize `df` and apply `coalesce_if_small` using the row count from the write."""
    return coalesce_if_small(*materialize_with(df, F.count("*"), spark))
