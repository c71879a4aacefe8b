"""Streaming from inbox directories, and backfilling a stream from existing tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators.batches import split_by_range
from peerlake.parallel import in_parallel
from peerlake.schema import get_ddl
from peerlake.sources import files
from peerlake.sources.scratch import scratch_path, temporary_tables
from peerlake.streaming.journal import RunningQuery


def read_inbox(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the named table or feed's schema."""
    reader = spark.readStream.schema(get_ddl(name))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(str(folder))


def backfill(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    start_query: Callable[..., RunningQuery],
    num_batches: int,
) -> None:
    """Replay `tables`, keyed by name, through a streaming job, ordered by their first column.

    `start_query` takes one stream per table, and its query must terminate once caught up. It is
    restarted after each batch has been fully written, and resumes from its checkpoint.
    """
    with temporary_tables(spark):
        root = scratch_path(spark, "inbox")
        inboxes = {name: files.join(root, name) for name in tables}
        table_batches = in_parallel(
            spark,
            lambda df: split_by_range(df, df.columns[0], num_batches),
            tables.values(),
        )
        for batch_dfs in zip(*table_batches):
            for df, inbox in zip(batch_dfs, inboxes.values()):
                df.write.mode("append").parquet(inbox)
            streams = [
                read_inbox(spark, inbox, name) for name, inbox in inboxes.items()
            ]
            start_query(*streams).awaitTermination()
