"""Batch preprocessing upstream of a stateful streaming query.

A stream-static join scans the whole static table for every micro-batch. Batch code can look up just
the batch's keys, but can't keep state. The job is therefore split into two queries connected by a
journal: a directory to which each batch's result is written exactly once.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerlake.sources import files
from peerlake.sources.store import Store
from peerlake.streaming.sink import for_each_batch

_POLL_SECONDS = 1


class QueryChain(NamedTuple):
    """Streaming queries managed as one, where each reads the previous query's output."""

    queries: list[StreamingQuery]

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait until any query terminates or fails, then stop the others."""
        try:
            while not any(
                query.awaitTermination(_POLL_SECONDS) for query in self.queries
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


RunningQuery = StreamingQuery | QueryChain


def stream_through_journal(
    stream: DataFrame,
    store: Store,
    name: str,
    preprocess: Callable[[DataFrame], DataFrame],
    ddl: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    interval: str | None = None,
) -> QueryChain:
    """Apply `preprocess` to each batch, and stream the results (schema `ddl`) to `start_query`.

    Each entry is written under a temporary name and then renamed by batch id, so a batch that Spark
    replays after a restart is skipped. Without an `interval`, the journal catches up first.
    """
    journal = files.Folder(store.spark, files.join(store.root, "_journals", name))

    def write_entry(batch: DataFrame, batch_id: int) -> None:
        entry_name = f"batch-{batch_id:010d}"
        temp_name = files.unique_name("_draft")
        if not journal.has(entry_name):
            preprocess(batch).write.parquet(files.join(journal.path, temp_name))
            journal.move(temp_name, entry_name)

    journal_query = for_each_batch(stream, store, name, write_entry, interval)
    entries = store.spark.readStream.schema(ddl).parquet(
        files.join(journal.path, "batch-*")
    )
    try:
        if interval:
            return QueryChain([journal_query, start_query(entries)])
        journal_query.awaitTermination()
        return QueryChain([start_query(entries)])
    except BaseException:
        journal_query.stop()
        raise
