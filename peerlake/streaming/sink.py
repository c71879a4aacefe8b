"""Exactly-once sink that commits streaming micro-batches to a store."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerlake.sources import files
from peerlake.sources.scratch import temporary_tables
from peerlake.sources.store import Change, Lookup, Snapshot, Store


def stream_into_store(
    stream: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[Snapshot, DataFrame], Mapping[str, Change]],
    interval: str | None = None,
    lookups: Sequence[Lookup] = (),
) -> StreamingQuery:
    """Start a query that commits `build_changes(snapshot, batch)` for every micro-batch.

    The batch id is committed with the changes, so batches replayed after a restart are detected.
    The checkpoint is kept in the store under the stream's `name`. With an `interval` such as
    "1 minute", the query keeps running; otherwise it stops after processing the available data.
    Table layouts are maintained for the `lookups` that `build_changes` performs.
    """
    mark_key = f"stream/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot()
        if batch_id <= snapshot.marks.get(mark_key, -1):
            # Already committed, but the batch must still be consumed to update the query's state.
            batch.write.format("noop").mode("append").save()
            return
        snapshot = snapshot.laid_out(lookups)
        snapshot.commit(build_changes(snapshot, batch), {mark_key: batch_id})

    return for_each_batch(stream, store, name, commit_batch, interval)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its id, at least once."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(store.spark):
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join(store.root, "_streams", name))
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
