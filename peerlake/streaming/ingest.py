"""Streaming ingestion with the same validation rules as the batch writes.

Every function starts a query as described in `stream_into_store`. Requests and awards are validated
using key lookups, so the cost of a batch scales with its own size rather than the store's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlake.imports.quarantine import load_table_lines
from peerlake.operators.sizing import materialize_coalesced
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Append, Change, Snapshot, Store
from peerlake.streaming.sink import stream_into_store
from peerlake.writes.awards import validate_awards
from peerlake.writes.batch import AWARD, is_accepted
from peerlake.writes.history import HISTORY_LOOKUPS, History, lookup_checks
from peerlake.writes.requests import (
    REQUEST_LOG,
    REQUEST_LOOKUPS,
    filter_unlogged_requests,
    request_changes,
)

ACCEPTED_AWARDS = "accepted_awards"
REJECTED_AWARDS = "rejected_awards"


def stream_requests(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply requests as they arrive, validating each batch against the current snapshot.

    Requests are deduplicated against the request log, however late a duplicate arrives.
    """
    lookups = [*REQUEST_LOOKUPS, (REQUEST_LOG, ["seq"])]
    return stream_into_store(
        requests, store, "requests", request_changes, interval, lookups
    )


def stream_xp(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Route XP requests to `accepted_awards` or `rejected_awards`, once per `seq`.

    Requests are deduplicated against those two tables, so the stream itself is stateless.
    """
    awards = requests.where(F.col("kind") == AWARD).select(
        "seq", "check_id", "xp_amount"
    )
    output_tables = [ACCEPTED_AWARDS, REJECTED_AWARDS]

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        batch = filter_unlogged_requests(snapshot, batch, output_tables).distinct()
        batch = materialize_coalesced(batch, spark=store.spark)
        history = History.of(
            snapshot, lookup_checks(snapshot, batch.selectExpr("check_id AS id"))
        )
        validated = materialize(
            validate_awards(batch, history, snapshot.school.tasks).selectExpr(
                *batch.columns, "check_peer AS peer", "outcome"
            )
        )
        return {
            ACCEPTED_AWARDS: Append(validated.where(is_accepted())),
            REJECTED_AWARDS: Append(validated.where(~is_accepted())),
        }

    lookups = [*HISTORY_LOOKUPS, *((name, ["seq"]) for name in output_tables)]
    return stream_into_store(awards, store, "awards", build_changes, interval, lookups)


def stream_badge_files(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load valid lines from incoming badge files into `time_tracking`, and quarantine the rest."""

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        return load_table_lines(snapshot.school, batch, "time_tracking")

    return stream_into_store(lines, store, "badge_files", build_changes, interval)
