"""Streaming aggregates that accept out-of-order rows and never drop late data.

The aggregates cover all time, so these streams have no watermark. Each micro-batch writes only the
rows it changes. Every function starts a query as described in `stream_into_store`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlake.functions.states import is_start
from peerlake.operators.sizing import materialize_coalesced
from peerlake.reports.outcomes import aggregate_event_outcomes
from peerlake.reports.points import get_review_payments
from peerlake.reports.presence import campus_presence
from peerlake.reports.progress import daily_leaders, count_daily_task_checks
from peerlake.session import default_settings
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Change, Snapshot, Store, Upsert
from peerlake.streaming.journal import QueryChain, stream_through_journal
from peerlake.streaming.sink import stream_into_store
from peerlake.writes.history import lookup_checks
from peerlake.writes.ledger import PAIR_KEY

CAMPUS_PRESENCE = "campus_presence"
CHECK_OUTCOMES = "check_outcomes"
DAILY_LEADERS = "daily_leaders"
LIVE_LEDGER = "live_ledger"

_PAYMENTS_DDL = "checking_peer string, checked_peer string, points_amount bigint, last_check_date date"
# Keep state on local disk with bounded memory usage, and checkpoint only each batch's changes.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _upsert_stream(
    aggregate: DataFrame,
    store: Store,
    table: str,
    key: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    return stream_into_store(
        aggregate,
        store,
        table,
        lambda _, updates: {table: Upsert(updates, key)},
        interval,
    )


def stream_campus_presence(
    store: Store, swipes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `campus_presence`: whether each peer is on campus, based on their latest swipe."""
    return _upsert_stream(
        campus_presence(swipes), store, CAMPUS_PRESENCE, ["peer"], interval
    )


def stream_check_outcomes(
    store: Store, p2p: DataFrame, verter: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `check_outcomes` from the review and grading event streams.

    The streams are unioned rather than joined, so a grading may arrive before its review.
    """
    outcomes = aggregate_event_outcomes(p2p, verter)
    return _upsert_stream(outcomes, store, CHECK_OUTCOMES, ["check_id"], interval)


def stream_top_task_per_day(
    store: Store, checks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_leaders`, updating past days when checks arrive late.

    Counts only increase, so only a day's previous leaders and its updated counts need ranking.
    """

    def build_changes(snapshot: Snapshot, updates: DataFrame) -> dict[str, Change]:
        updates = materialize(updates, spark=store.spark)
        candidates = updates.unionByName(
            snapshot.touched_by(DAILY_LEADERS, updates, ["check_date"])
        )
        return {DAILY_LEADERS: Upsert(daily_leaders(candidates), ["check_date"])}

    return stream_into_store(
        count_daily_task_checks(checks), store, DAILY_LEADERS, build_changes, interval
    )


def stream_ledger(
    store: Store, p2p: DataFrame, interval: str | None = None
) -> QueryChain:
    """Maintain `live_ledger`, adding one point per review Start whose check is in the store.

    The first query looks up each batch's checks, including any added since the previous batch, and
    journals the payments. The second aggregates them in Spark's state store (RocksDB unless the
    session configures another provider). No batch scans all checks or reads the stored ledger.
    """

    def aggregate_payments(payments: DataFrame) -> DataFrame:
        return payments.groupBy(PAIR_KEY).agg(
            F.sum("points_amount").alias("points_amount"),
            F.max("last_check_date").alias("last_check_date"),
        )

    def compute_batch_payments(starts: DataFrame) -> DataFrame:
        snapshot = store.snapshot()
        starts = materialize_coalesced(starts, spark=store.spark)
        checks = lookup_checks(snapshot, starts.selectExpr("check_id AS id"))
        payments = get_review_payments(
            snapshot.school.with_tables(p2p=starts, checks=checks)
        )
        payments = payments.selectExpr(
            *PAIR_KEY, "1L AS points_amount", "check_date AS last_check_date"
        )
        return aggregate_payments(payments)

    def start_ledger_query(payments: DataFrame) -> StreamingQuery:
        with default_settings(store.spark, _ROCKSDB_SETTINGS):
            return _upsert_stream(
                aggregate_payments(payments), store, LIVE_LEDGER, PAIR_KEY, interval
            )

    store.snapshot().laid_out([("checks", ["id"])])
    starts = p2p.where(is_start())
    return stream_through_journal(
        starts,
        store,
        "payments",
        compute_batch_payments,
        _PAYMENTS_DDL,
        start_ledger_query,
        interval,
    )
