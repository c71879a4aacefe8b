"""Apply review, grading and XP requests to a store as if they were processed sequentially.

Gradings depend on reviews, and awards depend on both, but never the reverse. Each kind is therefore
validated in bulk, in that order, and each request sees the accepted events of earlier kinds as of
its own `seq`.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.states import is_start
from peerlake.operators.places import ORDINAL
from peerlake.operators.sizing import materialize_coalesced, coalesce_if_small
from peerlake.operators.timeline import fits_one_task
from peerlake.parallel import together
from peerlake.schema import TABLES
from peerlake.school import School
from peerlake.sources.layouts import KeySet
from peerlake.sources.scratch import materialize_with, temporary_tables
from peerlake.sources.store import Append, Change, Lookup, Snapshot, Store
from peerlake.sources.tables import empty_table
from peerlake.writes.awards import validate_awards
from peerlake.writes.batch import (
    AWARD,
    GRADING,
    INVALID,
    REVIEW,
    TARGET_TABLES,
    RequestBatch,
    is_accepted,
)
from peerlake.writes.gradings import GradingTarget, validate_gradings
from peerlake.writes.history import (
    EVENT_DDL,
    HISTORY_LOOKUPS,
    ORPHAN_EVENTS,
    History,
    lookup_events,
    lookup_checks,
)
from peerlake.writes.ledger import PAIR_KEY, build_ledger_upsert
from peerlake.writes.open_work import OPEN_WORK, build_open_work_change
from peerlake.writes.reviews import validate_reviews

REQUEST_LOG = "request_log"
REJECTED_REQUESTS = "rejected_requests"

# Lookups needed to validate a request batch, in addition to reading the tasks table.
REQUEST_LOOKUPS: list[Lookup] = [
    *HISTORY_LOOKUPS,
    ("checks", ["peer", "task"]),
    ("peers", ["nickname"]),
    ("transferred_points", PAIR_KEY),
]

# Tables in which each kind of request allocates new ids.
_AFFECTED_TABLES = {
    REVIEW: ["checks", "p2p", "transferred_points"],
    GRADING: ["verter"],
    AWARD: ["xp"],
}


class RequestRejectedError(ValueError):
    """Raised when a request fails validation in strict mode. The store is left unchanged."""


def apply_requests(
    store: Store,
    requests: DataFrame,
    target: GradingTarget = GradingTarget.LAST_REVIEWED,
    strict: bool = False,
) -> Snapshot:
    """Apply requests in `seq` order, updating all affected tables in a single commit.

    Every outcome is written to `request_log`, and rejected requests also to `rejected_requests`.
    Any `seq` that is already logged is skipped, so reruns are idempotent. With `strict`, the first
    rejection raises `RequestRejectedError` instead.
    """
    snapshot = store.snapshot()
    with temporary_tables(store.spark):
        changes = request_changes(snapshot, requests, target)
        if strict and (
            rejection := changes[REJECTED_REQUESTS].rows.orderBy("seq").first()
        ):
            raise RequestRejectedError(f"request {rejection.seq}: {rejection.reason}")
        return snapshot.commit(changes)


def request_changes(
    snapshot: Snapshot,
    requests: DataFrame,
    target: GradingTarget = GradingTarget.LAST_REVIEWED,
) -> dict[str, Change]:
    """Return the table changes for requests not yet logged in `snapshot`."""
    changes, log = evaluate_requests(
        snapshot, filter_unlogged_requests(snapshot, requests, [REQUEST_LOG]), target
    )
    return changes | {
        REQUEST_LOG: Append(log),
        REJECTED_REQUESTS: Append(get_rejected_requests(log)),
    }


def evaluate_requests(
    snapshot: Snapshot,
    requests: DataFrame,
    target: GradingTarget,
    is_gapless: bool = False,
) -> tuple[dict[str, Change], DataFrame]:
    """Deduplicate and validate requests, returning the table changes and a log of outcomes."""
    spark = snapshot.store.spark
    batch = RequestBatch.of(spark, requests, is_gapless)
    if not batch.kinds:
        return {}, _build_request_log(batch, {})
    affected_tables = [name for kind in batch.kinds for name in _AFFECTED_TABLES[kind]]
    stored_max_ids, history, school = together(
        spark,
        lambda: snapshot.highest_ids(affected_tables),
        lambda: _load_history(batch, snapshot),
        lambda: _filter_to_referenced_peers(batch, snapshot),
    )
    max_ids = {name: max_id or 0 for name, max_id in stored_max_ids.items()}

    validated, start_changes = {}, {}
    validate_remaining = partial(
        _validate_gradings_and_awards, batch, school, history, max_ids, target
    )
    if REVIEW in batch.kinds:
        validated[REVIEW] = materialize_coalesced(
            validate_reviews(batch, school, history, max_ids)
        )
        reviews = _build_inserted_rows(validated[REVIEW])
        gradings_and_awards, start_changes = together(
            spark,
            lambda: validate_remaining(reviews),
            lambda: _build_start_changes(snapshot, reviews, max_ids, batch.is_large),
        )
    else:
        gradings_and_awards = validate_remaining(
            empty_table(spark, f"seq bigint, {EVENT_DDL}")
        )
    validated |= gradings_and_awards

    inserts = {
        TARGET_TABLES[kind]: _build_inserted_rows(rows)
        for kind, rows in validated.items()
    }
    changes = {
        name: Append(rows.select(TABLES[name].columns))
        for name, rows in inserts.items()
    }
    changes |= start_changes
    if OPEN_WORK in snapshot.tables:
        changes[OPEN_WORK] = build_open_work_change(
            snapshot, history, changes, batch.is_large
        )
    return changes, _build_request_log(batch, validated)


def get_rejected_requests(log: DataFrame) -> DataFrame:
    """Return the rejected requests in a log, with their `reason`."""
    rejected = log.where(~is_accepted()).drop("applied_check_id", "row_id")
    return rejected.withColumnRenamed("outcome", "reason")


def filter_unlogged_requests(
    snapshot: Snapshot, requests: DataFrame, log_tables: Sequence[str]
) -> DataFrame:
    """Return requests whose `seq` is in none of `log_tables`, reading the logs by key lookup only."""
    spark = snapshot.store.spark
    if existing_logs := [name for name in log_tables if name in snapshot.tables]:
        requests, count = materialize_with(requests, F.count("*"), spark)
        requests = coalesce_if_small(requests, count)
        seq_keys = KeySet(requests.select("seq"), not fits_one_task(spark, count))
        for name in existing_logs:
            requests = requests.join(
                snapshot.matching(name, seq_keys), "seq", "left_anti"
            )
    return requests


def _load_history(batch: RequestBatch, snapshot: Snapshot) -> History:
    """Load check history by (peer, task) for reviews and gradings, and by check id for awards."""
    key_dfs = []
    if batch.kinds - {AWARD}:
        events = batch.rows.where(F.col("kind").isin(REVIEW, GRADING))
        key_dfs.append(events.select("peer", "task"))
    if AWARD in batch.kinds:
        key_dfs.append(batch.of_kind(AWARD).selectExpr("check_id AS id"))
    checks = lookup_checks(snapshot, *key_dfs, is_large=batch.is_large)
    return History.of(snapshot, checks, batch.is_large)


def _filter_to_referenced_peers(batch: RequestBatch, snapshot: Snapshot) -> School:
    """Return the school, filtering `peers` to those in the batch's reviews if it has any."""
    if REVIEW not in batch.kinds:
        return snapshot.school
    nicknames = batch.of_kind(REVIEW).selectExpr(
        "explode(array(peer, checking_peer)) AS nickname"
    )
    peers = snapshot.matching("peers", KeySet(nicknames.distinct(), batch.is_large))
    return snapshot.school.with_tables(peers=materialize_coalesced(peers))


def _validate_gradings_and_awards(
    batch: RequestBatch,
    school: School,
    history: History,
    max_ids: Mapping[str, int],
    target: GradingTarget,
    added_events: DataFrame,
) -> dict[str, DataFrame]:
    """Return gradings and awards keyed by kind, with `outcome`, `row_id` and `applied_check_id`."""
    validated = {}
    if GRADING in batch.kinds:
        gradings = validate_gradings(
            batch, history, added_events, max_ids["verter"], target
        )
        validated[GRADING] = materialize_coalesced(gradings)
        added_events = added_events.unionByName(
            _build_inserted_rows(validated[GRADING]), allowMissingColumns=True
        )
    if AWARD in batch.kinds:
        awards = validate_awards(
            batch.of_kind(AWARD),
            history,
            school.tasks,
            added_events=added_events if batch.kinds - {AWARD} else None,
            split=batch.has_hot_subject,
        ).withColumn("applied_check_id", F.when(is_accepted(), F.col("check_id")))
        numbered = batch.number(awards, row_id=(is_accepted(), max_ids["xp"]))
        validated[AWARD] = materialize_coalesced(numbered)
    return validated


def _build_inserted_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted requests, mapped to their target table's column names."""
    return validated.where(is_accepted()).withColumns(
        {
            "id": F.col("row_id"),
            "check_id": F.col("applied_check_id"),
            "is_review": F.col("kind") == REVIEW,
        }
    )


def _build_start_changes(
    snapshot: Snapshot, reviews: DataFrame, max_ids: Mapping[str, int], is_large: bool
) -> dict[str, Change]:
    """Build the changes that create a check and pay the reviewer a point per accepted Start."""
    starts = reviews.where(is_start())
    payments = starts.withColumnRenamed("peer", "checked_peer")
    ledger = snapshot.matching(
        "transferred_points", KeySet(payments.select(PAIR_KEY), is_large)
    )
    orphans = lookup_events(snapshot, KeySet(starts.select("check_id"), is_large))
    return {
        "checks": Append(
            starts.selectExpr("check_id AS id", "peer", "task", "check_date")
        ),
        "transferred_points": build_ledger_upsert(
            ledger, payments, max_ids["transferred_points"], is_large
        ),
        ORPHAN_EVENTS: Append(orphans.select("is_review", "id")),
    }


def _build_request_log(
    batch: RequestBatch, validated: Mapping[str, DataFrame]
) -> DataFrame:
    is_known_kind = F.col("kind").isin(*TARGET_TABLES).eqNullSafe(True)
    unknown_requests = batch.rows.where(~is_known_kind).drop(ORDINAL)
    log = unknown_requests.selectExpr(
        "*",
        f"'{INVALID}' AS outcome",
        "bigint(NULL) AS applied_check_id",
        "bigint(NULL) AS row_id",
    )
    for rows in validated.values():
        log = log.union(rows.select(log.columns))
    return log
