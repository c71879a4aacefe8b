"""Record reviews, gradings and XP awards from plain arguments.

Unlike a request, a call has no sequence number or date. The store numbers calls consecutively from
1 and stamps new checks with today's date. Validation follows the rules of `apply_requests`. Calls
are logged separately, so their sequence numbers never collide with those of a request feed.

The first single call optimizes the table layouts for lookups. Later calls read only a few pages of
each table and write only their own rows.
"""

from datetime import date, time

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from peerlake.functions.clock import day_or_today, seconds_since_midnight
from peerlake.operators.places import with_global_row_number
from peerlake.operators.timeline import fits_one_task
from peerlake.schema import get_ddl
from peerlake.sources.scratch import materialize_counted, temporary_tables
from peerlake.sources.store import Append, Store
from peerlake.sources.tables import empty_table, literal_table
from peerlake.writes.batch import AWARD, GRADING, REVIEW
from peerlake.writes.gradings import GradingTarget
from peerlake.writes.requests import (
    REQUEST_LOOKUPS,
    evaluate_requests,
    get_rejected_requests,
)

CALL_LOG = "call_log"
REJECTED_CALLS = "rejected_calls"

_CALL_COUNT_MARK = "calls"


def submit_calls(
    store: Store,
    calls: DataFrame,
    order_col: str,
    today: date | None = None,
    target: GradingTarget = GradingTarget.LAST_REVIEWED,
) -> DataFrame:
    """Apply calls ordered by `order_col` in a single commit and return their log rows.

    Each call has a `kind` and the request columns used by that kind. Calls are not deduplicated:
    identical rows are separate calls. Rejected calls are also written to `rejected_calls`.
    """
    spark, snapshot = store.spark, store.snapshot()
    last_call_no = snapshot.marks.get(_CALL_COUNT_MARK, 0)
    empty_df = empty_table(spark, get_ddl("requests"))
    with temporary_tables(spark):
        calls, count = materialize_counted(calls)
        numbered = with_global_row_number(
            calls, order_col, "_number", not fits_one_task(spark, count)
        )
        generated_cols = {
            "seq": F.col("_number") + last_call_no,
            "request_date": day_or_today(today),
        }
        requests = empty_df.unionByName(
            numbered.withColumns(generated_cols), allowMissingColumns=True
        )
        changes, log = evaluate_requests(
            snapshot, requests.to(empty_df.schema), target, is_gapless=True
        )
        log = log.withColumnsRenamed({"seq": "call_no", "request_date": "call_date"})
        changes |= {
            CALL_LOG: Append(log),
            REJECTED_CALLS: Append(get_rejected_requests(log)),
        }
        committed = snapshot.commit(changes, {_CALL_COUNT_MARK: last_call_no + count})
    return committed.not_shared_with(snapshot, CALL_LOG).where(
        F.col("call_no") > last_call_no
    )


def record_review(
    store: Store,
    peer: str,
    reviewer: str,
    task: str,
    state: str,
    at: time,
    today: date | None = None,
) -> Row:
    """Open or close a review and return its log row, including `outcome` and `applied_check_id`."""
    event = {
        "peer": peer,
        "task": task,
        "state": state,
        "time_s": seconds_since_midnight(at),
    }
    return _submit_call(store, today, kind=REVIEW, checking_peer=reviewer, **event)


def record_grading(
    store: Store, peer: str, task: str, state: str, at: time, today: date | None = None
) -> Row:
    """Record one automatic grading event and return its log row."""
    event = {
        "peer": peer,
        "task": task,
        "state": state,
        "time_s": seconds_since_midnight(at),
    }
    return _submit_call(store, today, kind=GRADING, **event)


def award_xp(
    store: Store, check_id: int, amount: int, today: date | None = None
) -> Row:
    """Award XP for one check and return the log row."""
    return _submit_call(store, today, kind=AWARD, check_id=check_id, xp_amount=amount)


def _submit_call(store: Store, today: date | None, **fields: str | int) -> Row:
    store.snapshot().laid_out(REQUEST_LOOKUPS)
    call = literal_table(store.spark, [fields], get_ddl("requests"))
    return submit_calls(store, call, "kind", today).first()
