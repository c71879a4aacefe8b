"""Queries that apply the `requests` feed to a working copy and return the write results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.jobs import ledger_repair
from peerlake.operators.joins import lookup
from peerlake.plans.defaults import working_copy
from peerlake.reports.outcomes import get_keyed_checks
from peerlake.sources.store import Snapshot, open_school
from peerlake.sources.tables import read_table
from peerlake.writes import calls, ids, requests
from peerlake.writes.batch import AWARD, GRADING, REVIEW
from peerlake.writes.gradings import GradingTarget
from peerlake.writes.ledger import label_merge_results


def _apply_requests(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    kind: str | None = None,
    target: GradingTarget = GradingTarget.LAST_REVIEWED,
) -> Snapshot:
    requests_df = read_table(spark, data_dir, "requests")
    filtered_df = requests_df.where(F.col("kind") == kind) if kind else requests_df
    return requests.apply_requests(
        working_copy(spark, data_dir, store), filtered_df, target
    )


def _get_request_log(snapshot: Snapshot, kind: str) -> DataFrame:
    return snapshot.table(requests.REQUEST_LOG).where(F.col("kind") == kind)


def _get_outcomes(snapshot: Snapshot, kind: str) -> DataFrame:
    return _get_request_log(snapshot, kind).selectExpr(
        "seq", "outcome", "applied_check_id AS check_id"
    )


def apply_requests(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Apply review, grading and XP requests as if they were processed sequentially."""
    log = _apply_requests(spark, data_dir, store).table(requests.REQUEST_LOG)
    return log.selectExpr("seq", "kind", "outcome", "applied_check_id AS check_id")


def record_reviews(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Open and close peer reviews. Each accepted Start event creates a check."""
    return _get_outcomes(_apply_requests(spark, data_dir, store, REVIEW), REVIEW)


def record_gradings(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Attach grader events to the most recently reviewed check for the same peer and task."""
    return _get_outcomes(_apply_requests(spark, data_dir, store, GRADING), GRADING)


def record_gradings_latest_pass(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Attach grader events to the check with the latest successful review by event time."""
    return _get_outcomes(
        _apply_requests(spark, data_dir, store, GRADING, GradingTarget.LATEST_PASS),
        GRADING,
    )


def admit_xp(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Accept XP awards only for successful checks and within the task's maximum XP."""
    log = _get_request_log(_apply_requests(spark, data_dir, store, AWARD), AWARD)
    return log.select("seq", "check_id", "xp_amount", "outcome")


def apply_point_transfers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Transfer one point per newly started review and return this run's ledger merge results."""
    before = working_copy(spark, data_dir, store).snapshot()
    after = _apply_requests(spark, data_dir, before.store.root, REVIEW)
    return label_merge_results(
        before.school.transferred_points, after.school.transferred_points
    )


def repair_ledger(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Reconcile the ledger to one row per pair and one point per started review; list all rows."""
    return ledger_repair.repair_ledger(working_copy(spark, data_dir, store))


def submit_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 1, 15),
    second_day: date = date(2025, 1, 31),
) -> DataFrame:
    """Submit requests dated up to `first_day` as calls on that day and the rest on `second_day`."""
    store = working_copy(spark, data_dir)
    requests_df = read_table(spark, data_dir, "requests")
    in_first_batch = F.col("request_date") <= first_day
    for run_date, predicate in (
        (first_day, in_first_batch),
        (second_day, ~in_first_batch),
    ):
        calls.submit_calls(store, requests_df.where(predicate), "seq", run_date)
    snapshot = store.snapshot()
    log = snapshot.table(calls.CALL_LOG).selectExpr(
        "call_no", "kind", "outcome", "applied_check_id AS check_id"
    )
    return lookup(log, get_keyed_checks(snapshot.school), "check_id").select(
        *log.columns, "check_date"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to requests in arrival order, after the target table's maximum ID."""
    return ids.assign_ids(
        open_school(spark, data_dir), read_table(spark, data_dir, "requests")
    )
