"""Queries that run full tables through an incremental job and return the resulting tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerlake.imports.channels import VALID_LINES, STREAM, Channel
from peerlake.jobs.badge_loads import DAILY_ATTENDANCE, merge_badge_load
from peerlake.operators.batches import split_by_range
from peerlake.plans.defaults import working_copy
from peerlake.schema import TABLES
from peerlake.sources.store import Snapshot
from peerlake.sources.tables import read_table
from peerlake.streaming import ingest, views
from peerlake.streaming.inbox import backfill
from peerlake.streaming.journal import RunningQuery
from peerlake.writes import open_work
from peerlake.writes.requests import REQUEST_LOG, REQUEST_LOOKUPS, apply_requests

STREAM_BATCHES = 3


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., RunningQuery],
    *table_names: str
) -> Snapshot:
    store = working_copy(spark, data_dir)
    school = store.snapshot().school
    tables = {
        name: (
            school.table(name) if name in TABLES else read_table(spark, data_dir, name)
        )
        for name in table_names
    }
    backfill(spark, tables, partial(job, store), STREAM_BATCHES)
    return store.snapshot()


def merge_late_badges(
    spark: SparkSession, data_dir: str, *, loads: int = 4
) -> DataFrame:
    """Build the daily attendance table by merging incremental loads of badge swipes."""
    store = working_copy(spark, data_dir)
    for index, swipes in enumerate(
        split_by_range(store.table("time_tracking"), "id", loads)
    ):
        merge_badge_load(store, swipes, load_id=str(index))
    return store.table(DAILY_ATTENDANCE)


def track_open_work(
    spark: SparkSession, data_dir: str, *, batches: int = 3, store: str | None = None
) -> DataFrame:
    """Track pending reviews, gradings and awards while applying requests in batches."""
    working_store = working_copy(spark, data_dir, store)
    open_work.track_open_work(working_store).laid_out(REQUEST_LOOKUPS)
    for batch_df in split_by_range(
        read_table(spark, data_dir, "requests"), "seq", batches
    ):
        apply_requests(working_store, batch_df)
    return open_work.unfinished_work(working_store)


def stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply review, grading and XP requests as they arrive."""
    log = _run_backfill(spark, data_dir, ingest.stream_requests, "requests").table(
        REQUEST_LOG
    )
    return log.selectExpr("seq", "outcome", "applied_check_id AS check_id", "row_id")


def stream_xp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of XP awards and return both accepted and rejected records."""
    snapshot = _run_backfill(spark, data_dir, ingest.stream_xp, "requests")
    return snapshot.table(ingest.ACCEPTED_AWARDS).union(
        snapshot.table(ingest.REJECTED_AWARDS)
    )


def stream_badge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from a stream of badge files and quarantine invalid ones."""
    snapshot = _run_backfill(spark, data_dir, ingest.stream_badge_files, "import_lines")
    inserted_rows = Channel(STREAM, VALID_LINES).own(
        snapshot.written_here("time_tracking")
    )
    return inserted_rows.select(
        "id", "line_id", "peer", "visit_date", "time_s", "state"
    )


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the points ledger from the stream of review events."""
    return _run_backfill(spark, data_dir, views.stream_ledger, "p2p").table(
        views.LIVE_LEDGER
    )


def stream_campus_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each peer's campus presence from the stream of badge swipes."""
    snapshot = _run_backfill(
        spark, data_dir, views.stream_campus_presence, "time_tracking"
    )
    return snapshot.table(views.CAMPUS_PRESENCE)


def stream_check_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each check's outcome from the streams of review and grading events."""
    snapshot = _run_backfill(
        spark, data_dir, views.stream_check_outcomes, "p2p", "verter"
    )
    return snapshot.table(views.CHECK_OUTCOMES)


def stream_top_task_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the most frequently checked task per day from the stream of checks."""
    snapshot = _run_backfill(spark, data_dir, views.stream_top_task_per_day, "checks")
    return snapshot.table(views.DAILY_LEADERS)
