"""Incrementally update the daily attendance table from batches of badge swipes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.totals import merge_totals
from peerlake.reports.attendance import daily_attendance
from peerlake.sources.scratch import materialize, temporary_tables
from peerlake.sources.store import Snapshot, Store, Upsert

DAILY_ATTENDANCE = "daily_attendance"

_DAY_KEY = ["visit_date", "peer"]
_MEASURES = {
    "entries": F.sum,
    "exits": F.sum,
    "unknown_swipes": F.sum,
    "first_entry_s": F.min,
    "last_exit_s": F.max,
}


def merge_badge_load(store: Store, swipes: DataFrame, load_id: str) -> Snapshot:
    """Merge a batch of swipes, which may cover any dates, into `daily_attendance`.

    Only the batch's date range is read, and only the affected days are upserted. `load_id` is
    recorded in the same commit, which makes reruns idempotent.
    """
    snapshot = store.snapshot()
    marker_key = f"badge_load/{load_id}"
    if marker_key in snapshot.marks:
        return snapshot
    with temporary_tables(store.spark):
        incoming_df = materialize(daily_attendance(swipes))
        stored_df = snapshot.touched_by(DAILY_ATTENDANCE, incoming_df, _DAY_KEY)
        merged_df = merge_totals(stored_df, incoming_df, _DAY_KEY, _MEASURES)
        return snapshot.commit(
            {DAILY_ATTENDANCE: Upsert(merged_df, _DAY_KEY)}, {marker_key: True}
        )
