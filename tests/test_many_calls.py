"""Test that a large submission is sorted only once to assign both call numbers and row IDs."""

from datetime import date

from peerlake.operators.timeline import TASK_ROWS_SETTING
from peerlake.writes.calls import submit_calls
from tests.support.effort import effort_of
from tests.support.tables import assert_rows, settings, make_store

DAY = date(2024, 1, 1)
NUM_CALLS = 2_000


def test_bulk_awards_are_shuffled_once(spark, tmp_path):
    store = make_store(
        spark, tmp_path, tasks=[("a", None, NUM_CALLS)], checks=[(1, "ann", "a", DAY)]
    )
    awards = spark.range(NUM_CALLS).selectExpr(
        "-id AS arrival", "'xp' AS kind", "1L AS check_id", "int(id) AS xp_amount"
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}), effort_of(spark) as metrics:
        log = submit_calls(store, awards, "arrival", DAY)
    expected = [(n, n, NUM_CALLS - n) for n in range(1, NUM_CALLS + 1)]
    assert_rows(log.select("call_no", "row_id", "xp_amount"), expected)
    assert metrics.shuffled < 1.5 * NUM_CALLS
