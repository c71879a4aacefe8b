"""Test that large batches are sorted once and their lookups skip key hash aggregation."""

import pytest
from pyspark.sql import functions as F

from peerlake.operators.places import with_global_row_number
from peerlake.operators.timeline import TASK_ROWS_SETTING
from peerlake.sources.layouts import KeySet, Layout
from peerlake.writes.batch import RequestBatch
from tests.support.effort import effort_of
from tests.support.tables import assert_rows, make_df, settings

NUMBERS = [-(2**63), *(n**5 for n in range(-500, 500)), 2**63 - 1]


@pytest.mark.parametrize("task_rows", ["5", "100"])
def test_assigns_new_ids_without_shuffling_requests(spark, task_rows):
    rows = [(seq, "xp", None, None, seq) for seq in NUMBERS[::-1] + NUMBERS[::7]]
    ddl = "seq bigint, kind string, peer string, task string, check_id bigint"
    ids = {seq: id_ for id_, seq in enumerate([seq for seq in NUMBERS if seq % 3], 11)}
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        batch = RequestBatch.of(spark, make_df(spark, rows, ddl))
        with effort_of(spark) as metrics:
            id_sequences = {
                "some": (F.col("seq") % 3 != 0, 10),
                "each": (F.lit(True), 0),
            }
            assert_rows(
                batch.number(batch.rows, **id_sequences).select("seq", *id_sequences),
                [
                    (seq, ids.get(seq), row_number)
                    for row_number, seq in enumerate(NUMBERS, 1)
                ],
            )
    assert metrics.shuffled < len(NUMBERS) / 4


@pytest.mark.parametrize("numbers", [NUMBERS + NUMBERS[::7], [5] * 100, []])
def test_rows_are_numbered_without_gaps_across_partitions(spark, numbers):
    df = make_df(spark, zip(numbers), "seq bigint")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_global_row_number(df, "seq", "position")
    assert_rows(numbered.select("position", "seq"), enumerate(sorted(numbers), 1))


def test_large_string_key_set_builds_filters_without_running_jobs(spark):
    keys = KeySet(spark.range(5_000).selectExpr("string(id) AS name"), is_large=True)
    with effort_of(spark) as metrics:
        assert keys.in_layout(Layout("unused", 4)) is None
        range_filter = keys.in_ranges()
    assert metrics.jobs == 0 and keys.rows.where(range_filter).count() == 5_000
