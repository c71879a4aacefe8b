"""Test that small batches trigger few Spark jobs and large batches keep their partitions."""

from contextlib import contextmanager
from datetime import date, time
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from peerlake.imports.settlement import find_key_violations
from peerlake.operators.sizing import materialize_coalesced
from peerlake.operators.timeline import TASK_ROWS_SETTING, number_rows
from peerlake.writes import calls
from peerlake.writes.open_work import OPEN_WORK, track_open_work
from tests.support.tables import assert_rows, executed_plan, settings, make_store

DAY = date(2024, 1, 1)


@contextmanager
def taking_at_most(max_jobs, spark):
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group_id)) <= max_jobs


@pytest.mark.parametrize("count, is_shuffled", [(0, False), (20, False), (21, True)])
def test_shuffle_is_skipped_only_when_table_fits_one_partition(
    spark, count, is_shuffled
):
    with settings(spark, {TASK_ROWS_SETTING: "20"}):
        df = materialize_coalesced(
            spark.range(count).withColumn("key", F.col("id") % 3)
        )
    max_ids_df = (
        number_rows(df, ["key"], ["id"], "place", split=False)
        .groupBy("place")
        .max("id")
    )
    assert ("Exchange" in executed_plan(max_ids_df)) == is_shuffled
    assert_rows(max_ids_df, list({n // 3 + 1: n for n in range(count)}.items()))


def test_key_validation_of_small_batch_runs_few_jobs(spark):
    key_usages = [(1, "a", 2), (1, "b", 1), (2, "b", 0), (3, "b", 1)]
    conflicts_df = materialize_coalesced(
        spark.createDataFrame(
            key_usages, "delivery_id bigint, row_key string, copies bigint"
        ).selectExpr("*", "'peers' AS table_name", "false AS is_stored")
    )
    with taking_at_most(10, spark):
        violations = (
            find_key_violations(conflicts_df).select("delivery_id", "row_key").collect()
        )
    assert sorted(violations) == [(1, "a"), (2, "b")]


def test_single_record_review_call_runs_few_jobs(spark, tmp_path):
    store = make_store(
        spark, tmp_path, peers=[("ann", DAY), ("bob", DAY)], tasks=[("a", None, 10)]
    )
    track_open_work(store)
    calls.record_review(store, "ann", "bob", "a", "Start", time(1), DAY)
    with taking_at_most(50, spark):
        calls.record_review(store, "ann", "bob", "a", "Success", time(2), DAY)
    assert_rows(store.table(OPEN_WORK), [("xp", 1, None, "ann", "a", DAY)])
