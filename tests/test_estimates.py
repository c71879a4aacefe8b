"""Accuracy tests for sketch-based estimates, including inputs too large for exact results."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import pytest

from peerlake.plans import estimates
from peerlake.plans.shared_sql import BLOCK_OF_TASK
from peerlake.reports.estimates import approx_block_overlap, approx_campus_visitors
from tests.support.results import run_query
from tests.support.tables import assert_rows, run_sql, make_school

SCHOOLS = ["sample", "messy", "empty"]


@pytest.mark.parametrize("school", SCHOOLS)
def test_visitor_counts_are_exact_on_small_dataset(spark, folders, school):
    sql = (
        "SELECT visit_date, list(peer) FROM time_tracking WHERE state = 1 GROUP BY ALL"
    )
    entries = dict(run_sql(folders[school], sql)[1])

    def count_visitors(day, days):
        return len(
            {
                peer
                for lag in range(days)
                for peer in entries.get(day - timedelta(lag), [])
            }
        )

    assert_rows(
        run_query(estimates.approx_campus_visitors, spark, folders[school]),
        [
            (day, len(entries[day]), *(count_visitors(day, n) for n in (1, 7, 30)))
            for day in entries
        ],
    )


def test_visitor_counts_on_large_dataset_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    swipes_df = spark.range(300_000).selectExpr(
        "string(id % 250000) AS peer",
        "DATE '2024-01-01' + int(id / 100000) AS visit_date",
        "1 AS state",
    )
    baseline, with_duplicates = (
        approx_campus_visitors(make_school(spark).with_tables(time_tracking=df))
        .orderBy("visit_date")
        .drop("entries")
        .collect()
        for df in (swipes_df, swipes_df.union(swipes_df).repartition(3))
    )
    assert [r.visitors_7d for r in baseline] == pytest.approx(
        [100_000, 200_000, 250_000], rel=0.03
    )
    assert baseline == with_duplicates


@pytest.mark.parametrize("school", SCHOOLS)
def test_block_overlap_is_exact_on_small_dataset(spark, folders, school):
    block_peers = defaultdict(set)
    for block, peer in run_sql(
        folders[school], f"SELECT {BLOCK_OF_TASK}, peer FROM checks"
    )[1]:
        block_peers[block].add(peer)
    assert_rows(
        run_query(estimates.approx_block_overlap, spark, folders[school]),
        [
            (
                a,
                b,
                len(block_peers[a] | block_peers[b]),
                len(block_peers[a] & block_peers[b]),
            )
            for a, b in combinations(sorted(block_peers.keys() - {None}), 2)
        ],
    )


def test_block_overlap_is_within_tolerance_on_large_dataset(spark):
    checks_df = spark.range(400_000).selectExpr(
        "string(id % 300000) AS peer", "IF(id < 200000, 'A1_x', 'b2_y') AS task"
    )
    (row,) = approx_block_overlap(
        make_school(spark).with_tables(checks=checks_df)
    ).collect()
    assert row[:2] == ("A", "B")
    assert row[2:] == pytest.approx((300_000, 100_000), abs=0.03 * 300_000)


@pytest.mark.parametrize("school", SCHOOLS)
def test_duration_percentiles_are_within_one_percent_rank_error(spark, folders, school):
    sql = """
        SELECT task, list(seconds ORDER BY seconds) FROM checks JOIN (
            SELECT check_id, min(time_s) FILTER (state IN ('Success', 'Failure'))
                             - min(time_s) FILTER (state = 'Start') AS seconds
            FROM p2p GROUP BY ALL
        ) ON check_id = id WHERE seconds >= 0 GROUP BY ALL
    """
    durations = dict(run_sql(folders[school], sql)[1])
    rows = run_query(
        estimates.approx_review_durations, spark, folders[school]
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (t, len(d)) for t, d in durations.items()
    )
    for task, count, *percentiles in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            lower = max(floor((quantile - 0.01) * count), 1)
            upper = ceil((quantile + 0.01) * count)
            assert value in durations[task][lower - 1 : upper]
