"""Test that every query with a SQL definition returns the same result as that SQL."""

import pytest

from peerlake.plans.catalog import QUERIES
from tests.support.definitions import definition_of
from tests.support.results import run_query
from tests.support.tables import assert_rows, run_sql

ORDERED_SCANS = [
    "campus_stays",
    "campus_peak_occupancy",
    "reviews_off_campus",
    "lucky_day_streaks",
    "peer_standings",
    "assign_ids",
]


def assert_matches_sql(spark, folder, query_name):
    expected_columns, expected_rows = run_sql(folder, definition_of(query_name))
    result_df = run_query(QUERIES[query_name], spark, folder)
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
    return expected_rows


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", list(filter(definition_of, QUERIES)))
def test_query_matches_sql_definition(spark, folders, name, school):
    rows = assert_matches_sql(spark, folders[school], name)
    assert rows or school == "empty"


@pytest.mark.parametrize("name", ORDERED_SCANS)
def test_splitting_hot_groups_preserves_results(spark, folders, as_if_large, name):
    assert_matches_sql(spark, folders["messy"], name)
