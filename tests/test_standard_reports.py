"""Test that standard reports return the same rows via Python, SQL and published tables."""

from dataclasses import replace

import pytest

from peerlake import School, Store
from peerlake.jobs import publishing
from peerlake.plans.defaults import YEAR_END
from peerlake.reports import sql_api
from peerlake.reports.social import recommended_reviewers
from peerlake.reports.standard import standard_reports
from tests.support.definitions import definition_of
from tests.support.tables import assert_rows, run_sql

REPORTS = list(standard_reports(YEAR_END))

SQL_ARGUMENTS = {
    "stayed_on_campus": "DATE '2024-10-18'",
    "block_finishers": "'k'",
    "block_participation": "'NET', 'B'",
    "passed_two_not_third": "'K2_text_tools', 'K3_number_mill', 'K5_tiny_heap'",
    "lucky_days": "3",
    "early_arrivers": "'09:00:00', 5",
    "frequent_leavers": "5, 30, DATE '2024-12-31'",
}


def test_every_report_can_be_called_from_sql(spark, folders):
    sql_api.register(School.read(spark, folders["messy"]))
    assert len(REPORTS) == 17
    for name in REPORTS:
        expected_columns, expected_rows = run_sql(folders["messy"], definition_of(name))
        result_df = spark.sql(f"SELECT * FROM {name}({SQL_ARGUMENTS.get(name, '')})")
        assert result_df.columns == expected_columns
        assert_rows(result_df, expected_rows)
    assert spark.sql("SELECT * FROM block_finishers('.')").isEmpty()
    assert spark.sql("SELECT * FROM frequent_leavers(1, 30)").isEmpty()


def test_sql_query_loads_only_required_tables_and_sorts_finishers(spark, folders):
    loaded_tables = set()
    source = School.read(spark, folders["sample"])
    school = School(spark, lambda name: loaded_tables.add(name) or source.table(name))
    finishers = sql_api.run(school, "SELECT * FROM Block_Finishers('K')").collect()
    assert loaded_tables == {"tasks", "checks", "p2p", "verter"}
    assert len(finishers) > 5 and finishers == sorted(
        finishers, key=lambda row: row[::-1]
    )


def test_recommended_reviewers_are_sorted(spark, folders):
    rows = recommended_reviewers(School.read(spark, folders["sample"])).collect()
    assert rows == sorted(rows)


def test_publishing_resumes_with_only_the_missing_reports(
    spark, folders, tmp_path, monkeypatch
):
    source = Store.create(spark, tmp_path / "school", folders["messy"]).snapshot()
    target = Store(spark, tmp_path / "reports")
    reports_with_failure = standard_reports(YEAR_END) | {
        "xp_leaders": lambda school: 1 / 0
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publishing, "standard_reports", lambda _: reports_with_failure)
        publishing.publish_reports(source, target, YEAR_END)
    assert target.snapshot().tables.keys() == set(REPORTS) - {"xp_leaders"}

    counts_df = publishing.publish_reports(source, target, YEAR_END)
    assert target.snapshot().version == len(REPORTS)
    expected = {
        name: run_sql(folders["messy"], definition_of(name))[1] for name in REPORTS
    }
    assert_rows(counts_df, [(name, len(rows)) for name, rows in expected.items()])
    for name, rows in expected.items():
        assert_rows(target.table(name), rows)

    counts_df = publishing.publish_reports(
        source, target, replace(YEAR_END, finished_block="ZZ")
    )
    assert dict(counts_df.collect())["block_finishers"] == 0
    assert target.table("block_finishers").columns == ["peer", "finish_date"]
