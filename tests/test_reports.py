"""Test report edge cases, sort order and scan pushdown on small datasets."""

from datetime import date, time, timedelta

from peerlake import School
from peerlake.quality import audits
from peerlake.reports import (
    attendance,
    blocks,
    experience,
    points,
    presence,
    progress,
    reviewing,
)
from tests.support.tables import assert_rows, executed_plan, in_order, make_school

DAY = date(2024, 5, 1)
NEXT_DAY = DAY + timedelta(1)


def make_school_with_checks(spark, checks, **tables):
    """Build a School from (peer, task, date, verdict or None) checks, started in list order."""
    starts = [(2 * n, n, "rev", "Start", n) for n in range(len(checks))]
    verdicts = [
        (2 * n + 1, n, "rev", c[3], n + 10 * n) for n, c in enumerate(checks) if c[3]
    ]
    check_rows = [(n, *check[:3]) for n, check in enumerate(checks)]
    return make_school(spark, checks=check_rows, p2p=starts + verdicts, **tables)


def test_point_balances_are_netted_and_sorted(spark):
    school = make_school(
        spark,
        peers=[(name, DAY) for name in "abcd"],
        transferred_points=[
            (1, "b", "a", 3),
            (2, "b", "a", 1),
            (3, "a", "b", 2),
            (4, "c", "c", 9),
        ],
    )
    assert_rows(points.net_transfers(school), [("a", "b", -2), ("c", "c", 0)])
    assert in_order(points.point_balance(school)) == [
        ("b", 2),
        ("c", 0),
        ("d", 0),
        ("a", -2),
    ]
    balances_from_net = in_order(points.point_balance_from_net(school))
    assert balances_from_net == [("b", 2), ("d", 0), ("c", 0), ("a", -2)]


def test_block_finishers_use_lexicographically_last_task_and_are_sorted(spark):
    passed_checks = [
        ("ann", "K9_a", NEXT_DAY),
        ("ann", "K10_b", DAY),
        ("bob", "K9_a", DAY),
        ("cy", "K9_a", DAY),
        ("cy", "K10_b", DAY),
        ("cy", "K10_b", NEXT_DAY),
    ]
    school = make_school_with_checks(
        spark,
        [(*check, "Success") for check in passed_checks],
        tasks=[(title, None, 1) for title in ("K9_a", "K10_b", "KX1_c")],
    )
    last_task_finishers = in_order(blocks.block_finishers(school, "k"))
    assert last_task_finishers == [("bob", DAY), ("cy", DAY), ("ann", NEXT_DAY)]
    assert in_order(blocks.whole_block_finishers(school, "k")) == [
        ("ann", NEXT_DAY),
        ("cy", DAY),
    ]
    assert blocks.block_finishers(school, ".").isEmpty()


def test_failed_check_resets_streak_but_not_success_count(spark):
    verdicts = ["Success", None, "Success", "Failure", "Success", "Success"]
    school = make_school_with_checks(
        spark,
        [("ann", "K1_a", DAY, verdict) for verdict in verdicts],
        tasks=[("K1_a", None, 100)],
        xp=[(0, 0, 80), (1, 2, 100), (2, 4, 100), (3, 5, 79)],
    )
    assert_rows(experience.lucky_days(school, 1), [(DAY, 3)])
    assert_rows(experience.lucky_day_streaks(school, 1), [(DAY, 2)])


def test_birthday_outcomes_count_pending_checks_and_truncate_percentages(spark):
    leap_day = date(2024, 2, 29)
    checks = [
        ("ann", "a", leap_day, verdict) for verdict in ("Success", "Success", None)
    ]
    checks.append(("ann", "a", date(2023, 2, 28), "Failure"))
    school = make_school_with_checks(
        spark, checks, peers=[("ann", date(2000, 2, 29)), ("bob", DAY)]
    )
    assert_rows(progress.birthday_outcomes(school), [(66, 0)])
    assert_rows(progress.birthday_outcomes_by_peer(school), [(1, 0, 50, 0)])


def test_median_of_even_count_averages_middle_values(spark):
    verdicts = ["Success", "Failure", "Success", "Success", None]
    school = make_school_with_checks(
        spark, [("ann", "a", DAY, verdict) for verdict in verdicts]
    )
    assert_rows(reviewing.reviewer_scorecard(school), [("rev", 5, 3, 1, 1, 0, 15.0, 0)])


def test_attendance_reports_handle_overnight_stay(spark):
    swipes = [(DAY, 32_399, 1), (DAY, 32_400, 1), (NEXT_DAY, 60, 2), (NEXT_DAY, 61, 2)]
    school = make_school(
        spark, time_tracking=[(n, "ann", *swipe) for n, swipe in enumerate(swipes)]
    )
    assert_rows(presence.campus_stays(school), [(1, 2, "ann", DAY, 32_400, 54_060)])
    assert_rows(
        presence.campus_peak_occupancy(school), [(DAY, 1, 32_399), (NEXT_DAY, 0, None)]
    )
    assert_rows(attendance.stayed_on_campus(school, DAY), [("ann",)])
    assert_rows(attendance.early_arrivers(school, time(9), 1), [("ann", 1)])
    week_later = NEXT_DAY + timedelta(7)
    assert_rows(attendance.frequent_leavers(school, 2, 7, week_later), [("ann", 2)])
    assert_rows(attendance.frequent_break_takers(school, 0, 7, week_later), [])
    assert_rows(
        attendance.frequent_break_takers(school, 0, 8, week_later), [("ann", 1)]
    )


def test_valid_data_passes_all_audits(spark):
    school = make_school_with_checks(
        spark,
        [("ann", "a", DAY, "Success"), ("ann", "b", DAY, None)],
        tasks=[("a", None, 10), ("b", "a", 10)],
        verter=[(1, 0, "Start", 20), (2, 0, "Success", 30)],
        xp=[(1, 0, 10)],
        transferred_points=[(1, "rev", "ann", 2)],
        time_tracking=[(1, "ann", DAY, 0, 1), (2, "ann", DAY, 99, 2)],
    )
    for name in (
        "task_tree",
        "stage_pairs",
        "grader_gate",
        "ledger",
        "xp",
        "attendance",
    ):
        assert_rows(getattr(audits, f"audit_{name}")(school), [])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    school = School.read(spark, folders["sample"])
    plan = executed_plan(attendance.stayed_on_campus(school, DAY))
    assert "EqualTo(visit_date,2024-05-01)" in plan
    assert "ReadSchema: struct<peer:string,visit_date:date,state:int>" in plan
