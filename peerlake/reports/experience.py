"""Reports on XP awards, top peers by XP and days with high-scoring checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.numbers import meets_percent_threshold
from peerlake.functions.states import is_start
from peerlake.functions.titles import extract_task_code
from peerlake.operators.joins import join_on_pattern, lookup
from peerlake.operators.timeline import in_hot_group, look_back, total
from peerlake.reports.outcomes import (
    check_outcomes,
    get_keyed_checks,
    get_outcomes_with_xp,
)
from peerlake.school import School
from peerlake.sources.scratch import materialize

# Minimum percentage of the task's `max_xp` for an award to count as good.
GOOD_AWARD_PERCENT = 80


def join_awards_with_checks(school: School) -> DataFrame:
    """Inner join XP awards to their checks to add the peer, task and date."""
    return school.xp.join(get_keyed_checks(school), "check_id")


def _format_awards(awards: DataFrame) -> DataFrame:
    return awards.select(
        "peer", extract_task_code("task").alias("task"), F.col("xp_amount").alias("xp")
    )


def xp_awards(school: School) -> DataFrame:
    """Return each award with its peer and short task code, without validating the XP table."""
    return _format_awards(join_awards_with_checks(school))


def xp_awards_successful(school: School) -> DataFrame:
    """Return `xp_awards` for successful checks only."""
    successful_checks = check_outcomes(school).where("succeeded")
    return _format_awards(lookup(school.xp, successful_checks, "check_id", "inner"))


def xp_leaders(school: School) -> DataFrame:
    """Return the peers with the highest total XP, including retakes and duplicate awards."""
    totals = (
        join_awards_with_checks(school)
        .groupBy("peer")
        .agg(F.sum("xp_amount").alias("xp"))
    )
    return totals.where(F.col("xp") == totals.agg(F.max("xp")).scalar())


def good_awards_per_day(school: School) -> DataFrame:
    """Return (lucky_day, good_awards) for checks with at least one review event.

    An award is compared with the `max_xp` of every task whose title occurs in its check's task,
    and counts once per `GOOD_AWARD_PERCENT` threshold it meets. Titles are matched per distinct
    task, not per award.
    """
    reviewed = get_keyed_checks(school).join(
        school.p2p.select("check_id").distinct(), "check_id"
    )
    award_counts = (
        lookup(school.xp, reviewed, "check_id", "inner")
        .groupBy("check_date", "task", "xp_amount")
        .count()
    )
    xp_limits = join_on_pattern(
        school.checks.select("task").distinct(), "task", school.tasks, "title"
    )
    return (
        award_counts.join(xp_limits, "task")
        .where(meets_percent_threshold("xp_amount", "max_xp", GOOD_AWARD_PERCENT))
        .groupBy(F.col("check_date").alias("lucky_day"))
        .agg(F.sum("count").alias("good_awards"))
    )


def lucky_days(school: School, min_awards: int) -> DataFrame:
    """Return days with at least `min_awards` good awards, not necessarily consecutive."""
    return good_awards_per_day(school).where(F.col("good_awards") >= min_awards)


def lucky_day_streaks(school: School, min_run: int) -> DataFrame:
    """Return days with at least `min_run` consecutive good checks, by review start time.

    A good check succeeded, didn't fail and has a good award. Any other completed check ends a run.
    Pending checks and checks whose review never started are skipped.
    """
    starts = (
        school.p2p.where(is_start())
        .groupBy("check_id")
        .agg(F.min("time_s").alias("time_s"))
    )
    completed = (
        get_outcomes_with_xp(school).where("NOT pending").join(starts, "check_id")
    )
    meets_xp_threshold = meets_percent_threshold(
        "best_xp", "max_xp", GOOD_AWARD_PERCENT
    )
    is_good = (F.expr("succeeded AND NOT failed") & meets_xp_threshold).eqNullSafe(True)
    checks = completed.join(
        school.tasks.withColumnRenamed("title", "task"), "task", "left"
    ).select("check_date", "time_s", "check_id", is_good.alias("is_good"))
    is_skewed_date = in_hot_group(school.checks, ["check_date"])
    runs = look_back(
        checks if is_skewed_date is False else materialize(checks),
        keys=["check_date"],
        order=["time_s", "check_id"],
        folds={"run": total(~F.col("is_good"))},
        split=is_skewed_date,
    )
    return (
        runs.groupBy("check_date", "run")
        .agg(F.count_if("is_good").alias("length"))
        .groupBy(F.col("check_date").alias("lucky_day"))
        .agg(F.max("length").alias("longest_run"))
        .where(F.col("longest_run") >= min_run)
    )
