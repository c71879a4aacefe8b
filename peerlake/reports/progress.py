"""Reports on peers' task attempts, their timing and their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import is_same_month_and_day
from peerlake.functions.numbers import truncated_percent
from peerlake.operators.ranking import top_with_ties
from peerlake.reports.outcomes import (
    check_outcomes,
    filter_to_checks,
    get_outcomes_with_xp,
)
from peerlake.reports.roster import get_birthdays
from peerlake.school import School


def count_daily_task_checks(checks: DataFrame) -> DataFrame:
    """Count checks per day and task. Supports batch and streaming input."""
    return checks.groupBy("check_date", "task").agg(F.count("*").alias("check_count"))


def daily_leaders(counts: DataFrame) -> DataFrame:
    """Return the `count_daily_task_checks` rows with each day's highest count, including ties."""
    return top_with_ties(counts, ["check_date"], "check_count")


def top_task_per_day(school: School) -> DataFrame:
    """Return the most checked task of each day, including ties."""
    return daily_leaders(count_daily_task_checks(school.checks))


def passed_two_not_third(
    school: School, first: str, second: str, third: str
) -> DataFrame:
    """Return the peers who passed the first two tasks but never passed the third."""
    titles_by_flag = {
        "passed_first": first,
        "passed_second": second,
        "passed_third": third,
    }
    task = F.col("task")
    return (
        check_outcomes(
            filter_to_checks(
                school, school.checks.where(task.isin(first, second, third))
            )
        )
        .where("succeeded")
        .groupBy("peer")
        .agg(
            *[
                F.bool_or(task == title).alias(flag)
                for flag, title in titles_by_flag.items()
            ]
        )
        .where("passed_first AND passed_second AND NOT passed_third")
        .select("peer")
    )


def _get_birthday_checks(school: School) -> DataFrame:
    birthday_checks = (
        school.checks.join(get_birthdays(school), "peer")
        .where(is_same_month_and_day("check_date", "birthday"))
        .drop("birthday")
    )
    return check_outcomes(filter_to_checks(school, birthday_checks))


def birthday_outcomes(school: School) -> DataFrame:
    """Return the success and failure percentages of checks held on the peer's birthday.

    The denominator includes pending checks.
    """
    check_count = F.count("*")
    return _get_birthday_checks(school).agg(
        truncated_percent(F.count_if("succeeded"), check_count).alias(
            "successful_percent"
        ),
        truncated_percent(F.count_if("failed"), check_count).alias("failed_percent"),
    )


def birthday_outcomes_by_peer(school: School) -> DataFrame:
    """Count the peers who ever passed, and who ever failed, a check on their birthday.

    Each count is also returned as a percentage of all peers.
    """
    total_peers = school.peers.agg(F.count("*")).scalar()
    counts = (
        _get_birthday_checks(school)
        .groupBy("peer")
        .agg(
            F.bool_or("succeeded").alias("succeeded"),
            F.bool_or("failed").alias("failed"),
        )
        .selectExpr(
            "count_if(succeeded) AS successful_peers",
            "count_if(failed) AS failed_peers",
        )
    )
    return counts.withColumns(
        {
            "successful_percent": truncated_percent(
                F.col("successful_peers"), total_peers
            ),
            "failed_percent": truncated_percent(F.col("failed_peers"), total_peers),
        }
    )


def peer_transcript(school: School) -> DataFrame:
    """Summarize attempts, outcomes, first attempt and pass dates, and best XP per peer and task."""
    succeeded = F.col("succeeded")
    return (
        get_outcomes_with_xp(school)
        .groupBy("peer", "task")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded).alias("successes"),
            F.count_if("failed").alias("failures"),
            F.min("check_date").alias("first_attempt_date"),
            F.min(F.when(succeeded, F.col("check_date"))).alias("first_success_date"),
            F.max(F.when(succeeded, F.col("best_xp"))).alias("best_xp"),
        )
    )
