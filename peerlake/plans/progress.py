"""Queries on checks, check outcomes and XP."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.plans.defaults import YEAR_END
from peerlake.reports import experience, outcomes, overview, progress
from peerlake.sources.store import open_school


def check_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each check succeeded, failed or is still pending."""
    return outcomes.check_outcomes(open_school(spark, data_dir))


def top_task_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently checked task per day, including ties."""
    return progress.top_task_per_day(open_school(spark, data_dir))


def passed_two_not_third(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = YEAR_END.passed_tasks[0],
    second: str = YEAR_END.passed_tasks[1],
    third: str = YEAR_END.unpassed_task,
) -> DataFrame:
    """Return peers who passed the `first` and `second` tasks but not the `third`."""
    return progress.passed_two_not_third(
        open_school(spark, data_dir), first, second, third
    )


def birthday_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and failure percentages for checks taken on the peer's birthday."""
    return progress.birthday_outcomes(open_school(spark, data_dir))


def birthday_outcomes_by_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of peers who passed and who failed any check on their birthday."""
    return progress.birthday_outcomes_by_peer(open_school(spark, data_dir))


def peer_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, outcomes and best XP per peer and attempted task."""
    return progress.peer_transcript(open_school(spark, data_dir))


def xp_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every XP award with its peer and short task code."""
    return experience.xp_awards(open_school(spark, data_dir))


def xp_awards_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return XP awards for successful checks."""
    return experience.xp_awards_successful(open_school(spark, data_dir))


def xp_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peers with the highest total XP."""
    return experience.xp_leaders(open_school(spark, data_dir))


def lucky_days(
    spark: SparkSession, data_dir: str, *, min_awards: int = YEAR_END.min_good_awards
) -> DataFrame:
    """Return days on which at least `min_awards` awards reached 80% of the task's maximum XP."""
    return experience.lucky_days(open_school(spark, data_dir), min_awards)


def lucky_day_streaks(
    spark: SparkSession, data_dir: str, *, min_run: int = 3
) -> DataFrame:
    """Return days with at least `min_run` consecutive passed checks reaching 80% of maximum XP."""
    return experience.lucky_day_streaks(open_school(spark, data_dir), min_run)


def peer_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all peers by XP, with progress, review, points and attendance metrics."""
    return overview.peer_standings(open_school(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checks, active peers, passes and XP by month and block, with subtotals."""
    return overview.activity_rollup(open_school(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each peer's first active month."""
    return overview.cohort_retention(open_school(spark, data_dir))
