"""Queries on badge swipes."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from peerlake.plans.defaults import YEAR_END
from peerlake.reports import attendance, presence
from peerlake.sources.store import open_school


def stayed_on_campus(
    spark: SparkSession, data_dir: str, *, day: date = YEAR_END.campus_day
) -> DataFrame:
    """Return peers with an entry but no exit on `day`."""
    return attendance.stayed_on_campus(open_school(spark, data_dir), day)


def stayed_until_last_exit(
    spark: SparkSession, data_dir: str, *, day: date = YEAR_END.campus_day
) -> DataFrame:
    """Return peers who entered on `day` and took no breaks."""
    return attendance.stayed_until_last_exit(open_school(spark, data_dir), day)


def early_arrivers(
    spark: SparkSession,
    data_dir: str,
    *,
    before: time = YEAR_END.early_before,
    min_entries: int = YEAR_END.min_early_entries,
) -> DataFrame:
    """Return peers with at least `min_entries` entries before the given time of day."""
    return attendance.early_arrivers(open_school(spark, data_dir), before, min_entries)


def frequent_leavers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_exits: int = YEAR_END.min_exits,
    days: int = YEAR_END.exit_days,
    today: date = YEAR_END.today,
) -> DataFrame:
    """Return peers with at least `min_exits` campus exits in the last `days` days."""
    return attendance.frequent_leavers(
        open_school(spark, data_dir), min_exits, days, today
    )


def frequent_break_takers(
    spark: SparkSession,
    data_dir: str,
    *,
    more_than: int = 1,
    days: int = YEAR_END.exit_days,
    today: date = YEAR_END.today,
) -> DataFrame:
    """Return peers whose break count (exit and re-entry) exceeds `more_than` in recent `days`."""
    return attendance.frequent_break_takers(
        open_school(spark, data_dir), more_than, days, today
    )


def early_entry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of early entries among those made in the peer's own birth month."""
    return attendance.early_entry_share(open_school(spark, data_dir))


def early_entries_by_birth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time percentage of early entries, grouped by peer birth month."""
    return attendance.early_entries_by_birth_month(open_school(spark, data_dir))


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's longest streak of consecutive days on campus."""
    return attendance.attendance_streaks(open_school(spark, data_dir))


def campus_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair entries with their exits, including stays that span midnight."""
    return presence.campus_stays(open_school(spark, data_dir))


def campus_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak campus occupancy and the time it was reached."""
    return presence.campus_peak_occupancy(open_school(spark, data_dir))


def reviews_off_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that started while the checked peer wasn't badged in."""
    return presence.reviews_off_campus(open_school(spark, data_dir))
