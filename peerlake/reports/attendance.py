"""Attendance reports from badge swipes. Duplicates are counted; null states are excluded."""

from datetime import date, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.clock import day_or_today, month_name, seconds_since_midnight
from peerlake.functions.numbers import truncated_percent
from peerlake.functions.states import is_entry, is_entry_or_exit, is_exit
from peerlake.operators.joins import lookup
from peerlake.reports.roster import get_birthdays
from peerlake.school import School

NOON = time(12)
MAX_MONTH_NAME_LENGTH = len("September")


def daily_attendance(swipes: DataFrame) -> DataFrame:
    """Return swipe counts, first entry time and last exit time per peer and day."""
    swipe_time = F.col("time_s")
    return swipes.groupBy("peer", "visit_date").agg(
        F.count_if(is_entry()).alias("entries"),
        F.count_if(is_exit()).alias("exits"),
        (F.count("*") - F.count_if(is_entry_or_exit())).alias("unknown_swipes"),
        F.min(F.when(is_entry(), swipe_time)).alias("first_entry_s"),
        F.max(F.when(is_exit(), swipe_time)).alias("last_exit_s"),
    )


def campus_days(school: School) -> DataFrame:
    """Return the distinct (peer, visit_date) pairs with at least one entry."""
    return (
        school.time_tracking.where(is_entry()).select("peer", "visit_date").distinct()
    )


def _present_peers_within_exit_limit(
    school: School, day: date, max_exits: int
) -> DataFrame:
    visits = daily_attendance(school.time_tracking.where(F.col("visit_date") == day))
    return visits.where((F.col("entries") > 0) & (F.col("exits") <= max_exits)).select(
        "peer"
    )


def stayed_on_campus(school: School, day: date) -> DataFrame:
    """Return peers who entered on `day` and have no exit that day."""
    return _present_peers_within_exit_limit(school, day, max_exits=0)


def stayed_until_last_exit(school: School, day: date) -> DataFrame:
    """Return peers who entered on `day` and took no breaks. The final exit is not a break."""
    return _present_peers_within_exit_limit(school, day, max_exits=1)


def _is_before(cutoff: time) -> Column:
    return F.col("time_s") < seconds_since_midnight(cutoff)


def _count_per_peer(swipes: DataFrame, alias: str, min_count: int) -> DataFrame:
    return (
        swipes.groupBy("peer")
        .agg(F.count("*").alias(alias))
        .where(F.col(alias) >= min_count)
    )


def early_arrivers(school: School, before: time, min_entries: int) -> DataFrame:
    """Return peers with at least `min_entries` entries strictly before the given time of day."""
    early_entries = school.time_tracking.where(is_entry() & _is_before(before))
    return _count_per_peer(early_entries, "early_entries", min_entries)


def _recent_exits(school: School, lookback_days: int, today: date | None) -> DataFrame:
    end_date = day_or_today(today)
    is_recent = F.col("visit_date").between(
        F.date_sub(end_date, lookback_days), end_date
    )
    return school.time_tracking.where(is_exit() & is_recent)


def frequent_leavers(
    school: School, min_exits: int, days: int, today: date | None = None
) -> DataFrame:
    """Return peers with at least `min_exits` exits across today and the previous `days` days."""
    return _count_per_peer(_recent_exits(school, days, today), "exits", min_exits)


def frequent_break_takers(
    school: School, more_than: int, days: int, today: date | None = None
) -> DataFrame:
    """Return peers whose break count exceeds `more_than` over the `days` days ending today.

    A break is any exit other than the last one of the day.
    """
    return (
        daily_attendance(_recent_exits(school, days - 1, today))
        .groupBy("peer")
        .agg(F.sum(F.col("exits") - 1).alias("breaks"))
        .where(F.col("breaks") > more_than)
    )


def _entries_by_birth_month(school: School, during_that_month: bool) -> DataFrame:
    """Count total and before-noon entries per birth month, pre-aggregating before the join."""
    visit_month = [F.month("visit_date").alias("month")] if during_that_month else []
    counts = (
        school.time_tracking.where(is_entry())
        .groupBy("peer", *visit_month)
        .agg(F.count("*").alias("entries"), F.count_if(_is_before(NOON)).alias("early"))
    )
    birth_months = get_birthdays(school).select(
        "peer", F.month("birthday").alias("month")
    )
    entry_count = F.sum("entries")
    early_count = F.sum("early")
    return (
        lookup(
            counts,
            birth_months,
            ["peer", "month"] if during_that_month else "peer",
            "inner",
        )
        .groupBy("month")
        .agg(
            entry_count.alias("entries"),
            early_count.alias("early"),
            truncated_percent(early_count, entry_count)
            .cast("int")
            .alias("early_percent"),
        )
    )


def early_entry_share(school: School) -> DataFrame:
    """Return the percentage of entries before noon, among entries in the peer's birth month.

    Months with no early entries are excluded. Month names are right-padded to a fixed width.
    """
    padded_name = F.rpad(month_name("month"), MAX_MONTH_NAME_LENGTH, " ")
    return (
        _entries_by_birth_month(school, during_that_month=True)
        .where("early > 0")
        .select(padded_name.alias("month_name"), "early_percent")
    )


def early_entries_by_birth_month(school: School) -> DataFrame:
    """Return the all-time percentage of entries before noon, grouped by peer birth month."""
    return _entries_by_birth_month(school, during_that_month=False).select(
        month_name("month").alias("month_name"), "entries", "early_percent"
    )


def attendance_streaks(school: School) -> DataFrame:
    """Return each peer's campus day count and longest daily streak (the earliest, if tied)."""
    # One row per peer and day, so window partition size is bounded by the number of days.
    day_number = F.row_number().over(Window.partitionBy("peer").orderBy("visit_date"))
    sort_key = F.struct(-F.col("days"), "first_day")
    return (
        campus_days(school)
        .withColumn("streak", F.unix_date("visit_date") - day_number)
        .groupBy("peer", "streak")
        .agg(F.count("*").alias("days"), F.min("visit_date").alias("first_day"))
        .groupBy("peer")
        .agg(
            F.sum("days").alias("campus_days"),
            F.max("days").alias("longest_streak"),
            F.min_by("first_day", sort_key).alias("streak_start"),
        )
    )
