"""Campus presence reports derived from the sequence of badge swipes.

Shared badges can account for a large share of all swipes, so these reports check group sizes first
and split the skewed groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.states import is_entry, is_entry_or_exit, is_exit, is_start
from peerlake.operators.timeline import in_hot_group, latest, look_back
from peerlake.reports.outcomes import get_keyed_checks
from peerlake.schema import ENTRY, SECONDS_PER_DAY
from peerlake.school import School
from peerlake.sources.scratch import materialize

_VISIT_KEY = ["peer", "visit_date"]


def campus_presence(swipes: DataFrame) -> DataFrame:
    """Return whether each peer's latest swipe is an entry. Supports batch and streaming input.

    Swipes are ordered by event time, so a late-arriving swipe can't override a newer one.
    """
    latest_swipe = F.max(
        F.struct("visit_date", "time_s", "id", is_entry().alias("is_entry"))
    )
    return (
        swipes.where(is_entry_or_exit())
        .groupBy("peer")
        .agg(
            latest_swipe["is_entry"].alias("is_inside"),
            latest_swipe["visit_date"].alias("last_date"),
            latest_swipe["time_s"].alias("last_time_s"),
            F.count("*").alias("swipes"),
        )
    )


def campus_stays(school: School) -> DataFrame:
    """Return entries whose next swipe is an exit less than a day later. Stays may span midnight."""
    swipes = school.time_tracking.where(is_entry_or_exit())
    order_cols = ["visit_date", "time_s", "id"]
    lag_aggs = {
        f"previous_{name}": latest(F.col(name)) for name in (*order_cols, "state")
    }
    paired = look_back(
        swipes, ["peer"], order_cols, lag_aggs, in_hot_group(swipes, ["peer"])
    )

    day_diff = F.datediff("visit_date", "previous_visit_date").cast("bigint")
    stay_seconds = (
        day_diff * SECONDS_PER_DAY + F.col("time_s") - F.col("previous_time_s")
    )
    follows_entry = is_exit() & (F.col("previous_state") == ENTRY)
    return paired.where(follows_entry & (stay_seconds < SECONDS_PER_DAY)).select(
        F.col("previous_id").alias("entry_id"),
        F.col("id").alias("exit_id"),
        "peer",
        F.col("previous_visit_date").alias("visit_date"),
        F.col("previous_time_s").alias("time_s"),
        stay_seconds.cast("int").alias("stay_seconds"),
    )


def campus_peak_occupancy(school: School) -> DataFrame:
    """Return each day's peak occupancy and the time at which it was first reached.

    Occupancy resets to zero each day, and a swipe counts only if it changes the peer's state.
    """
    swipes = school.time_tracking.where(is_entry_or_exit())
    inside_flag = is_entry().cast("int")
    transitions = look_back(
        swipes,
        keys=_VISIT_KEY,
        order=["time_s", "id"],
        folds={"was_inside": latest(inside_flag)},
        split=in_hot_group(swipes, _VISIT_KEY),
    )
    # Window partitions are bounded: at most one row per second of the day.
    running_window = Window.partitionBy("visit_date").orderBy("time_s")
    peak = F.max("occupancy")
    peak_time = F.min_by("time_s", F.struct(-F.col("occupancy"), "time_s"))
    return (
        transitions.groupBy("visit_date", "time_s")
        .agg(F.sum(inside_flag - F.zeroifnull("was_inside")).alias("change"))
        .withColumn("occupancy", F.sum("change").over(running_window))
        .groupBy("visit_date")
        .agg(peak.alias("peak_peers"), F.when(peak > 0, peak_time).alias("peak_time_s"))
    )


def reviews_off_campus(school: School) -> DataFrame:
    """Return review Starts where the checked peer's latest swipe that day is an exit or is missing.

    Starts and swipes are unioned into one timeline per visit to avoid joining them.
    """
    starts = materialize(
        school.p2p.where(is_start())
        .join(get_keyed_checks(school), "check_id")
        .selectExpr("id", "peer", "check_date AS visit_date", "time_s", "check_id")
    )
    events = starts.unionByName(
        school.time_tracking.where(is_entry_or_exit()), allowMissingColumns=True
    ).withColumn("is_review", F.isnotnull("check_id"))
    exit_time = F.when(is_exit(), F.col("time_s"))
    timeline = look_back(
        events,
        keys=_VISIT_KEY,
        order=["time_s", "is_review", "id"],
        folds={"is_inside": latest(is_entry()), "last_exit_time_s": latest(exit_time)},
        split=in_hot_group(events, _VISIT_KEY),
    )
    return timeline.where("is_review AND is_inside IS NOT TRUE").selectExpr(
        "id AS p2p_id", "check_id", "peer", "last_exit_time_s"
    )
