"""Reports on reviewer activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.states import is_failure, is_start, is_success, is_verdict
from peerlake.operators.joins import flag_members
from peerlake.school import School


def _get_started_reviews(school: School) -> DataFrame:
    """Return one row per check and reviewer with a Start. `passed` is null without a verdict."""
    verdict_id = F.when(is_verdict(), F.col("id"))
    started_at = F.min(F.when(is_start(), F.col("time_s")))
    duration = F.max_by("time_s", verdict_id).cast("bigint") - started_at
    return (
        school.p2p.groupBy("check_id", "checking_peer")
        .agg(
            started_at.alias("started_at"),
            F.max_by(is_success(), verdict_id).alias("passed"),
            F.when(duration >= 0, duration).alias("seconds"),
        )
        .where("started_at IS NOT NULL")
    )


def reviewer_scorecard(school: School) -> DataFrame:
    """Return each reviewer's review count, verdicts, exact median duration and recommender count.

    `overturned` counts the reviews they passed on checks that the grader failed.
    """
    failed_by_grader = school.verter.where(is_failure()).select("check_id").distinct()
    count_exprs = {
        "reviews": "count(*)",
        "passed": "count_if(passed)",
        "failed": "count_if(NOT passed)",
        "still_open": "count_if(passed IS NULL)",
        "overturned": "count_if(passed AND failed_by_grader)",
    }
    histogram = (
        flag_members(_get_started_reviews(school), failed_by_grader, "failed_by_grader")
        .groupBy("checking_peer", "seconds")
        .agg(*[F.expr(expr).alias(name) for name, expr in count_exprs.items()])
    )
    scorecards = (
        _flag_median_durations(histogram)
        .groupBy("checking_peer")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.avg(F.when(F.col("is_middle"), F.col("seconds"))).alias("median_seconds"),
        )
    )
    recommender_counts = (
        school.recommendations.where("peer != recommended_peer")
        .groupBy(F.col("recommended_peer").alias("checking_peer"))
        .agg(F.count_distinct("peer").alias("recommenders"))
    )
    return scorecards.join(recommender_counts, "checking_peer", "left").fillna(
        0, ["recommenders"]
    )


def _flag_median_durations(histogram: DataFrame) -> DataFrame:
    """Flag the one or two durations that determine the median of each reviewer's histogram.

    Each reviewer has one row per distinct duration, so window partition size is bounded by the
    number of seconds in a day.
    """
    window = Window.partitionBy("checking_peer")
    freq = F.when(F.isnotnull("seconds"), F.col("reviews"))
    cum_freq = F.sum(freq).over(window.orderBy("seconds"))
    total = F.sum(freq).over(window)
    return histogram.withColumn(
        "is_middle", total.between(2 * (cum_freq - freq), 2 * cum_freq)
    )
