"""Check outcome logic shared by all reports.

A check succeeded if its review has a Success and its grading, if any, also has a Success.
It failed if either stage has a Failure. Conflicting events can make both true. Event order, times
and duplicates don't affect the outcome, so both logs are aggregated before the join to checks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.states import is_failure, is_success
from peerlake.school import School
from peerlake.sources.scratch import materialize


def aggregate_event_outcomes(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Compute event counts, `succeeded` and `failed` per check_id from batch or stream inputs."""
    reviews = p2p.selectExpr("check_id", "state", "true AS is_review")
    gradings = verter.selectExpr("check_id", "state", "false AS is_review")
    is_review = F.col("is_review")
    success = is_success()
    grading_event_count = F.count_if(~is_review)
    grading_passed = (grading_event_count == 0) | F.bool_or(~is_review & success)
    return (
        reviews.union(gradings)
        .groupBy("check_id")
        .agg(
            F.count_if(is_review).alias("review_events"),
            grading_event_count.alias("grading_events"),
            (F.bool_or(is_review & success) & grading_passed).alias("succeeded"),
            F.bool_or(is_failure()).alias("failed"),
        )
    )


def get_keyed_checks(school: School) -> DataFrame:
    """Return checks with `id` renamed to `check_id` to match the join key in child tables."""
    return school.checks.withColumnRenamed("id", "check_id")


def check_outcomes(school: School) -> DataFrame:
    """Return each check with `succeeded`, `failed` and `pending` (neither outcome) flags."""
    verdicts = school.p2p.where(is_success() | is_failure())
    outcomes = aggregate_event_outcomes(verdicts, school.verter)
    return (
        get_keyed_checks(school)
        .join(outcomes, "check_id", "left")
        .selectExpr(
            "check_id",
            "peer",
            "task",
            "check_date",
            "succeeded IS TRUE AS succeeded",
            "failed IS TRUE AS failed",
            "(succeeded OR failed) IS NOT TRUE AS pending",
        )
    )


def filter_to_checks(school: School, selected_checks: DataFrame) -> School:
    """Restrict the school to a small set of checks and their events, for reports on that subset.

    The checks are materialized first so Spark knows their size and can filter events at scan time.
    """
    checks = materialize(selected_checks)
    ids = checks.selectExpr("id AS check_id")
    p2p, verter = (
        log.join(ids, "check_id", "left_semi") for log in (school.p2p, school.verter)
    )
    return school.with_tables(checks=checks, p2p=p2p, verter=verter)


def first_passes(school: School) -> DataFrame:
    """Return (peer, task, passed_date) for the earliest successful check per peer and task."""
    return (
        check_outcomes(school)
        .where("succeeded")
        .groupBy("peer", "task")
        .agg(F.min("check_date").alias("passed_date"))
    )


def get_outcomes_with_xp(school: School) -> DataFrame:
    """Return `check_outcomes` with each check's total and maximum XP award, or null if none."""
    awards = school.xp.groupBy("check_id").agg(
        F.sum("xp_amount").alias("total_xp"), F.max("xp_amount").alias("best_xp")
    )
    return check_outcomes(school).join(awards, "check_id", "left")
