"""Audits of business rules that key and domain constraints cannot enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.rules import explode_matching_rules, first_matching_rule
from peerlake.functions.states import is_start, is_success, is_verdict
from peerlake.operators.joins import lookup
from peerlake.reports.attendance import daily_attendance
from peerlake.reports.curriculum import prerequisite_depth
from peerlake.reports.outcomes import check_outcomes, get_keyed_checks
from peerlake.reports.points import get_review_payments
from peerlake.school import School
from peerlake.sources.scratch import materialize


def audit_task_tree(school: School) -> DataFrame:
    """Return tasks unreachable from any root, plus all roots if there is more than one."""
    is_root = F.isnull("parent_task")
    root_count = school.tasks.agg(F.count_if(is_root)).scalar()
    rule = first_matching_rule(
        {
            "several_roots": is_root & (root_count > 1),
            "unreachable": F.isnull("prev_count"),
        }
    )
    return (
        school.tasks.withColumnRenamed("title", "task")
        .join(prerequisite_depth(school), "task", "left")
        .select("task", rule.alias("rule"))
        .where("rule IS NOT NULL")
    )


def _is_valid_stage() -> Column:
    """Return whether a group of events is a single Start, optionally followed by one verdict."""
    event_count = F.count("*")
    is_pair_with_verdict = (event_count == 2) & F.bool_or(is_verdict())
    return F.min_by(is_start(), "id") & ((event_count == 1) | is_pair_with_verdict)


def audit_stage_pairs(school: School) -> DataFrame:
    """Return checks with no review, invalid review or grading events, or duplicate open reviews.

    `several_open` means that a reviewer has multiple open checks for the same peer and task.
    """
    per_reviewer = school.p2p.groupBy("check_id", "checking_peer").agg(
        _is_valid_stage().alias("is_sound"), F.bool_and(is_start()).alias("is_open")
    )
    reviews = per_reviewer.groupBy("check_id").agg(
        F.expr("count(*) = 1 AND bool_and(is_sound) AS sound_review")
    )
    gradings = school.verter.groupBy("check_id").agg(
        _is_valid_stage().alias("sound_grading")
    )
    rules = {
        "no_review": F.isnull("sound_review"),
        "bad_review": ~F.col("sound_review"),
        "bad_grading": ~F.col("sound_grading"),
    }
    violations = (
        get_keyed_checks(school)
        .join(reviews, "check_id", "left")
        .join(gradings, "check_id", "left")
        .select("check_id", explode_matching_rules(rules).alias("rule"))
    )
    return violations.union(
        _find_duplicate_open_reviews(school, per_reviewer.where("is_open"))
    )


def _find_duplicate_open_reviews(school: School, open_reviews: DataFrame) -> DataFrame:
    keys = ["checking_peer", "peer", "task"]
    open_checks = materialize(
        open_reviews.join(get_keyed_checks(school), "check_id").select(
            "check_id", *keys
        )
    )
    return (
        lookup(
            open_checks,
            open_checks.groupBy(*keys).count().where("count > 1"),
            keys,
            "left_semi",
        )
        .selectExpr("check_id", "'several_open' AS rule")
        .distinct()
    )


def audit_grader_gate(school: School) -> DataFrame:
    """Return grader events for checks with no successful review, with the latest review state."""
    reviews = school.p2p.groupBy("check_id").agg(
        F.bool_or(is_success()).alias("passed"),
        F.max_by("state", "id").alias("review_state"),
    )
    return (
        lookup(school.verter, reviews, "check_id")
        .where("passed IS NOT TRUE")
        .selectExpr("id AS verter_id", "check_id", "review_state")
    )


def audit_ledger(school: School) -> DataFrame:
    """Return peer pairs with duplicate ledger rows or points that don't match reviews started."""
    pair_keys = ["checking_peer", "checked_peer"]
    measures = ["review_count", "ledger_rows", "ledger_points"]
    review_starts = get_review_payments(school).selectExpr(*pair_keys, "1", "0", "0")
    ledger_entries = school.transferred_points.selectExpr(
        *pair_keys, "0", "1", "points_amount"
    )
    return (
        review_starts.union(ledger_entries)
        .toDF(*pair_keys, *measures)
        .groupBy(*pair_keys)
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .where("ledger_points != review_count OR ledger_rows > 1")
    )


def audit_xp(school: School) -> DataFrame:
    """Return XP awards whose check didn't succeed or whose amount exceeds the task's `max_xp`."""
    xp_limits = school.tasks.selectExpr("title AS task", "max_xp")
    checks = check_outcomes(school).join(xp_limits, "task", "left")
    rules = {
        "check_not_successful": F.expr("succeeded IS NOT TRUE"),
        "xp_over_cap": F.expr("xp_amount > max_xp"),
    }
    return lookup(school.xp, checks, "check_id").select(
        F.col("id").alias("xp_id"),
        "check_id",
        explode_matching_rules(rules).alias("rule"),
    )


def audit_attendance(school: School) -> DataFrame:
    """Return the days on which a peer's entry and exit counts differ."""
    return (
        daily_attendance(school.time_tracking)
        .where("entries != exits")
        .select("peer", "visit_date", "entries", "exits")
    )
