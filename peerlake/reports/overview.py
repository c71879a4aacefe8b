"""School-wide summary reports that combine multiple tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.states import is_entry, is_start
from peerlake.functions.titles import extract_block
from peerlake.operators.ranking import with_global_rank
from peerlake.reports.attendance import campus_days
from peerlake.reports.outcomes import get_outcomes_with_xp
from peerlake.reports.points import get_point_changes
from peerlake.reports.roster import sum_per_peer
from peerlake.school import School
from peerlake.sources.scratch import materialize
from peerlake.sources.tables import literal_table

NO_BLOCK = "other"


def peer_totals(school: School) -> DataFrame:
    """Return each peer's check count, successful check count, total XP and point balance."""
    checks = get_outcomes_with_xp(school).selectExpr(
        "peer", "1 AS check_count", "int(succeeded) AS succeeded_count", "total_xp"
    )
    return sum_per_peer(school, checks, get_point_changes(school.transferred_points))


def peer_standings(school: School) -> DataFrame:
    """Rank all peers by XP, with their progress, review, point and attendance metrics."""
    task_totals = (
        get_outcomes_with_xp(school)
        .groupBy("peer", "task")
        .agg(
            F.expr("sum(total_xp) AS total_xp"),
            F.expr("int(bool_or(succeeded)) AS tasks_passed"),
        )
        .drop("task")
    )
    reviews = (
        school.p2p.where(is_start()).select("checking_peer", "check_id").distinct()
    )
    totals = sum_per_peer(
        school,
        task_totals,
        reviews.selectExpr("checking_peer AS peer", "1 AS reviews_given"),
        get_point_changes(school.transferred_points),
        campus_days(school).selectExpr("peer", "1 AS campus_days"),
    )
    ranked = with_global_rank(materialize(totals), "total_xp", "xp_rank")
    return ranked.select("peer", "total_xp", "xp_rank", *totals.columns[2:])


def activity_rollup(school: School) -> DataFrame:
    """Aggregate checks, active peers, passes and XP by month and block. Null marks a subtotal."""
    per_peer = (
        get_outcomes_with_xp(school)
        .groupBy(
            F.trunc("check_date", "month").alias("month_start"),
            F.coalesce(extract_block("task"), F.lit(NO_BLOCK)).alias("block"),
            "peer",
        )
        .agg(
            F.count("*").alias("check_count"),
            F.count_if("succeeded").alias("succeeded_count"),
            F.sum("total_xp").alias("total_xp"),
        )
    )
    # cube() returns no rows for empty input, so add a placeholder row to guarantee a grand total.
    placeholder = literal_table(
        school.spark, [{"check_count": 0}], "check_count bigint"
    )
    return (
        per_peer.unionByName(placeholder, allowMissingColumns=True)
        .cube("month_start", "block")
        .agg(
            F.sum("check_count").alias("check_count"),
            F.count_distinct("peer").alias("active_peers"),
            F.zeroifnull(F.sum("succeeded_count")).alias("succeeded_count"),
            F.zeroifnull(F.sum("total_xp")).alias("total_xp"),
            (F.grouping("month_start") + F.grouping("block") == 2).alias(
                "is_grand_total"
            ),
        )
        .where("check_count > 0 OR is_grand_total")
        .drop("is_grand_total")
    )


def get_peer_activity(school: School) -> DataFrame:
    """Return (peer, day) for every check and campus entry, without deduplicating."""
    entries = school.time_tracking.where(is_entry()).select("peer", "visit_date")
    return school.checks.select("peer", "check_date").union(entries).toDF("peer", "day")


def cohort_retention(school: School) -> DataFrame:
    """Compute monthly retention for peer cohorts defined by first active month."""
    # Both windows have one row per month in each partition, so the month count bounds their size.
    first_month = F.min("month").over(Window.partitionBy("peer"))
    cohort_size = F.max("active_peers").over(Window.partitionBy("cohort_month"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        get_peer_activity(school)
        .select("peer", F.trunc("day", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_peers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_peers") / F.col("cohort_size"))
    )
