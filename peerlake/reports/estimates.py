"""Approximate aggregations that shuffle bounded, mergeable sketches per group instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.states import is_entry, is_start, is_verdict
from peerlake.functions.titles import extract_block
from peerlake.reports.outcomes import get_keyed_checks
from peerlake.school import School
from peerlake.sources.scratch import materialize

# A Theta sketch is exact up to 2 ** lg_k peers. Beyond that, its relative standard error is
# 2 ** (-lg_k / 2): 0.8% for visitors, and 0.55% for blocks, whose intersections are noisier.
VISITOR_HLL_LG_K = 14
BLOCK_SKETCH_LG_K = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

VISITOR_WINDOW_DAYS = (1, 7, 30)
DURATION_PERCENTILES = (50, 90, 99)


def _build_peer_sketch(lg_k: int) -> Column:
    """Build a Theta sketch of peers, hashing names first because sketches skip empty strings."""
    return F.theta_sketch_agg(F.xxhash64("peer"), lg_k).alias("sketch")


def approx_campus_visitors(school: School) -> DataFrame:
    """Return daily entry counts and estimated distinct visitors over rolling 1, 7 and 30 days."""
    daily = (
        school.time_tracking.where(is_entry())
        .groupBy("visit_date")
        .agg(F.count("*").alias("entries"), _build_peer_sketch(VISITOR_HLL_LG_K))
    )
    age_days = F.col("age")

    def estimate_visitors(days: int) -> Column:
        merged = F.theta_union_agg(
            F.when(age_days < days, F.col("sketch")), VISITOR_HLL_LG_K
        )
        return F.theta_sketch_estimate(merged).alias(f"visitors_{days}d")

    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(VISITOR_WINDOW_DAYS[-1] - 1)))
        )
        .groupBy(F.date_add("visit_date", age_days).alias("visit_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("entries"))).alias("entries"),
            *map(estimate_visitors, VISITOR_WINDOW_DAYS),
        )
        .where("entries IS NOT NULL")
    )


def approx_review_durations(school: School) -> DataFrame:
    """Estimate percentiles of review duration (first Start to first verdict) per task."""
    event_time = F.col("time_s")
    seconds = F.min(F.when(is_verdict(), event_time)) - F.min(
        F.when(is_start(), event_time)
    )
    durations = (
        school.p2p.groupBy("check_id")
        .agg(seconds.alias("seconds"))
        .where("seconds >= 0")
    )
    fractions = [percent / 100 for percent in DURATION_PERCENTILES]
    percentiles = F.percentile_approx("seconds", fractions, PERCENTILE_ACCURACY)
    return (
        durations.join(get_keyed_checks(school), "check_id")
        .groupBy("task")
        .agg(
            F.count("*").alias("review_count"),
            *[
                percentiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(DURATION_PERCENTILES)
            ],
        )
    )


def approx_block_overlap(school: School) -> DataFrame:
    """For each pair of blocks, estimate how many peers started either and how many started both.

    The self-join is on per-block sketches, never on peer-level rows.
    """
    sketches = (
        school.checks.groupBy("task")
        .agg(_build_peer_sketch(BLOCK_SKETCH_LG_K))
        .groupBy(extract_block("task").alias("block"))
        .agg(F.theta_union_agg("sketch", BLOCK_SKETCH_LG_K).alias("sketch"))
    )
    sketches = materialize(sketches)
    blocks = sketches.agg(F.collect_list("block")).scalar()
    union_sketch = F.theta_union("sketch1", "sketch2", BLOCK_SKETCH_LG_K)
    intersection_sketch = F.theta_intersection("sketch1", "sketch2")
    return (
        sketches.toDF("block1", "sketch1")
        .withColumn("blocks", blocks)
        .withColumn("block2", F.explode("blocks"))
        .where("block1 < block2")
        .join(sketches.toDF("block2", "sketch2"), "block2")
        .select(
            "block1",
            "block2",
            F.theta_sketch_estimate(union_sketch).alias("started_either"),
            F.theta_sketch_estimate(intersection_sketch).alias("started_both"),
        )
    )
