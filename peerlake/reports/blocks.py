"""Participation and completion reports for curriculum blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.numbers import truncated_percent
from peerlake.functions.titles import extract_block, is_in_block
from peerlake.operators.joins import lookup
from peerlake.reports.outcomes import check_outcomes, first_passes, filter_to_checks
from peerlake.school import School


def _tasks_in_block(school: School, block: str) -> DataFrame:
    return school.tasks.where(is_in_block("title", block)).select(
        F.col("title").alias("task")
    )


def block_finishers(school: School, block: str) -> DataFrame:
    """Return peers who passed a block's last task, with their first pass date, earliest first.

    The last task is the lexicographically greatest title, so `K9_...` sorts after `K10_...`.
    """
    last_task = _tasks_in_block(school, block).agg(F.max("task")).scalar()
    return (
        first_passes(
            filter_to_checks(school, school.checks.where(F.col("task") == last_task))
        )
        .select("peer", F.col("passed_date").alias("finish_date"))
        .orderBy("finish_date", "peer")
    )


def whole_block_finishers(school: School, block: str) -> DataFrame:
    """Return peers who passed every task in a block, with their completion date, latest first."""
    tasks = _tasks_in_block(school, block)
    return (
        first_passes(school)
        .join(tasks, "task", "left_semi")
        .groupBy("peer")
        .agg(F.max("passed_date").alias("finish_date"), F.count("*").alias("passed"))
        .where(F.col("passed") == tasks.agg(F.count("*")).scalar())
        .drop("passed")
        .orderBy(F.desc("finish_date"), "peer")
    )


def _flag_block_starters(school: School, block1: str, block2: str) -> DataFrame:
    """Return one row per peer who is enrolled or started either block, flagging each condition."""
    in_block1 = is_in_block("task", block1)
    in_block2 = is_in_block("task", block2)
    starters = school.checks.where(in_block1 | in_block2).select(
        "peer", F.lit(False), in_block1, in_block2
    )
    flags = ("enrolled", "one", "two")
    return (
        school.peers.selectExpr("nickname", "true", "false", "false")
        .union(starters)
        .toDF("peer", *flags)
        .groupBy("peer")
        .agg(*[F.bool_or(flag).alias(flag) for flag in flags])
    )


def block_participation(school: School, block1: str, block2: str) -> DataFrame:
    """Count peers with a check in each block, in both and in neither. The counts overlap."""
    return _flag_block_starters(school, block1, block2).selectExpr(
        "count_if(one) AS started_block1",
        "count_if(two) AS started_block2",
        "count_if(one AND two) AS started_both",
        "count_if(NOT (one OR two)) AS started_neither",
    )


def block_participation_percent(school: School, block1: str, block2: str) -> DataFrame:
    """Return the percentage of enrolled peers in each of four disjoint participation groups."""
    started_block1 = F.col("one")
    started_block2 = F.col("two")
    groups = {
        "only_block1_percent": started_block1 & ~started_block2,
        "only_block2_percent": started_block2 & ~started_block1,
        "both_percent": started_block1 & started_block2,
        "neither_percent": ~(started_block1 | started_block2),
    }
    percentages = [
        truncated_percent(F.count_if(condition), F.count("*")).alias(name)
        for name, condition in groups.items()
    ]
    return (
        _flag_block_starters(school, block1, block2).where("enrolled").agg(*percentages)
    )


def block_progress(school: School) -> DataFrame:
    """Count the tasks each peer attempted and passed in each block they started."""
    tasks = school.tasks.select(
        F.col("title").alias("task"), extract_block("title").alias("block")
    )
    block_sizes = tasks.groupBy("block").agg(F.count("*").alias("tasks_in_block"))
    attempted_tasks = (
        check_outcomes(school)
        .groupBy("peer", "task")
        .agg(F.bool_or("succeeded").alias("passed"))
    )
    progress = (
        attempted_tasks.join(tasks.where("block IS NOT NULL"), "task")
        .groupBy("peer", "block")
        .agg(
            F.count("*").alias("tasks_tried"),
            F.count_if("passed").alias("tasks_passed"),
        )
    )
    return lookup(progress, block_sizes, "block", "inner").select(
        "peer", "block", "tasks_in_block", "tasks_tried", "tasks_passed"
    )
