"""Reports on the task prerequisite tree and peer progress through it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.operators.hierarchy import find_ancestors, root_distances
from peerlake.operators.joins import lookup
from peerlake.reports.outcomes import check_outcomes, get_keyed_checks, first_passes
from peerlake.reports.roster import get_nicknames
from peerlake.school import School
from peerlake.sources.scratch import materialize, materialize_with


def _get_tasks(school: School) -> DataFrame:
    return school.tasks.withColumnRenamed("title", "task")


def _get_prerequisite_edges(school: School) -> DataFrame:
    return school.tasks.select("title", "parent_task").toDF("node", "parent")


def prerequisite_depth(school: School) -> DataFrame:
    """Return each task's number of ancestors, excluding tasks unreachable from any root."""
    return root_distances(_get_prerequisite_edges(school)).toDF("task", "prev_count")


def path_to_task(school: School, goal: str) -> DataFrame:
    """Return each peer's remaining task count and XP on the prerequisite chain up to `goal`.

    `next_task` is the unpassed task farthest from the goal. An unknown goal returns no rows.
    """
    chain, (chain_length, chain_xp) = materialize_with(
        find_ancestors(_get_prerequisite_edges(school), goal)
        .toDF("task", "distance")
        .join(_get_tasks(school), "task"),
        F.array(F.count("*"), F.zeroifnull(F.sum("max_xp"))),
    )
    chain = chain.select(
        "task", "max_xp", (chain_length - F.col("distance")).alias("step")
    )

    # At most one row per peer and step, so window partition size is bounded by the chain length.
    step_window = Window.partitionBy("peer").orderBy("step")
    filtered_school = school.with_tables(
        checks=school.checks.join(chain, "task", "left_semi")
    )
    progress = (
        first_passes(filtered_school)
        .join(chain, "task")
        .withColumn("unbroken", F.col("step") == F.row_number().over(step_window))
        .groupBy("peer")
        .agg(
            F.count("*").alias("passed"),
            F.sum("max_xp").alias("passed_xp"),
            F.count_if("unbroken").alias("passed_in_order"),
        )
    )
    remaining = (
        get_nicknames(school)
        .where(F.lit(chain_length > 0))
        .join(progress, "peer", "left")
        .select(
            "peer",
            (chain_length - F.zeroifnull("passed")).alias("tasks_left"),
            (chain_xp - F.zeroifnull("passed_xp")).alias("xp_left"),
            (F.zeroifnull("passed_in_order") + 1).alias("step"),
        )
    )
    next_tasks = chain.select("step", F.col("task").alias("next_task"))
    return remaining.join(next_tasks, "step", "left").drop("step")


def unlocked_tasks(school: School) -> DataFrame:
    """Return each peer's unlocked tasks, with the unlock date and attempt count.

    A task is unlocked if the peer has passed its direct prerequisite but not the task itself.
    """
    attempts = materialize(
        check_outcomes(school)
        .groupBy("peer", "task")
        .agg(
            F.count("*").alias("attempts"),
            F.min(F.when(F.col("succeeded"), F.col("check_date"))).alias("passed_date"),
        )
    )
    passes = lookup(
        attempts.where("passed_date IS NOT NULL"),
        get_nicknames(school),
        "peer",
        "inner",
    )
    parent_passes = passes.selectExpr(
        "peer", "task AS parent_task", "passed_date AS unlocked_date"
    )
    # Every root applies to every peer, so the collected list is no larger than one peer's result.
    roots = (
        _get_tasks(school)
        .where("parent_task IS NULL")
        .agg(F.collect_list("task"))
        .scalar()
    )
    peer_root_tasks = get_nicknames(school).select(
        "peer", F.explode(roots).alias("task")
    )
    return (
        lookup(parent_passes, _get_tasks(school), "parent_task", "inner")
        .unionByName(peer_root_tasks, allowMissingColumns=True)
        .join(attempts, ["peer", "task"], "left")
        .where("passed_date IS NULL")
        .select(
            "peer", "task", "unlocked_date", F.zeroifnull("attempts").alias("attempts")
        )
    )


def prerequisite_skips(school: School) -> DataFrame:
    """Return checks whose direct prerequisite was not passed on or before the check date."""
    checks = get_keyed_checks(school).join(
        _get_tasks(school).where("parent_task IS NOT NULL"), "task"
    )
    parent_passes = first_passes(school).toDF(
        "peer", "parent_task", "parent_passed_date"
    )
    return (
        lookup(checks, parent_passes, ["peer", "parent_task"])
        .where("parent_passed_date IS NULL OR parent_passed_date > check_date")
        .select("check_id", "peer", "task", "parent_task", "parent_passed_date")
    )


def task_funnel(school: School) -> DataFrame:
    """Count the enrolled peers who were eligible for, attempted and passed each task.

    `mean_attempts` is the mean number of checks up to the first success, among peers who passed.
    """
    sort_key = F.struct("check_date", "check_id")
    first_successes = (
        check_outcomes(school)
        .where("succeeded")
        .groupBy("peer", "task")
        .agg(F.min(sort_key).alias("first_success"))
    )
    attempt_counts = (
        lookup(get_keyed_checks(school), first_successes, ["peer", "task"])
        .groupBy("peer", "task")
        .agg(
            F.sum((sort_key <= F.col("first_success")).cast("int")).alias(
                "attempts_needed"
            )
        )
    )
    funnel = (
        lookup(attempt_counts, get_nicknames(school), "peer", "inner")
        .groupBy("task")
        .agg(
            F.count("*").alias("peers_tried"),
            F.count("attempts_needed").alias("peers_passed"),
            F.avg("attempts_needed").alias("mean_attempts"),
        )
    )
    funnel = materialize(funnel)
    parent_pass_counts = funnel.select("task", "peers_passed").toDF(
        "parent_task", "parent_passed"
    )
    peer_count = school.peers.agg(F.count("*")).scalar()
    eligible = F.when(F.isnull("parent_task"), peer_count).otherwise(
        F.zeroifnull("parent_passed")
    )
    return (
        _get_tasks(school)
        .join(funnel, "task", "left")
        .join(parent_pass_counts, "parent_task", "left")
        .select(
            "task",
            eligible.alias("peers_eligible"),
            F.zeroifnull("peers_tried").alias("peers_tried"),
            F.zeroifnull("peers_passed").alias("peers_passed"),
            "mean_attempts",
        )
    )
