"""Queries on blocks and prerequisites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peerlake.plans.defaults import YEAR_END
from peerlake.reports import blocks, curriculum, sql_api
from peerlake.sources.store import open_school


def block_finishers(
    spark: SparkSession, data_dir: str, *, block: str = YEAR_END.finished_block
) -> DataFrame:
    """Return peers who passed the last task in `block`, with the completion date."""
    return blocks.block_finishers(open_school(spark, data_dir), block)


def whole_block_finishers(
    spark: SparkSession, data_dir: str, *, block: str = YEAR_END.finished_block
) -> DataFrame:
    """Return peers who passed every task in `block`, with the completion date."""
    return blocks.whole_block_finishers(open_school(spark, data_dir), block)


def sql_report_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    block_names: Sequence[str] = ("K", "kx", "NET", "B", "WEB", "ZZ"),
) -> DataFrame:
    """Query the finishers of several blocks through the reports' SQL API."""
    params = {f"block{i}": name for i, name in enumerate(block_names)}
    queries = [
        f"SELECT :{name} AS block, * FROM block_finishers(:{name})" for name in params
    ]
    return sql_api.run(
        open_school(spark, data_dir), " UNION ALL ".join(queries), params
    )


def block_participation(
    spark: SparkSession,
    data_dir: str,
    *,
    block1: str = YEAR_END.compared_blocks[0],
    block2: str = YEAR_END.compared_blocks[1],
) -> DataFrame:
    """Count peers who started each of two blocks, both, or neither."""
    return blocks.block_participation(open_school(spark, data_dir), block1, block2)


def block_participation_percent(
    spark: SparkSession,
    data_dir: str,
    *,
    block1: str = YEAR_END.compared_blocks[0],
    block2: str = YEAR_END.compared_blocks[1],
) -> DataFrame:
    """Return the percentages of peers who started only one of two blocks, both, or neither."""
    return blocks.block_participation_percent(
        open_school(spark, data_dir), block1, block2
    )


def block_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted and passed tasks per peer and block."""
    return blocks.block_progress(open_school(spark, data_dir))


def prerequisite_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's direct and transitive prerequisites."""
    return curriculum.prerequisite_depth(open_school(spark, data_dir))


def path_to_task(
    spark: SparkSession, data_dir: str, *, goal: str = "OPS3_hollow_harbor"
) -> DataFrame:
    """Summarize each peer's remaining tasks and XP on the path to `goal`."""
    return curriculum.path_to_task(open_school(spark, data_dir), goal)


def unlocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks each peer is eligible to attempt next."""
    return curriculum.unlocked_tasks(open_school(spark, data_dir))


def prerequisite_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checks that took place before the task's prerequisite was passed."""
    return curriculum.prerequisite_skips(open_school(spark, data_dir))


def task_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible, attempted and passed peer counts per task, with mean attempts to pass."""
    return curriculum.task_funnel(open_school(spark, data_dir))
