"""Default parameters and working store for the ready-to-run queries."""

from datetime import date

from pyspark.sql import SparkSession

from peerlake.reports.standard import ReportParameters
from peerlake.sources.scratch import scratch_path
from peerlake.sources.store import Store

# Parameters for the school's 2024 year-end report.
YEAR_END = ReportParameters(
    campus_day=date(2024, 10, 18),
    finished_block="K",
    compared_blocks=("NET", "B"),
    passed_tasks=("K2_text_tools", "K3_number_mill"),
    unpassed_task="K5_tiny_heap",
    today=date(2024, 12, 31),
)


def working_copy(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> Store:
    """Return a working store for write queries, so that `data_dir` is never modified.

    The store is created on first use at `store_path`. By default it goes in the cluster's shared
    scratch directory, where it lasts for the lifetime of the application. Pass the same
    `store_path` again to resume an interrupted run.
    """
    return Store.create(
        spark, store_path or scratch_path(spark, "store"), source=data_dir
    )
