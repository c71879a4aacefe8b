"""Queries on review points."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.reports import points
from peerlake.sources.store import open_school


def net_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net review points transferred between each pair of peers."""
    return points.net_transfers(open_school(spark, data_dir))


def point_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's net change in points from the ledger."""
    return points.point_balance(open_school(spark, data_dir))


def point_balance_from_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's net change in points from pairwise net transfers."""
    return points.point_balance_from_net(open_school(spark, data_dir))


def point_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's daily running balance from the review log."""
    return points.point_balance_history(open_school(spark, data_dir))


def review_rings(
    spark: SparkSession, data_dir: str, *, min_points: int = 2
) -> DataFrame:
    """Find three-peer transfer cycles with at least `min_points` on every edge."""
    return points.review_rings(open_school(spark, data_dir), min_points)
