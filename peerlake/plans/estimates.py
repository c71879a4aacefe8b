"""Approximate and predictive queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake.models import check_failure, dropout, suggestions, visitors
from peerlake.reports import estimates
from peerlake.sources.store import open_school

TRAINING_CUTOFF = date(2024, 11, 1)
FIRST_FORECAST_DAY = date(2024, 12, 18)


def approx_campus_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over rolling 7- and 30-day windows."""
    return estimates.approx_campus_visitors(open_school(spark, data_dir))


def approx_review_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of review duration per task."""
    return estimates.approx_review_durations(open_school(spark, data_dir))


def approx_block_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of blocks, how many peers started either and both."""
    return estimates.approx_block_overlap(open_school(spark, data_dir))


def predict_check_failure(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict failure probability for checks on or after `cutoff`, alongside actual outcomes."""
    return check_failure.predict_check_failure(open_school(spark, data_dir), cutoff)


def predict_dropout(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon_days: int = 60
) -> DataFrame:
    """Predict dropout probability for peers active at `cutoff`, alongside actual outcomes."""
    return dropout.predict_dropout(open_school(spark, data_dir), cutoff, horizon_days)


def learn_reviewer_suggestions(
    spark: SparkSession, data_dir: str, *, places: int = 5, hold_out: bool = True
) -> DataFrame:
    """Recommend the top `places` reviewers for each peer by predicted preference."""
    return suggestions.suggest_reviewers(open_school(spark, data_dir), places, hold_out)


def forecast_campus_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 14
) -> DataFrame:
    """Forecast daily campus visitors starting at `first_day`, alongside actual counts."""
    return visitors.forecast_campus_visitors(
        open_school(spark, data_dir), first_day, days
    )
