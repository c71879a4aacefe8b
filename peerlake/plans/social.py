"""Queries on friendships, recommendations and reviews."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.reports import reviewing, social
from peerlake.sources.store import open_school


def recommended_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewers most often recommended by each peer's friends."""
    return social.recommended_reviewers(open_school(spark, data_dir))


def recommended_by_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's top reviewers by the number of distinct friends recommending them."""
    return social.recommended_by_mutual_friends(open_school(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the friendship graph."""
    return social.friend_circles(open_school(spark, data_dir))


def reviewer_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewers, weighting each recommendation by the recommender's reputation."""
    return social.reviewer_reputation(open_school(spark, data_dir))


def reviewer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts, outcomes, median duration and recommender count per reviewer."""
    return reviewing.reviewer_scorecard(open_school(spark, data_dir))
