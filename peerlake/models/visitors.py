"""Forecast daily campus visitors as a weekly trend multiplied by day-of-week seasonality.

Both are fitted on the full history, with more weight on recent weeks. Outliers far above their
weekday's typical count, such as an open evening, are clipped first so they don't skew the fit.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.reports.attendance import campus_days
from peerlake.school import School
from peerlake.sources.scratch import materialize_with

HALF_LIFE_WEEKS = 6

# Daily counts are capped at this multiple of the centered rolling median for the same weekday.
OUTLIER_FACTOR = 1.5
OUTLIER_WEEKS_AROUND = 3


def forecast_campus_visitors(
    school: School, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date`, training only on earlier days.

    `visitors` is the actual number of distinct peers with an entry, included for evaluation.
    """
    daily_counts, history_days = materialize_with(
        campus_days(school).groupBy("visit_date").agg(F.count("*").alias("visitors")),
        F.greatest(F.datediff(F.lit(start_date), F.min("visit_date")), F.lit(0)),
    )
    # The remaining steps have one row per day, so their size is bounded by the date range.
    calendar = (
        school.spark.range(-history_days, horizon_days, numPartitions=1)
        .select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("visit_date"),
            (F.col("id") / 7).alias("week"),
            F.pmod("id", 7).alias("weekday"),
        )
        .join(daily_counts, "visit_date", "left")
        .fillna(0, ["visitors"])
    )
    profiles = _weekday_profiles(calendar.where("week < 0"))
    growth_rate = profiles.agg(
        F.try_divide(F.sum("covariance"), F.expr("sum(level * variance)"))
    )
    trend = 1 + F.zeroifnull(growth_rate.scalar()) * (F.col("week") - F.col("centre"))
    return (
        calendar.where("week >= 0")
        .join(profiles, "weekday", "left")
        .withColumn("forecast", F.greatest(F.col("level") * trend, F.lit(0.0)))
        .select("visit_date", "visitors", "forecast")
        .orderBy("visit_date")
    )


def _weekday_profiles(history: DataFrame) -> DataFrame:
    """Compute per-weekday weighted moments for a linear regression of visitors on week."""
    window = Window.partitionBy("weekday").orderBy("week")
    window = window.rowsBetween(-OUTLIER_WEEKS_AROUND, OUTLIER_WEEKS_AROUND)
    upper_bound = F.percentile("visitors", 0.5).over(window) * OUTLIER_FACTOR
    week = F.col("week")
    clipped_visitors = F.col("crowd")
    weight = F.pow(F.lit(2), week / HALF_LIFE_WEEKS)

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return (
        history.withColumn("crowd", F.least("visitors", upper_bound))
        .groupBy("weekday")
        .agg(
            mean(clipped_visitors).alias("level"),
            mean(week).alias("centre"),
            F.round(mean(week * week) - mean(week) ** 2, 9).alias("variance"),
            (mean(week * clipped_visitors) - mean(week) * mean(clipped_visitors)).alias(
                "covariance"
            ),
        )
    )
