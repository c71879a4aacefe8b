"""Predict which active peers will drop out.

A peer is active on any day with a check or a campus entry. Training uses a cutoff one horizon
earlier: features come from activity before that cutoff, and labels from whether the peer was active
between it and the prediction cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.models.logistic import fit_probability
from peerlake.reports.overview import get_peer_activity
from peerlake.school import School
from peerlake.sources.scratch import materialize

# Aggregates over a peer's active days before a cutoff. `days_ago` is 1 for the preceding day.
# Inactivity is a stronger signal for frequent visitors, so it is also measured in visits missed at
# the peer's usual rate. Check outcomes did not improve the model in backtests.
_FEATURES = {
    "days_silent": "min(days_ago)",
    "visits_missed": (
        "least(min(days_ago) * count(days_ago) / (max(days_ago) - min(days_ago) + 7), 10)"
    ),
    "log_active_days": "ln(count(days_ago))",
}


def predict_dropout(school: School, cutoff: date, horizon_days: int = 60) -> DataFrame:
    """Score the peers active within `horizon_days` before `cutoff`, using only earlier rows.

    `dropped_out` is the ground-truth label (inactive for the next horizon), included for evaluation.
    """
    # Compute each active day's age relative to both the prediction and the training cutoff.
    age = (
        F.datediff(F.lit(cutoff), "day")
        - F.col("is_training").cast("int") * horizon_days
    )
    features_df = materialize(
        get_peer_activity(school)
        .distinct()
        .withColumn("is_training", F.explode(F.lit([False, True])))
        .withColumns({"age": age, "days_ago": F.when(age > 0, age)})
        .groupBy("peer", "is_training")
        .agg(
            (~F.bool_or(F.col("age").between(1 - horizon_days, 0))).alias(
                "dropped_out"
            ),
            *[F.expr(agg_expr).alias(name) for name, agg_expr in _FEATURES.items()],
        )
        .where(F.col("days_silent") <= horizon_days)
    )
    probability = fit_probability(
        features_df.where("is_training"), list(_FEATURES), "dropped_out"
    )
    return features_df.where("NOT is_training").select(
        "peer", "dropped_out", probability.alias("dropout_probability")
    )
