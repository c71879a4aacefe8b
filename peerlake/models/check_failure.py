"""Predict a check's failure probability from the history of its peer, task and reviewer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.states import is_start
from peerlake.models.logistic import fit_probability
from peerlake.operators.joins import lookup
from peerlake.reports.outcomes import check_outcomes
from peerlake.school import School
from peerlake.sources.scratch import materialize, materialize_with

# Target encodings are smoothed with this many pseudo-observations at the global failure rate.
PRIOR_CHECKS = 10

_ENTITY_COLUMNS = ("peer", "task", "reviewer")


def predict_check_failure(school: School, cutoff: date) -> DataFrame:
    """Score completed checks on or after `cutoff`, training only on earlier checks.

    `failed` is the ground-truth label, included for evaluation. It does not affect the scores.
    """
    reviewers = (
        school.p2p.where(is_start())
        .groupBy("check_id")
        .agg(F.min_by(F.xxhash64("checking_peer"), "id").alias("reviewer"))
    )
    training_label = F.when(F.col("check_date") < cutoff, F.col("failed").cast("int"))
    checks, base_rate = materialize_with(
        check_outcomes(school)
        .where("NOT pending")
        .join(reviewers, "check_id", "left")
        .select(
            "check_id",
            *_ENTITY_COLUMNS,
            "failed",
            training_label.alias("known_failure"),
        ),
        F.zeroifnull(F.avg("known_failure")),
    )
    features_df = checks
    for entity_col in _ENTITY_COLUMNS:
        features_df = _with_target_encoding(features_df, checks, entity_col, base_rate)
    features_df = materialize(features_df.drop(*_ENTITY_COLUMNS))

    feature_cols = [f"{entity_col}_risk" for entity_col in _ENTITY_COLUMNS]
    probability = fit_probability(
        features_df.where("known_failure IS NOT NULL"), feature_cols, "failed"
    )
    return features_df.where("known_failure IS NULL").select(
        "check_id", "failed", probability.alias("failure_probability")
    )


def _with_target_encoding(
    features_df: DataFrame, checks: DataFrame, entity_col: str, base_rate: float
) -> DataFrame:
    """Add the entity's smoothed historical failure rate minus `base_rate`, or 0 if it is unseen.

    Training rows use leave-one-out encoding to prevent target leakage.
    """
    residual = F.col("known_failure") - base_rate
    entity_stats = checks.groupBy(entity_col).agg(
        F.sum(residual).alias("excess"), F.count(residual).alias("seen")
    )
    loo_sum = F.col("excess") - F.zeroifnull(residual)
    loo_count = F.col("seen") - residual.isNotNull().cast("int")
    return (
        lookup(features_df, entity_stats, entity_col)
        .withColumn(
            f"{entity_col}_risk", F.zeroifnull(loo_sum / (loo_count + PRIOR_CHECKS))
        )
        .drop("excess", "seen")
    )
