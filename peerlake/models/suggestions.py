"""Suggest reviewers that a peer is likely to recommend.

Peers mostly recommend someone they have interacted with, so candidates are drawn from a peer's
contacts and ranked by a model trained on existing recommendations. Peers with too few contacts fall
back to the most recommended reviewers. Every step is linear in the input size, with no all-pairs
scoring.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.models.logistic import fit_probability
from peerlake.operators.joins import lookup
from peerlake.operators.ranking import top_n_per_group
from peerlake.operators.timeline import number_rows
from peerlake.reports.roster import sum_per_peer
from peerlake.reports.social import get_valid_recommendations
from peerlake.school import School
from peerlake.sources.scratch import materialize

# Minimum number of recommendations a peer must have made for one to be held out for evaluation.
MIN_PAIRS_FOR_HOLDOUT = 3

_PAIR_KEY = ["peer", "candidate"]
_SIGNALS = [
    "recommended",
    "recommended_back",
    "is_friend",
    "points_paid",
    "points_received",
]
_FEATURES = {
    "recommended_back": "sign(recommended_back)",
    "is_friend": "sign(is_friend)",
    "was_reviewer": "sign(points_paid)",
    "log_points_paid": "log1p(points_paid)",
    "log_points_received": "log1p(points_received)",
    # Exclude the peer's own recommendation to prevent target leakage.
    "log_recommenders": "log1p(recommenders - recommended)",
}


def split_last_recommendations(school: School) -> DataFrame:
    """Return valid recommendations, flagging each eligible peer's latest one as `is_held_out`."""
    pairs = materialize(get_valid_recommendations(school))
    is_eligible = F.count("*") >= MIN_PAIRS_FOR_HOLDOUT
    last_ids = pairs.groupBy("peer").agg(
        F.when(is_eligible, F.max("id")).alias("last_id")
    )
    return lookup(pairs, last_ids, "peer").selectExpr(
        *pairs.columns, "id <=> last_id AS is_held_out"
    )


def suggest_reviewers(
    school: School, top_n: int = 5, hold_out: bool = False
) -> DataFrame:
    """Return the `top_n` highest-scoring reviewers each peer hasn't recommended yet.

    Only peers who have made a recommendation are included. With `hold_out`, the pairs flagged by
    `split_last_recommendations` are excluded from the input so they can serve as a test set.
    """
    recommendations = (
        split_last_recommendations(school).where("NOT is_held_out")
        if hold_out
        else get_valid_recommendations(school)
    )
    recommendations = materialize(
        recommendations.select("peer", "recommended_peer").toDF(*_PAIR_KEY)
    )
    popularity = _rank_by_popularity(school, recommendations)

    popular_pairs = _popular_candidates(recommendations, popularity, top_n)
    candidates = _sum_signals(
        [*_interaction_signals(school, recommendations), popular_pairs]
    )
    recommenders = recommendations.select("peer").distinct()
    features_df = materialize(
        lookup(
            lookup(candidates, recommenders, "peer", "inner"),
            popularity,
            "candidate",
            "inner",
        )
        .where("peer != candidate")
        .selectExpr(
            *_PAIR_KEY,
            "recommended > 0 AS is_recommended",
            f"{' + '.join(_SIGNALS[1:])} > 0 AS is_contact",
            *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
        )
    )
    score = fit_probability(
        features_df.where("is_contact"), list(_FEATURES), "is_recommended"
    )
    scored_df = features_df.where("NOT is_recommended").select(
        *_PAIR_KEY, score.alias("score")
    )
    return top_n_per_group(
        scored_df, ["peer"], [F.desc("score"), "candidate"], top_n
    ).selectExpr("peer", "place", "candidate AS suggested_peer", "score")


def _rank_by_popularity(school: School, recommendations: DataFrame) -> DataFrame:
    """Rank all peers as candidates by recommender count. `standing` is the 1-based rank."""
    counts = sum_per_peer(
        school, recommendations.selectExpr("candidate AS peer", "1 AS recommenders")
    )
    counts = counts.selectExpr(
        "peer AS candidate", "recommenders", "-recommenders AS best_first"
    )
    ranked_df = number_rows(counts, [], ["best_first", "candidate"], "standing")
    return materialize(ranked_df.drop("best_first"))


def _interaction_signals(school: School, recommendations: DataFrame) -> list[DataFrame]:
    """Return a (peer, candidate, *signals) DataFrame per interaction source, in both directions."""
    points_expr = "greatest(points_amount, 0)"
    return [
        recommendations.selectExpr(
            "stack(2, peer, candidate, 1, 0, candidate, peer, 0, 1)"
            " AS (peer, candidate, recommended, recommended_back)"
        ),
        school.friends.selectExpr(
            "stack(2, peer1, peer2, 1, peer2, peer1, 1) AS (peer, candidate, is_friend)"
        ),
        school.transferred_points.selectExpr(
            f"stack(2, checked_peer, checking_peer, {points_expr}, 0,"
            f" checking_peer, checked_peer, 0, {points_expr})"
            " AS (peer, candidate, points_paid, points_received)"
        ),
    ]


def _sum_signals(sources: list[DataFrame]) -> DataFrame:
    union_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return union_df.groupBy(_PAIR_KEY).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _SIGNALS]
    )


def _popular_candidates(
    recommendations: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return pairs that include each peer's `top_n` most popular eligible candidates.

    The peer and the reviewers they already recommended are ineligible. Each top eligible candidate
    is either in the overall `top_n` or at most `top_n` ranks below an ineligible one.
    """
    self_pairs = recommendations.selectExpr("peer", "peer AS candidate").distinct()
    ineligible_pairs = lookup(
        recommendations.union(self_pairs), popularity, "candidate", "inner"
    )
    next_ranks = F.sequence(F.col("standing") + 1, F.col("standing") + top_n)
    candidate_ranks = (
        ineligible_pairs.select("peer", "standing")
        .union(self_pairs.selectExpr("peer", "0"))
        .select("peer", F.explode(next_ranks).alias("standing"))
    )
    return lookup(candidate_ranks, popularity, "standing", "inner").select(_PAIR_KEY)
