"""Reports on friendships and reviewer recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.graph import symmetrize_edges, connected_components, page_rank
from peerlake.operators.joins import lookup
from peerlake.operators.voting import most_voted
from peerlake.reports.roster import get_nicknames
from peerlake.school import School
from peerlake.sources.scratch import materialize


def _get_friendship_edges(school: School) -> DataFrame:
    return school.friends.select("peer1", "peer2").toDF("src", "dst")


def get_symmetric_friendships(school: School) -> DataFrame:
    """Return distinct (peer, friend) pairs in both directions, excluding self-loops."""
    return (
        symmetrize_edges(_get_friendship_edges(school).where("src != dst"))
        .distinct()
        .toDF("peer", "friend")
    )


def get_valid_recommendations(school: School) -> DataFrame:
    """Return distinct (peer, recommended_peer) pairs, each with its lowest id.

    Both peers must be enrolled, and self-recommendations are excluded.
    """
    pairs = (
        school.recommendations.where("peer != recommended_peer")
        .groupBy("peer", "recommended_peer")
        .agg(F.min("id").alias("id"))
    )
    for join_key in ("recommended_peer", "peer"):
        pairs = lookup(pairs, get_nicknames(school, join_key), join_key, "inner")
    return pairs


def recommended_reviewers(school: School) -> DataFrame:
    """For each peer, return the reviewers most recommended by those who list them as a friend.

    Friendships are directed edges from an enrolled peer1 to peer2. Duplicate rows multiply votes.
    """
    edges = (
        school.friends.groupBy("peer2", "peer1")
        .count()
        .toDF("collector", "voter", "trust")
    )
    votes = (
        lookup(school.recommendations, get_nicknames(school), "peer", "left_semi")
        .groupBy("peer", "recommended_peer")
        .count()
        .toDF("voter", "candidate", "weight")
    )
    top_reviewers = most_voted(edges, votes).toDF("peer", "recommended_peer", "votes")
    return top_reviewers.orderBy("peer", "recommended_peer")


def recommended_by_mutual_friends(school: School) -> DataFrame:
    """For each peer, return the reviewers recommended by the most distinct friends, with ties."""
    edges = get_symmetric_friendships(school).selectExpr(
        "peer AS collector", "friend AS voter", "1L AS trust"
    )
    votes = school.recommendations.selectExpr(
        "peer AS voter", "recommended_peer AS candidate", "1L AS weight"
    ).distinct()
    return most_voted(edges, votes).toDF("peer", "recommended_peer", "friend_count")


def friend_circles(school: School) -> DataFrame:
    """Return each peer's connected component in the friendship graph, with its size.

    A component is identified by its smallest nickname.
    """
    members = materialize(
        connected_components(
            get_nicknames(school, "node"), _get_friendship_edges(school)
        )
    )
    circles = members.groupBy("component").agg(
        F.min("node").alias("circle"), F.count("*").alias("circle_size")
    )
    return lookup(members, circles, "component").selectExpr(
        "node AS peer", "circle", "circle_size"
    )


def reviewer_reputation(
    school: School, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each peer's PageRank in the recommendation graph.

    Recommendations from highly ranked peers carry more weight.
    """
    edges = materialize(
        get_valid_recommendations(school).selectExpr(
            "peer AS src", "recommended_peer AS dst"
        )
    )
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return (
        page_rank(get_nicknames(school, "node"), edges, iterations, damping)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS peer", "zeroifnull(count) AS recommenders", "score AS reputation"
        )
    )
