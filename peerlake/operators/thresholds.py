"""Early termination for vote counting, using only the top-ranked ballots of each hub.

Implements the threshold algorithm of Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware" (2003), for all collectors at once. Each hub's ballots are sorted and scanned to a given
depth, then exact totals are looked up for the candidates seen so far. If the best total exceeds
the upper bound for unseen candidates, the collector is resolved, including ties. Unresolved
collectors are scanned again at eight times the depth.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.joins import join_many, lookup
from peerlake.operators.ranking import top_with_ties
from peerlake.operators.timeline import in_hot_group, number_rows
from peerlake.sources.scratch import materialize, materialize_counted

FIRST_DEPTH = 4
DEEPENING = 8
# Keep scanning for a collector while the cost in rows is below this fraction of a full vote count.
AFFORDABLE_SHARE = 1.0

_VOTE = ["collector", "candidate"]


def find_early_winners(
    links_df: DataFrame, ballots_df: DataFrame, hub_threshold: int
) -> Iterator[DataFrame]:
    """Yield (collector, candidate, votes) DataFrames for multi-hub collectors that resolve early.

    See `most_voted` for the input schemas. A hub is a voter with more than `hub_threshold` ballots.
    """
    voters_df = (
        ballots_df.groupBy("voter")
        .count()
        .withColumn("is_hub", F.col("count") > hub_threshold)
    )
    size_exprs = (
        "count_if(is_hub) AS hubs",
        "sum(IF(is_hub, 0, count)) AS other_ballots",
        "sum(count) - max(count) AS all_votes",
    )
    pending_df = (
        lookup(links_df, voters_df, "voter", "inner")
        .groupBy("collector")
        .agg(*map(F.expr, size_exprs))
    )
    depth, ranked_df = FIRST_DEPTH, None
    while True:
        cost = F.expr(f"(other_ballots + double(hubs) * {depth}) * (hubs + 1)")
        should_scan = (F.col("hubs") > 1) & (
            cost < F.col("all_votes") * AFFORDABLE_SHARE
        )
        pending_df, pending_count = materialize_counted(pending_df.where(should_scan))
        if not pending_count:
            return
        if ranked_df is None:
            ranked_df = materialize(
                _rank_ballots(lookup(ballots_df, voters_df, "voter"))
            )
        pending_links_df = materialize(
            lookup(links_df, pending_df, "collector", "left_semi")
        )
        winners_df = materialize(_winners_at_depth(depth, pending_links_df, ranked_df))
        yield winners_df
        pending_df = pending_df.join(
            winners_df.select("collector").distinct(), "collector", "left_anti"
        )
        depth *= DEEPENING


def _rank_ballots(ballots_df: DataFrame) -> DataFrame:
    """Rank each hub's ballots by descending weight in `place`. Non-hub ballots get rank 0.

    Ties are broken in favour of candidates with more weight from other hubs (`elsewhere`).
    """
    hub_ballots_df = ballots_df.where("is_hub")
    totals_df = hub_ballots_df.groupBy("candidate").agg(
        F.sum("weight").alias("overall")
    )
    sort_keys_df = lookup(hub_ballots_df, totals_df, "candidate").selectExpr(
        "voter",
        "candidate",
        "weight",
        "overall - weight AS elsewhere",
        "-weight AS lighter",
        "-overall AS rarer",
    )
    order = ["lighter", "rarer", "candidate"]
    split = in_hot_group(hub_ballots_df, ["voter"])
    ranked_df = number_rows(sort_keys_df, ["voter"], order, "place", split).drop(
        "lighter", "rarer"
    )
    non_hub_df = ballots_df.where("NOT is_hub").selectExpr(
        "voter", "candidate", "weight", "0L AS place"
    )
    return ranked_df.unionByName(non_hub_df, allowMissingColumns=True)


def _winners_at_depth(
    depth: int, links_df: DataFrame, ranked_df: DataFrame
) -> DataFrame:
    head_df = ranked_df.where(F.col("place") <= depth)
    tail_df = ranked_df.where(F.col("place") > depth)
    tail_bounds_df = tail_df.groupBy("voter").agg(
        F.max("weight").alias("most"), F.max("elsewhere").alias("most_elsewhere")
    )
    link_bounds_df = materialize(lookup(links_df, tail_bounds_df, "voter", "inner"))
    partial_votes_df = materialize(
        join_many(links_df, head_df.select("voter", "candidate", "weight"), ["voter"])
        .where("candidate != collector")
        .groupBy(_VOTE)
        .agg(F.expr("sum(trust * weight) AS votes"))
    )
    hub_links_df = link_bounds_df.select("collector", "voter", "trust")
    probes_df = join_many(partial_votes_df.select(_VOTE), hub_links_df, ["collector"])
    tail_matches_df = lookup(probes_df, tail_df, ["voter", "candidate"], "inner")
    totals_df = (
        partial_votes_df.union(tail_matches_df.selectExpr(*_VOTE, "trust * weight"))
        .groupBy(_VOTE)
        .agg(F.sum("votes").alias("votes"))
    )
    return (
        lookup(
            top_with_ties(totals_df, ["collector"], "votes"),
            _compute_thresholds(link_bounds_df),
            "collector",
        )
        .where("votes > zeroifnull(threshold)")
        .select(*_VOTE, "votes")
    )


def _compute_thresholds(link_bounds_df: DataFrame) -> DataFrame:
    """Compute each collector's upper bound on the votes of any unseen candidate.

    Uses the tighter of two bounds: the sum of every hub's highest-weight unscanned ballot, or a
    candidate's ballot from one hub plus its weight from the others. The second bound still
    separates candidates when all ballots have the same weight.
    """
    all_hubs_bound = "sum(trust * most)"
    candidate_bound = "max(trust * most) + max(trust) * max(most_elsewhere)"
    threshold = F.expr(f"least({all_hubs_bound}, {candidate_bound}) AS threshold")
    return link_bounds_df.groupBy("collector").agg(threshold)
