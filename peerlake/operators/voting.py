"""Two-hop weighted voting that avoids join fan-out on high-degree voters (hubs)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.joins import join_many, lookup
from peerlake.operators.ranking import top_n_per_group, top_with_ties
from peerlake.operators.thresholds import find_early_winners
from peerlake.sources.scratch import materialize, materialize_counted

# A voter with more ballots than this is a hub. Without hubs, a plain join is linear in the links.
HUB_BALLOTS = 50

_PANEL_SEATS = 16
# Minimum ballot count for a panel member, as a fraction of the second-largest member's count.
_PANEL_SHARE = 1 / 8


def most_voted(links_df: DataFrame, ballots_df: DataFrame) -> DataFrame:
    """Return (collector, candidate, votes) for each collector's top candidates, including ties.

    `links_df` holds distinct (collector, voter, trust) rows and `ballots_df` distinct (voter,
    candidate, weight) rows. Trust and weight must be positive. A collector receives
    `trust * weight` for every ballot of every linked voter, unless it is itself the candidate.

    One hub per collector is handled by lookup alone. With multiple hubs, only the top ballots are
    scanned if they determine the winner, and hubs shared by many collectors are pre-aggregated.
    Only a collector with an unshared combination of hubs and no clear winner requires expanding
    the ballots of all but its largest hub.
    """
    hub_count = (
        ballots_df.groupBy("voter")
        .count()
        .agg(F.count_if(F.col("count") > HUB_BALLOTS))
        .first()[0]
    )
    if not hub_count:
        return top_with_ties(
            _sum_votes(lookup(links_df, ballots_df, "voter", "inner")),
            ["collector"],
            "votes",
        )
    voter_key = F.concat(F.lit("voter "), F.col("voter").cast("string"))
    links_df, ballots_df = (
        materialize(df.withColumn("voter", voter_key)) for df in (links_df, ballots_df)
    )
    if hub_count == 1:
        return _most_voted_skew_aware(links_df, ballots_df)
    if early_winners := list(find_early_winners(links_df, ballots_df, HUB_BALLOTS)):
        resolved_df = (
            reduce(DataFrame.union, early_winners).select("collector").distinct()
        )
        links_df = materialize(lookup(links_df, resolved_df, "collector", "left_anti"))
    return reduce(
        DataFrame.union,
        early_winners,
        _most_voted_skew_aware(*_preaggregate_shared_hubs(links_df, ballots_df)),
    )


def _sum_votes(linked_ballots_df: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        linked_ballots_df.where("candidate != collector")
        .groupBy("collector", "candidate", *extra_keys)
        .agg(F.expr("sum(trust * weight) AS votes"))
    )


def _preaggregate_shared_hubs(
    links_df: DataFrame, ballots_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return equivalent links and ballots, with widely shared hubs merged into synthetic voters.

    A collector's *panel* is its largest hubs and their trust values. A panel is pre-aggregated if
    that takes far fewer rows than expanding all but its largest hub for each of its collectors.
    The result is itself a hub, so later passes merge in smaller hubs until no panel qualifies.
    """
    while True:
        members_df, member_count = materialize_counted(
            _shared_panel_members(links_df, ballots_df)
        )
        if not member_count:
            return links_df, ballots_df
        panel_ballots_df = (
            join_many(
                members_df.select("panel", "voter", "trust").distinct(),
                ballots_df,
                ["voter"],
            )
            .groupBy(F.col("panel").alias("voter"), "candidate")
            .agg(F.expr("sum(trust * weight) AS weight"))
        )
        panel_links_df = members_df.selectExpr(
            "collector", "panel AS voter", "1L AS trust"
        ).distinct()
        other_links_df = links_df.join(members_df, ["collector", "voter"], "left_anti")
        links_df = materialize(other_links_df.unionByName(panel_links_df))
        ballots_df = ballots_df.unionByName(materialize(panel_ballots_df))


def _shared_panel_members(links_df: DataFrame, ballots_df: DataFrame) -> DataFrame:
    """Return (collector, panel, voter, trust) for the panels worth pre-aggregating."""
    hubs_df = ballots_df.groupBy("voter").count().where(F.col("count") > HUB_BALLOTS)
    hub_links_df = lookup(links_df, hubs_df, "voter", "inner")
    size_filter = (
        f"filter(seats, seat -> seat.count >= seats[1].count * {_PANEL_SHARE})"
    )
    members = F.sort_array(
        F.collect_list(F.struct("count", "voter", "trust")), asc=False
    )
    panels_df = materialize(
        top_n_per_group(
            hub_links_df, ["collector"], [F.desc("count"), "voter"], _PANEL_SEATS
        )
        .groupBy("collector")
        .agg(members.alias("seats"))
        .where("size(seats) > 1")
        .withColumn("seats", F.expr(size_filter))
        .withColumn("panel", F.sha2(F.to_json("seats"), 256))
    )
    return (
        lookup(
            panels_df,
            panels_df.groupBy("panel").agg(F.count("*").alias("collectors")),
            "panel",
        )
        .withColumn(
            "ballots", F.expr("aggregate(seats.count, 0L, (so_far, n) -> so_far + n)")
        )
        .where("double(collectors) * (ballots - seats[0].count) > 2 * ballots")
        .select("collector", "panel", F.inline("seats"))
    )


def _most_voted_skew_aware(links_df: DataFrame, ballots_df: DataFrame) -> DataFrame:
    """Compute exact winners without the Cartesian product of a hub's links and ballots.

    The ballots of a collector's main (largest) voter are never fully expanded. They serve as a
    lookup table for the candidates of its other voters. Of the remaining candidates, only those
    with the highest weight can win, so one placeholder row represents them and is expanded only if
    it wins.
    """
    main_df = materialize(_find_main_voters(links_df, ballots_df))
    placeholders_df = main_df.where("weight IS NOT NULL").withColumn(
        "votes", F.expr("trust * weight")
    )
    secondary_df = _score_secondary_candidates(links_df, ballots_df, main_df)
    candidates_df = secondary_df.unionByName(placeholders_df, allowMissingColumns=True)
    winners_df = materialize(top_with_ties(candidates_df, ["collector"], "votes"))

    output_cols = ["collector", "candidate", "votes"]
    expanded_df = join_many(
        winners_df.drop("candidate"), ballots_df, ["voter", "weight"]
    )
    return (
        winners_df.select(output_cols)
        .union(expanded_df.select(output_cols))
        .where("candidate != collector")
    )


def _find_main_voters(links_df: DataFrame, ballots_df: DataFrame) -> DataFrame:
    """Return each collector's linked voter with the most ballots.

    `weight` is that voter's highest weight for a candidate other than the collector.
    """
    voter_stats_df = (
        top_n_per_group(
            ballots_df, ["voter"], [F.desc("weight"), "candidate"], places=2
        )
        .groupBy("voter")
        .agg(
            F.min_by("candidate", "place").alias("favourite"),
            F.max("weight").alias("first_weight"),
            F.max(F.when(F.col("place") == 2, F.col("weight"))).alias("second_weight"),
        )
        .join(ballots_df.groupBy("voter").count(), "voter")
    )
    best_weight = F.expr(
        "IF(favourite = collector, second_weight, first_weight) AS weight"
    )
    return (
        lookup(links_df, voter_stats_df, "voter", "inner")
        .groupBy("collector")
        .agg(F.max(F.struct("count", "voter", "trust", best_weight)).alias("link"))
        .select("collector", "link.*")
    )


def _score_secondary_candidates(
    links_df: DataFrame, ballots_df: DataFrame, main_df: DataFrame
) -> DataFrame:
    """Compute total votes for every candidate of a collector's non-main voters."""
    main_df = main_df.selectExpr(
        "collector", "voter AS main_voter", "trust AS main_trust"
    )
    secondary_links_df = lookup(links_df, main_df, "collector", "inner").where(
        "voter != main_voter"
    )
    partial_votes_df = _sum_votes(
        join_many(secondary_links_df, ballots_df, ["voter"]), "main_voter", "main_trust"
    )
    main_ballots_df = ballots_df.withColumnRenamed("voter", "main_voter")
    return lookup(
        partial_votes_df, main_ballots_df, ["main_voter", "candidate"]
    ).selectExpr(
        "collector", "candidate", "votes + main_trust * zeroifnull(weight) AS votes"
    )
