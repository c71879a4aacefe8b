"""Check generic operators against brute-force results and verify their skew handling."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from peerlake.operators import thresholds, voting
from peerlake.operators.batches import split_by_range
from peerlake.operators.hierarchy import find_ancestors, root_distances
from peerlake.operators.joins import join_many, lookup
from peerlake.operators.ranking import top_with_ties
from peerlake.operators.timeline import (
    highest,
    in_hot_group,
    latest,
    look_back,
    lowest,
    total,
)
from peerlake.operators.voting import most_voted
from peerlake.reports.social import recommended_by_mutual_friends, recommended_reviewers
from tests.support.tables import (
    assert_rows,
    executed_plan,
    make_df,
    make_school,
    settings,
)


def make_skewed_df(spark, num_rows):
    """Return an (id, key) DataFrame where every third row has key 0 and other keys are unique."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("split", [False, True])
def test_look_back_matches_reference_loop(spark, as_if_large, split):
    rng = Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "z", None]), position, value)
        for position in range(400)
        for value in [rng.randint(-9, 9) if rng.random() < 0.03 else None]
    ]
    expected, history_by_key = [], {}
    for key, position, value in rows:
        history = history_by_key.setdefault(key, [])
        stats = (history[-1], min(history), max(history)) if history else (None,) * 3
        expected.append((key, position, value, *stats, sum(history)))
        history += [] if value is None else [value]

    rng.shuffle(rows)
    aggregates = {
        agg.__name__: agg(F.col("value")) for agg in (latest, lowest, highest, total)
    }
    df = make_df(spark, rows, "key string, position int, value int")
    assert_rows(look_back(df, ["key"], ["position"], aggregates, split), expected)


def test_hot_group_is_detected_and_evenly_partitioned(spark):
    df = make_skewed_df(spark, 600_000)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert in_hot_group(df, ["id"]) is False
        is_hot = in_hot_group(df, ["key"])
        partition_stats_df = (
            look_back(df, ["key"], ["id"], {"before": total(F.lit(1))}, is_hot)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.expr("count_if(key = 0)"), F.max("before"))
        )
        _, max_rows, max_hot_rows, max_running_count = map(
            max, zip(*partition_stats_df.collect())
        )
    assert max_rows < 600_000 / 10 and max_hot_rows < 200_000 / 10
    assert max_running_count == 199_999


def test_lookup_uses_skew_join_between_two_aggregations(spark):
    df = make_skewed_df(spark, 200_000)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup(df, df.groupBy("key").count(), "key")
        totals = (
            joined.groupBy("key")
            .agg(F.expr("sum(id * count) AS total"))
            .agg(F.max("total"))
        )
        assert "skew=true" in executed_plan(totals)


def test_top_with_ties_filters_before_shuffle(spark):
    plan = executed_plan(top_with_ties(make_skewed_df(spark, 100), ["key"], "id"))
    assert "Partial" in plan[plan.index("Exchange") :].splitlines()[1]


@pytest.fixture(scope="module")
def links(spark):
    chain = [(str(n), str(n - 1) if n else None) for n in range(300)]
    unrooted = [
        ("a", "b"),
        ("b", "c"),
        ("c", "b"),
        ("self", "self"),
        ("x", "y"),
        ("y", "gone"),
    ]
    return make_df(spark, chain + unrooted, "node string, parent string")


def test_root_distances_have_no_depth_limit(links):
    assert_rows(root_distances(links), [(str(n), n) for n in range(300)])


@pytest.mark.parametrize(
    "chain",
    [
        [str(n) for n in range(63, -1, -1)],
        ["0"],
        ["a", "b", "c"],
        ["self"],
        ["x", "y"],
        [],
    ],
)
def test_find_ancestors_stops_at_roots_cycles_and_missing_nodes(links, chain):
    start = chain[0] if chain else "gone"
    assert_rows(
        find_ancestors(links, start),
        [(node, steps) for steps, node in enumerate(chain)],
    )


@pytest.mark.parametrize(
    "hub_ballots, collectors, affordable",
    [(2, 4, 1), (100, 4, 1), (1, 40, 1), (1, 8, 5)],
)
def test_most_voted_matches_brute_force(
    spark, monkeypatch, hub_ballots, collectors, affordable
):
    for name, value in {
        "FIRST_DEPTH": 1,
        "DEEPENING": 2,
        "AFFORDABLE_SHARE": affordable,
    }.items():
        monkeypatch.setattr(thresholds, name, value)
    monkeypatch.setattr("peerlake.operators.voting.HUB_BALLOTS", hub_ballots)
    monkeypatch.setattr("peerlake.operators.joins.MATCHES_PER_SHARD", 2)
    rng = Random(0)

    def generate_weighted_edges(num_sources):
        """Generate many small disjoint graphs to cover every kind of tie and self-vote."""
        return [
            (src, dst, rng.choice([1, 1, 1, 1, 2, 3]))
            for offset in range(0, 2_000, collectors)
            for src in range(offset, offset + num_sources)
            for dst in range(offset, offset + 4)
            if rng.random() < 0.55
        ]

    links = generate_weighted_edges(collectors)
    ballots = generate_weighted_edges(4)
    votes, max_votes = Counter(), Counter()
    for collector, voter, trust in links:
        for _, candidate, weight in (
            ballot for ballot in ballots if ballot[0] == voter
        ):
            votes[collector, candidate] += trust * weight * (candidate != collector)
            max_votes[collector] = max(
                max_votes[collector], votes[collector, candidate]
            )
    winners_df = most_voted(
        make_df(spark, links, "collector int, voter int, trust bigint"),
        make_df(spark, ballots, "voter int, candidate int, weight bigint"),
    )
    assert_rows(
        winners_df,
        [(*pair, n) for pair, n in votes.items() if 0 < n == max_votes[pair[0]]],
    )


@pytest.mark.parametrize("hubs, others", [(1, 200_000), (2, 100_000), (3, 100_000)])
def test_most_voted_avoids_join_explosion_on_hubs(spark, hubs, others):
    pairs_df = spark.range(1, others + 1).selectExpr(
        "id", f"explode(sequence(1L, {hubs})) AS voter"
    )
    links_df = pairs_df.selectExpr("id AS collector", "voter", "1L AS trust")
    ballots_df = pairs_df.selectExpr(
        "voter", "id AS candidate", "greatest(4 - id, 1) AS weight"
    )
    winners_df = most_voted(links_df, ballots_df).groupBy("candidate", "votes").count()
    assert_rows(winners_df, [(1, 3 * hubs, others - 1), (2, 2 * hubs, 1)])


@pytest.mark.parametrize(
    "report, votes", [(recommended_reviewers, 4), (recommended_by_mutual_friends, 2)]
)
def test_mixed_hubs_keep_joins_small_and_preserve_ties(
    spark, monkeypatch, report, votes
):
    """Link 4,950 peers to pairs of 100 hubs, each recommending two peers twice and 1,000 once."""
    join_row_counts = []

    def join_many_spy(*args):
        joined_df = join_many(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    for module in (thresholds, voting):
        monkeypatch.setattr(module, "join_many", join_many_spy)
    pairs = list(combinations(map(str, range(100)), 2))
    friends = [(0, hub, f"peer {pair}") for pair in pairs for hub in pair]
    name_expr = "IF(id < 400, concat('star ', id div 200), concat('other ', id)) AS recommended_peer"
    school = make_school(spark, friends=friends).with_tables(
        peers=spark.range(100).selectExpr("string(id) AS nickname"),
        recommendations=spark.range(100_400).selectExpr(
            "string(id % 100) AS peer", name_expr
        ),
    )
    expected = [(f"peer {pair}", f"star {n}", votes) for pair in pairs for n in (0, 1)]
    assert_rows(report(school), expected)
    assert sum(join_row_counts) < 15 * len(friends)


def test_join_many_distributes_single_key_across_all_partitions(spark):
    left_df, right_df = (
        spark.range(10_000).selectExpr("id < 0 AS key", f"id AS {n}") for n in "ab"
    )
    partition_counts_df = (
        join_many(left_df, right_df, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(counts) == 10_000**2
        and len(counts) == 4
        and max(counts) < 0.4 * sum(counts)
    )


def test_batches_cover_all_rows_in_order(spark):
    ids = [-(2**63), *range(40), 39, 39, 2**63 - 1]
    batches = split_by_range(
        make_df(spark, [(id_,) for id_ in ids], "id bigint"), "id", 4
    )
    ids_per_batch = [sorted(row.id for row in batch.collect()) for batch in batches]
    assert all(ids_per_batch) and sum(ids_per_batch, []) == ids
