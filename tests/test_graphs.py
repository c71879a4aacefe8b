"""Test the iterative graph reports against plain Python reference implementations."""

from collections import defaultdict
from datetime import date

import pytest

from peerlake.plans import social
from peerlake.reports.points import review_rings
from peerlake.reports.social import friend_circles
from tests.support.results import run_query
from tests.support.tables import assert_rows, read_folder, make_school


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_friend_circles_match_connected_components(spark, folders, school):
    tables = read_folder(folders[school])
    components = {peer.nickname: {peer.nickname} for peer in tables["peers"]}
    for _, peer1, peer2 in tables["friends"]:
        if peer1 in components and peer2 in components:
            merged = components[peer1] | components[peer2]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (peer, min(members), len(members)) for peer, members in components.items()
    ]
    assert_rows(run_query(social.friend_circles, spark, folders[school]), expected)


def test_long_chain_forms_a_single_component(spark):
    names = [f"p{n:04}" for n in range(1_000)]
    school = make_school(
        spark,
        peers=[(name, date(2000, 1, 1)) for name in names],
        friends=[(id_, *pair) for id_, pair in enumerate(zip(names, names[1:]))],
    )
    assert_rows(friend_circles(school), [(name, "p0000", 1_000) for name in names])


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_reputation_matches_pagerank_power_iteration(spark, folders, school):
    tables = read_folder(folders[school])
    peers = {peer.nickname for peer in tables["peers"]}
    out_links = defaultdict(set)
    in_links = defaultdict(set)
    for _, peer, recommended in tables["recommendations"]:
        if peer != recommended and {peer, recommended} <= peers:
            out_links[peer].add(recommended)
            in_links[recommended].add(peer)
    scores = {peer: 1 / len(peers) for peer in peers}
    for _ in range(20):
        dangling_mass = sum(
            score for peer, score in scores.items() if not out_links[peer]
        )
        scores = {
            peer: (0.15 + 0.85 * dangling_mass) / len(peers)
            + 0.85
            * sum(scores[source] / len(out_links[source]) for source in in_links[peer])
            for peer in peers
        }

    rows = run_query(social.reviewer_reputation, spark, folders[school]).collect()
    assert {row.peer: row.reputation for row in rows} == pytest.approx(
        scores, rel=1e-11, abs=0
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(in_links[p])) for p in peers
    )


def test_finds_rings_through_a_hub_without_enumerating_neighbor_pairs(spark):
    hub_edges = spark.range(100_000).selectExpr(
        "id",
        "stack(2, 'hub', string(id), string(id), 'hub') AS (checking_peer, checked_peer)",
        "5",
    )
    other_edges = spark.sql("VALUES (-1, '8', '7', 3), (-2, '1', '2', 1)")
    ledger = hub_edges.union(other_edges).toDF(
        "id", "checking_peer", "checked_peer", "points_amount"
    )
    school = make_school(spark).with_tables(transferred_points=ledger)
    assert_rows(review_rings(school, min_points=2), [("7", "8", "hub", 3)])
