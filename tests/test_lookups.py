"""Test that small batches and single calls prune scans of a large store without changing results."""

from contextlib import contextmanager
from datetime import date, time
from pathlib import Path

import pytest

from peerlake import Store
from peerlake.imports.records import find_stored_keys
from peerlake.operators.timeline import TASK_ROWS_SETTING
from peerlake.sources import layouts
from peerlake.sources.layouts import KeySet
from peerlake.sources.store import Replace, Upsert
from peerlake.streaming import ingest, views
from peerlake.streaming.inbox import read_inbox
from peerlake.writes import calls
from peerlake.writes.open_work import OPEN_WORK, track_open_work, unfinished_work
from peerlake.writes.requests import REQUEST_LOG, REQUEST_LOOKUPS
from tests.support.tables import (
    assert_rows,
    write_inbox_file,
    executed_plan,
    make_df,
    settings,
    make_store,
)

DAY = date(2024, 1, 1)
CHECKS, PEERS = 300_000, 150_000
REQUEST_INPUT_TABLES = ["peers", "checks", "p2p", "verter", "xp", "transferred_points"]


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a large store where check n belongs to peer n % PEERS.

    Each check has a successful review from the next peer. Checks with even IDs have an XP award.
    """
    ids = spark.range(CHECKS, numPartitions=8)
    events = spark.range(2 * CHECKS, numPartitions=8)
    event_exprs = [
        "IF(id % 2 = 0, 'Start', 'Success') state",
        "pmod(hash(id), 86400) time_s",
    ]

    def peer_sql(id_expr):
        return f"concat('p', ({id_expr}) % {PEERS})"

    tables = {
        "peers": spark.range(PEERS).selectExpr(
            f"{peer_sql('id')} nickname", f"date'{DAY}' birthday"
        ),
        "tasks": make_df(spark, [("a", None, 10)], "tasks"),
        "checks": ids.selectExpr(
            "id", f"{peer_sql('id')} peer", "'a' task", f"date'{DAY}' check_date"
        ),
        "p2p": events.selectExpr(
            "id",
            "id div 2 check_id",
            f"{peer_sql('id div 2 + 1')} checking_peer",
            *event_exprs,
        ),
        "verter": events.selectExpr("id", "id div 2 check_id", *event_exprs),
        "xp": ids.where("id % 2 = 0").selectExpr("id", "id check_id", "5 xp_amount"),
        "transferred_points": spark.range(PEERS).selectExpr(
            "id",
            f"{peer_sql('id + 1')} checking_peer",
            f"{peer_sql('id')} checked_peer",
            "2 points_amount",
        ),
    }
    store = Store.create(spark, tmp_path_factory.mktemp("large"))
    store.snapshot().commit({table: Replace(df) for table, df in tables.items()})
    track_open_work(store).laid_out(REQUEST_LOOKUPS)
    return store


def total_parquet_bytes(*folders):
    paths = [Path(folder.removeprefix("file:")) for folder in folders]
    return sum(
        file.stat().st_size for path in paths for file in path.rglob("*.parquet")
    )


@contextmanager
def touching_at_most(max_fraction, store, *tables):
    """Assert that the block reads less than `max_fraction` of the tables' size in bytes.

    Reads from any file count towards the limit. Writes must stay below a tenth of it.
    """

    def get_bytes_read():
        fs_stats = store.spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    table_bytes = total_parquet_bytes(
        *[part.path for name in tables for part in store.snapshot().tables[name].parts]
    )
    # Disable vectored reads, which the Hadoop file system statistics don't count.
    conf = {"parquet.hadoop.vectored.io.enabled": "false"}
    read_before = get_bytes_read()
    stored_before = total_parquet_bytes(store.root)
    with settings(store.spark, conf):
        yield
    assert 0 < get_bytes_read() - read_before < max_fraction * table_bytes
    assert (
        total_parquet_bytes(store.root) - stored_before
        < max_fraction * table_bytes / 10
    )


def count_scanned_rows(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    scans = [leaf for leaf in leaves if "parquet" in leaf.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def make_inbox_stream(spark, tmp_path, name, rows):
    write_inbox_file(tmp_path / name, name, rows)
    return read_inbox(spark, tmp_path / name, name)


def test_requests_with_sparse_keys_read_a_small_fraction_of_the_store(
    spark, large, tmp_path
):
    requests = [
        (1, "review", DAY, "p10", "p11", "a", "Start", 0, None, None),
        (2, "grading", DAY, "p99999", None, "a", "Start", 0, None, None),
    ]
    stream = make_inbox_stream(spark, tmp_path, "requests", requests)
    with touching_at_most(0.15, large, *REQUEST_INPUT_TABLES):
        ingest.stream_requests(large, stream).awaitTermination()
    log = large.table(REQUEST_LOG).select("seq", "outcome")
    assert_rows(log, [(1, "accepted"), (2, "grading_already_started")])
    assert_rows(
        large.table("transferred_points").where("id = 10"), [(10, "p11", "p10", 3)]
    )


def test_awards_on_old_and_new_checks_skip_intermediate_rows(spark, large, tmp_path):
    awards = [
        (n, "xp", DAY, *[None] * 5, id_, 10) for n, id_ in enumerate([1, CHECKS - 1])
    ]
    with touching_at_most(0.1, large, "checks", "p2p", "verter"):
        ingest.stream_xp(
            large, make_inbox_stream(spark, tmp_path, "requests", awards)
        ).awaitTermination()
    assert_rows(
        large.table(ingest.ACCEPTED_AWARDS).select("peer"),
        [("p1",), (f"p{PEERS - 1}",)],
    )


def test_ledger_looks_up_only_referenced_checks(spark, large, tmp_path):
    starts = [(n, id_, "p7", "Start", 0) for n, id_ in enumerate([3, PEERS + 3])]
    with touching_at_most(0.15, large, "checks"):
        views.stream_ledger(
            large, make_inbox_stream(spark, tmp_path, "p2p", starts)
        ).awaitTermination()
    assert_rows(large.table(views.LIVE_LEDGER), [("p7", "p3", 2, DAY)])


def test_single_call_and_open_work_lookup_stay_within_io_limits(large):
    with touching_at_most(0.1, large, *REQUEST_INPUT_TABLES):
        new_check_id = calls.record_review(
            large, "p21", "p22", "a", "Start", time(1), DAY
        ).applied_check_id
    with touching_at_most(0.1, large, OPEN_WORK):
        pending = unfinished_work(large, "p21").select("waits_for", "check_id")
        assert_rows(pending, [("review", new_check_id), ("xp", 21), ("xp", PEERS + 21)])


def test_lookup_with_more_keys_than_buckets_uses_page_skipping(spark, large):
    peer_task_pairs = [(f"p{n}", "a") for n in range(1000, PEERS, 3000)]
    keys = KeySet(make_df(spark, peer_task_pairs, "peer string, task string"))
    matched = large.snapshot().matching("checks", keys)
    assert (
        matched.count() == 2 * len(peer_task_pairs)
        and count_scanned_rows(matched) < CHECKS / 10
    )
    assert "PartitionFilters: [_bucket" in executed_plan(matched)


def test_multiple_key_ranges_prune_unbucketed_files(spark, large):
    ids = make_df(
        spark, [(1,), (CHECKS - 2,), (CHECKS - 1,), (None,)], "check_id bigint"
    )
    matched = large.snapshot(version=2).matching("p2p", KeySet(ids))
    assert matched.count() == 6 and count_scanned_rows(matched) < 2 * CHECKS / 10


def test_delivery_referencing_an_old_row_skips_intermediate_rows(spark, large):
    ids = [1, *range(2 * CHECKS - 100, 2 * CHECKS + 100)]
    keys = [("p2p", str(id_)) for id_ in ids] + [("xp", None)]
    keys_df = make_df(spark, keys, "table_name string, row_key string")
    matched = find_stored_keys(large.snapshot(version=2).school, keys_df)
    assert_rows(matched, keys[:101])
    assert count_scanned_rows(matched) < 2 * CHECKS / 10


def test_large_batch_range_filter_excludes_the_gap_between_old_and_new_ids(spark):
    new_ids = spark.range(10**9, 10**9 + 10**8, 500)
    old_ids = spark.range(0, 10**6, 10**4)
    range_filter = KeySet(new_ids.union(old_ids)).in_ranges()
    assert new_ids.union(old_ids).where(~range_filter).isEmpty()
    assert spark.range(10**6, 10**9, 10**4).where(range_filter).isEmpty()


@pytest.mark.parametrize("max_hashes", [1_000, 1])
def test_lookups_match_a_filter_after_upserts_and_deletes(
    spark, tmp_path, monkeypatch, max_hashes
):
    monkeypatch.setattr(layouts, "MAX_HASHES", max_hashes)
    ids = [-(2**63), *(n**5 for n in range(-20, 20)), 2**63 - 1]
    expected = {id_: (id_, f"p{id_ % 7}", "old") for id_ in ids}
    snapshot = make_store(spark, tmp_path, friends=expected.values()).snapshot()
    with settings(spark, {TASK_ROWS_SETTING: "5"}):
        lookups = [("friends", ["id"]), ("friends", ["peer1"]), ("absent", ["id"])]
        snapshot = snapshot.laid_out(lookups)
        for step in range(7):
            changed = {
                id_: (id_, f"p{id_ % 7}", str(step)) for id_ in ids[step : step + 2]
            }
            df = make_df(spark, changed.values(), "friends").selectExpr(
                "*", "id % 3 = 0 AS gone"
            )
            snapshot = snapshot.commit({"friends": Upsert(df, ["id"], removes="gone")})
            expected |= changed
            expected = {
                n: row for n, row in expected.items() if n % 3 or n not in changed
            }
    assert [len(part.layouts) for part in snapshot.tables["friends"].parts] == [2, 2, 0]
    assert_rows(snapshot.table("friends"), expected.values())
    for lookup_ids in (ids[:2], ids[::2], ids[-1:], []):
        matched = snapshot.matching(
            "friends", KeySet(make_df(spark, zip(lookup_ids), "id bigint"))
        )
        assert_rows(matched, [expected[id_] for id_ in lookup_ids if id_ in expected])
    names = KeySet(make_df(spark, [("p1",), ("p6",), ("P2",), (None,)], "peer1 string"))
    matched = snapshot.matching("friends", names)
    assert_rows(matched, [row for row in expected.values() if row[1] in ("p1", "p6")])
