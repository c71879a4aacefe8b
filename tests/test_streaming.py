"""Test that streaming results are unaffected by batch boundaries, late data and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from peerlake import Store
from peerlake.imports.quarantine import QUARANTINE
from peerlake.jobs.badge_loads import DAILY_ATTENDANCE, merge_badge_load
from peerlake.plans import incremental
from peerlake.sources.files import Folder
from peerlake.sources.store import Append, Replace, Snapshot
from peerlake.streaming import ingest, views
from peerlake.streaming.inbox import read_inbox
from tests.support.line_by_line import get_primary_keys, read_records
from tests.support.messy import generate_messy_tables
from tests.support.one_by_one import ReferenceProcessor
from tests.support.results import run_query
from tests.support.tables import (
    assert_rows,
    assert_school,
    write_inbox_file,
    make_df,
    read_folder,
    make_store,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that writes input rows, fails the job after its commit, then restarts it."""
    original_commit = Snapshot.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError("stopped before the checkpoint")

    def run_with_restart(job, store, **input_tables):
        for name, rows in input_tables.items():
            write_inbox_file(tmp_path / name, name, rows)
        streams = [read_inbox(spark, tmp_path / name, name) for name in input_tables]
        with monkeypatch.context() as patch:
            patch.setattr(Snapshot, "commit", commit_then_fail)
            with pytest.raises(
                StreamingQueryException, match="stopped before the checkpoint"
            ):
                job(store, *streams).awaitTermination()
        job(store, *streams).awaitTermination()

    return run_with_restart


def test_streamed_requests_with_late_duplicates_match_reference(spark, tmp_path, feed):
    tables = generate_messy_tables(seed=4)
    requests = sorted(set(tables["requests"]), key=lambda request: request.seq)
    store = make_store(spark, tmp_path, **tables)
    feed(ingest.stream_requests, store, requests=requests[:300])
    feed(ingest.stream_requests, store, requests=requests[300:] + requests[::5])
    reference = ReferenceProcessor(tables)
    reference.take_all(requests)
    assert_school(store.snapshot().school, reference.tables)


def test_backfilled_requests_match_reference(spark, folders):
    tables = read_folder(folders["sample"])
    log = ReferenceProcessor(tables).take_all(tables["requests"])
    expected = [(request.seq, *rest) for request, *rest in log]
    assert_rows(
        run_query(incremental.stream_requests, spark, folders["sample"]), expected
    )


def test_backfilled_badge_lines_match_reference(spark, folders):
    tables = read_folder(folders["messy"])
    keys, expected = get_primary_keys(tables), []
    for record in read_records(tables["import_lines"], ["time_tracking"]):
        if (
            not record.fault
            and record.parents["peer"] in keys
            and record.key not in keys
        ):
            keys.add(record.key)
            expected.append((record.row.id, record.line.line_id, *record.row[1:]))
    assert_rows(
        run_query(incremental.stream_badge_files, spark, folders["messy"]), expected
    )


@pytest.mark.parametrize(
    "query", [incremental.stream_requests, incremental.stream_badge_files]
)
def test_empty_input_returns_empty_result(spark, folders, query):
    assert run_query(query, spark, folders["empty"]).isEmpty()


def test_quarantined_badge_line_does_not_reserve_its_id(spark, tmp_path, feed):
    store = make_store(spark, tmp_path, peers=[("ann", MONDAY)])
    texts = [
        f"5,{peer},2024-01-01,00:00:0{n},1"
        for n, peer in enumerate(["nobody", "ann", "ann"])
    ]
    lines = [
        (n, 1, "time_tracking.csv", ",", n, text) for n, text in enumerate(texts, 2)
    ]
    feed(ingest.stream_badge_files, store, import_lines=lines)
    assert_rows(store.snapshot().school.time_tracking, [(5, "ann", MONDAY, 1, 1)])
    quarantined_df = store.table(QUARANTINE).select("line_text", "reason")
    assert_rows(quarantined_df, [(texts[0], "orphan"), (texts[2], "duplicate_key")])


def test_xp_awards_are_deduplicated_across_batches(spark, tmp_path, feed):
    store = make_store(
        spark, tmp_path, tasks=[("a", None, 10)], checks=[(1, "ann", "a", MONDAY)]
    )
    at_cap, over_cap = ((seq, "xp", MONDAY, *[None] * 5, 1, seq) for seq in (10, 11))
    feed(ingest.stream_xp, store, requests=[over_cap])
    feed(ingest.stream_xp, store, requests=[at_cap, over_cap, at_cap])
    assert_rows(store.table(ingest.ACCEPTED_AWARDS), [(10, 1, 10, "ann", "accepted")])
    assert_rows(
        store.table(ingest.REJECTED_AWARDS), [(11, 1, 11, "ann", "xp_over_cap")]
    )


def test_ledger_counts_each_transfer_exactly_once(spark, tmp_path, feed):
    store = make_store(
        spark, tmp_path, checks=[(1, "ann", "a", TUESDAY), (2, "ann", "a", MONDAY)]
    )
    feed(
        views.stream_ledger,
        store,
        p2p=[(1, 1, "bob", "Start", 0), (2, 1, "cy", "Start", 0)],
    )
    feed(
        views.stream_ledger,
        store,
        p2p=[(3, 2, "bob", "Start", 0), (4, 9, "bob", "Start", 0)],
    )
    expected = [("bob", "ann", 2, TUESDAY), ("cy", "ann", 1, TUESDAY)]
    assert_rows(store.table(views.LIVE_LEDGER), expected)


def test_ledger_totals_come_from_rocksdb_state_not_output_table(spark, tmp_path, feed):
    store = make_store(spark, tmp_path, checks=[(1, "ann", "a", MONDAY)])
    feed(views.stream_ledger, store, p2p=[(1, 1, "bob", "Start", 0)])
    store.snapshot().commit(
        {views.LIVE_LEDGER: Replace(store.table(views.LIVE_LEDGER).limit(0))}
    )
    feed(views.stream_ledger, store, p2p=[(2, 1, "bob", "Start", 0)])
    assert_rows(store.table(views.LIVE_LEDGER), [("bob", "ann", 2, MONDAY)])
    offset_file = tmp_path / "store" / "_streams" / views.LIVE_LEDGER / "offsets" / "0"
    assert "RocksDBStateStoreProvider" in offset_file.read_text()


def test_ledger_stream_reads_new_checks_and_journals_each_batch_once(
    spark, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path, checks=[(1, "ann", "a", MONDAY)])
    write_inbox_file(tmp_path / "p2p", "p2p", [(1, 1, "bob", "Start", 0)])
    events_df = read_inbox(spark, tmp_path / "p2p", "p2p")
    original_move = Folder.move
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(Folder, "move", lambda *args: original_move(*args) or 1 / 0)
        views.stream_ledger(store, events_df).awaitTermination()
    query = views.stream_ledger(store, events_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        new_checks_df = make_df(spark, [(2, "ann", "b", TUESDAY)], "checks")
        store.snapshot().commit({"checks": Append(new_checks_df)})
        write_inbox_file(tmp_path / "p2p", "p2p", [(2, 2, "bob", "Start", 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(store.table(views.LIVE_LEDGER), [("bob", "ann", 2, TUESDAY)])
    assert not spark.streams.active


def test_late_swipe_is_counted_without_changing_presence(spark, tmp_path, feed):
    store = Store.create(spark, tmp_path / "store")
    feed(views.stream_campus_presence, store, time_tracking=[(1, "ann", TUESDAY, 5, 1)])
    feed(views.stream_campus_presence, store, time_tracking=[(2, "ann", MONDAY, 9, 2)])
    assert_rows(store.table(views.CAMPUS_PRESENCE), [("ann", True, TUESDAY, 5, 2)])


def test_grading_start_resets_check_success(spark, tmp_path, feed):
    store = Store.create(spark, tmp_path / "store")
    job = views.stream_check_outcomes
    feed(job, store, p2p=[(1, 1, "bob", "Success", 0)], verter=[(1, 2, "Success", 0)])
    first_check_passed = [(1, 1, 0, True, False), (2, 0, 1, False, False)]
    assert_rows(store.table(views.CHECK_OUTCOMES), first_check_passed)
    feed(job, store, p2p=[(2, 2, "bob", "Success", 0)], verter=[(2, 1, "Start", 0)])
    second_check_passed = [(1, 1, 1, False, False), (2, 1, 1, True, False)]
    assert_rows(store.table(views.CHECK_OUTCOMES), second_check_passed)


def test_new_top_task_replaces_previous_daily_leader(spark, tmp_path, feed):
    store = Store.create(spark, tmp_path / "store")
    job = views.stream_top_task_per_day
    monday_checks = [(id_, "ann", task, MONDAY) for id_, task in enumerate("aabbb")]
    feed(job, store, checks=[*monday_checks[:3], (9, "ann", "a", TUESDAY)])
    feed(job, store, checks=monday_checks[3:])
    assert_rows(store.table(views.DAILY_LEADERS), [(MONDAY, "b", 3), (TUESDAY, "a", 1)])


def test_running_stream_updates_table_after_each_batch(spark, tmp_path):
    store = Store.create(spark, tmp_path / "store")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    swipes_df = read_inbox(spark, inbox, "time_tracking")
    query = views.stream_campus_presence(store, swipes_df, interval="100 milliseconds")
    try:
        for state in (1, 2):
            write_inbox_file(
                inbox, "time_tracking", [(state, "ann", MONDAY, state, state)]
            )
            query.processAllAvailable()
            assert store.table(views.CAMPUS_PRESENCE).first().is_inside == (state == 1)
    finally:
        query.stop()


def test_badge_load_is_idempotent_and_writes_only_affected_days(spark, tmp_path):
    store = Store.create(spark, tmp_path)
    first_df = make_df(
        spark, [(1, "ann", MONDAY, 50, 1), (2, "ann", TUESDAY, 70, 2)], "time_tracking"
    )
    late_df = make_df(
        spark,
        [(3, "ann", MONDAY, 40, 1), (4, "ann", MONDAY, 60, None)],
        "time_tracking",
    )
    for swipes_df, load_id in [
        (first_df, "first"),
        (late_df, "late"),
        (first_df, "first"),
        (late_df, "late"),
    ]:
        snapshot = merge_badge_load(store, swipes_df, load_id)
    assert_rows(
        snapshot.table(DAILY_ATTENDANCE),
        [("ann", MONDAY, 2, 0, 1, 40, None), ("ann", TUESDAY, 0, 1, 0, None, 70)],
    )
    assert [part.rows for part in snapshot.tables[DAILY_ATTENDANCE].parts] == [2, 1]
