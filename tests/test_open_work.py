"""Test that incrementally tracked open work matches a full recompute for any batch boundaries."""

from collections import defaultdict
from datetime import date, time

import pytest

from peerlake import Store
from peerlake.plans import incremental
from peerlake.sources.store import Append, Snapshot
from peerlake.writes import calls
from peerlake.writes.open_work import OPEN_WORK, track_open_work, unfinished_work
from peerlake.writes.requests import REQUEST_LOOKUPS
from tests.support.one_by_one import ReferenceProcessor
from tests.support.results import run_query
from tests.support.tables import (
    assert_rows,
    assert_school,
    make_df,
    read_folder,
    make_store,
)

DAY = date(2025, 1, 1)
MINIMAL_TABLES = {"peers": [("ann", DAY), ("bob", DAY)], "tasks": [("a", None, 100)]}


def reference_open_work(reference):
    awarded = {award.check_id for award in reference.tables["xp"]}
    reviews = defaultdict(list)
    for check in reference.checks.values():
        p2p, verter = (reference.events[name][check.id] for name in ("p2p", "verter"))
        for event in p2p:
            reviews[event.checking_peer, check.peer, check.task].append(event)
        if {event.state for event in verter} & {"Start", "Success", "Failure"} == {
            "Start"
        }:
            yield "grading", check.id, None, *check[1:]
        latest_states = {event.state for event in p2p[-1:] + verter[-1:]}
        if p2p and check.id not in awarded and latest_states == {"Success"}:
            yield "xp", check.id, None, *check[1:]
    for (reviewer, *_), events in reviews.items():
        if max(events).state == "Start":
            check = reference.checks[max(event.check_id for event in events)]
            yield "review", check.id, reviewer, *check[1:]


def run_reference_processor(folder):
    tables = read_folder(folder)
    reference = ReferenceProcessor(tables)
    reference.take_all(tables["requests"])
    return reference


@pytest.mark.parametrize("school, batches", [("sample", 3), ("messy", 1), ("empty", 2)])
def test_incremental_open_work_matches_full_recompute(spark, folders, school, batches):
    expected = list(reference_open_work(run_reference_processor(folders[school])))
    assert school == "empty" or len({row[0] for row in expected}) == 3
    result = run_query(
        incremental.track_open_work, spark, folders[school], batches=batches
    )
    assert_rows(result, expected)


def test_bucketed_store_produces_the_same_open_work_and_tables(
    spark, folders, tmp_path, as_if_large
):
    reference = run_reference_processor(folders["messy"])
    options = {"batches": 2, "store": tmp_path}
    result = incremental.track_open_work(spark, folders["messy"], **options)
    assert_rows(result, reference_open_work(reference))
    store = Store(spark, tmp_path)
    assert_school(store.snapshot().school, reference.tables)
    expected_for_peer = [
        row for row in reference_open_work(reference) if row[3] == "ann "
    ]
    assert_rows(unfinished_work(store, "ann "), expected_for_peer)


def test_each_call_updates_open_work_for_its_check(spark, tmp_path):
    store = make_store(spark, tmp_path, **MINIMAL_TABLES)
    track_open_work(store)
    steps = [
        (
            calls.record_review,
            ("ann", "bob", "a", "Start", time(1)),
            [("review", 1, "bob")],
        ),
        (
            calls.record_review,
            ("ann", "bob", "a", "Success", time(2)),
            [("xp", 1, None)],
        ),
        (calls.record_grading, ("ann", "a", "Start", time(3)), [("grading", 1, None)]),
        (calls.record_grading, ("ann", "a", "Success", time(4)), [("xp", 1, None)]),
        (calls.award_xp, (1, 100), []),
    ]
    for call, arguments, pending in steps:
        call(store, *arguments, DAY)
        assert_rows(
            store.table(OPEN_WORK), [(*work, "ann", "a", DAY) for work in pending]
        )


def test_open_work_reflects_external_writes_and_survives_a_failed_commit(
    spark, tmp_path, monkeypatch
):
    store = make_store(
        spark, tmp_path, **MINIMAL_TABLES, checks=[(n, "ann", "a", DAY) for n in (1, 2)]
    )
    successful_reviews = make_df(
        spark, [(n, n, "bob", "Success", 0) for n in (1, 2)], "p2p"
    )
    track_open_work(store).laid_out(REQUEST_LOOKUPS).commit(
        {"p2p": Append(successful_reviews)}
    )
    store.compact(["p2p", OPEN_WORK])
    pending = [("xp", n, None, "ann", "a", DAY) for n in (1, 2)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Snapshot, "publish", lambda *_: 1 / 0)
        calls.award_xp(store, 1, 5)
    assert_rows(unfinished_work(store, "ann"), pending)
    calls.award_xp(store, 1, 5)
    assert_rows(store.table(OPEN_WORK), pending[1:])
