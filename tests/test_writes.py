"""Test that the set-based write path matches the sequential reference implementation."""

from collections import Counter
from datetime import date, time

import pytest

from peerlake import Store
from peerlake.jobs.ledger_repair import LEDGER_REPAIRS, repair_ledger
from peerlake.plans import writes
from peerlake.quality.audits import audit_ledger
from peerlake.sources.store import Snapshot
from peerlake.sources.tables import read_table
from peerlake.writes import calls
from peerlake.writes.gradings import GradingTarget
from peerlake.writes.requests import (
    REJECTED_REQUESTS,
    REQUEST_LOG,
    RequestRejectedError,
    apply_requests,
)
from tests.support.messy import generate_messy_tables
from tests.support.one_by_one import ReferenceProcessor
from tests.support.results import run_query
from tests.support.tables import (
    assert_rows,
    assert_school,
    make_df,
    in_order,
    read_folder,
    make_store,
    write_folder,
)

DAY = date(2025, 1, 1)
MINIMAL_TABLES = {
    "peers": [("ann", DAY), ("bob", DAY), ("cy", DAY)],
    "tasks": [("K1_a", None, 100)],
}


def review(state, reviewer="bob", peer="ann"):
    return "review", DAY, peer, reviewer, "K1_a", state, 60, None, None


def grading(state):
    return "grading", DAY, "ann", None, "K1_a", state, 60, None, None


def award(check_id, amount):
    return "xp", DAY, None, None, None, None, None, check_id, amount


def make_requests_df(spark, requests):
    return make_df(
        spark, [(seq, *request) for seq, request in enumerate(requests)], "requests"
    )


def assert_applied(snapshot, tables, latest_pass=False):
    reference = ReferenceProcessor(tables, latest_pass)
    log = reference.take_all(tables["requests"])
    assert_rows(
        snapshot.table(REQUEST_LOG), [(*request, *rest) for request, *rest in log]
    )
    rejected = [
        (*request, outcome) for request, outcome, *_ in log if outcome != "accepted"
    ]
    assert_rows(snapshot.table(REJECTED_REQUESTS), rejected)
    assert_school(snapshot.school, reference.tables)
    return {outcome for _, outcome, *_ in log}


def test_request_sequence_exercises_each_validation_rule(spark, tmp_path):
    steps = [
        (review("Success"), "no_open_review", None),
        (award(1, 10), "invalid_request", None),
        (review("Start"), "accepted", 1),
        (review("Success", peer="Ann"), "invalid_request", None),
        (review("Start"), "review_already_open", None),
        (grading("Start"), "review_not_passed", None),
        (review("Start", reviewer="cy"), "accepted", 2),
        (review("Success"), "accepted", 1),
        (award(1, 100), "accepted", 1),
        (grading("Success"), "no_open_grading", None),
        (grading("Start"), "accepted", 1),
        (award(1, 101), "check_not_successful", None),
        (grading("Success"), "accepted", 1),
        (grading("Failure"), "no_open_grading", None),
        (grading("Start"), "grading_already_started", None),
        (award(1, 101), "xp_over_cap", None),
    ]
    requests_df = make_requests_df(spark, [request for request, _, _ in steps])
    snapshot = apply_requests(
        make_store(spark, tmp_path, **MINIMAL_TABLES), requests_df
    )
    log_df = (
        snapshot.table(REQUEST_LOG).orderBy("seq").select("outcome", "applied_check_id")
    )
    assert in_order(log_df) == [(outcome, check_id) for _, outcome, check_id in steps]
    assert_rows(
        snapshot.school.transferred_points, [(1, "bob", "ann", 1), (2, "cy", "ann", 1)]
    )


@pytest.mark.parametrize("school", ["sample", "messy"])
def test_mixed_requests_match_reference(spark, folders, tmp_path, school):
    store = Store.create(spark, tmp_path, folders[school])
    snapshot = apply_requests(store, read_table(spark, folders[school], "requests"))
    assert len(assert_applied(snapshot, read_folder(folders[school]))) == 9


def test_split_groups_and_latest_pass_match_reference(spark, tmp_path, as_if_large):
    tables = generate_messy_tables(seed=2)
    source_dir = write_folder(tmp_path / "source", tables)
    store = Store.create(spark, tmp_path / "store", source_dir)
    requests_df = read_table(spark, source_dir, "requests")
    snapshot = apply_requests(store, requests_df, GradingTarget.LATEST_PASS)
    assert_applied(snapshot, tables, latest_pass=True)


@pytest.mark.parametrize("school", ["messy", "empty"])
@pytest.mark.parametrize(
    "query, kind, latest_pass",
    [
        (writes.record_reviews, "review", False),
        (writes.record_gradings, "grading", False),
        (writes.record_gradings_latest_pass, "grading", True),
    ],
)
def test_single_request_kind_matches_reference(
    spark, folders, school, query, kind, latest_pass
):
    tables = read_folder(folders[school])
    log = ReferenceProcessor(tables, latest_pass).take_all(
        r for r in tables["requests"] if r.kind == kind
    )
    expected = [
        (request.seq, outcome, check_id) for request, outcome, check_id, _ in log
    ]
    assert_rows(run_query(query, spark, folders[school]), expected)


@pytest.mark.parametrize("school", ["messy", "empty"])
def test_ledger_upsert_matches_reference(spark, folders, school):
    tables = read_folder(folders[school])
    reference = ReferenceProcessor(tables)
    reference.take_all(
        request for request in tables["requests"] if request.kind == "review"
    )
    original_by_id = {row.id: row for row in tables["transferred_points"]}

    def get_merge_action(row):
        if row.id not in original_by_id:
            return "inserted"
        return "unchanged" if row == original_by_id[row.id] else "updated"

    expected = [
        (*row, get_merge_action(row)) for row in reference.tables["transferred_points"]
    ]
    assert_rows(
        run_query(writes.apply_point_transfers, spark, folders[school]), expected
    )


def test_apply_requests_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = make_store(spark, tmp_path, **MINIMAL_TABLES)
    requests_df = make_requests_df(spark, [review("Start"), review("Failure")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Snapshot, "publish", lambda *_: 1 / 0)
        apply_requests(store, requests_df)
    assert store.table("checks").isEmpty() and store.table("p2p").isEmpty()

    for _ in range(2):
        school = apply_requests(store, requests_df).school
        assert_rows(school.checks, [(1, "ann", "K1_a", DAY)])
        assert_rows(school.transferred_points, [(1, "bob", "ann", 1)])


def test_strict_mode_raises_and_commits_nothing(spark, tmp_path):
    store = make_store(
        spark, tmp_path, **MINIMAL_TABLES, checks=[(1, "ann", "K1_a", DAY)]
    )
    with pytest.raises(RequestRejectedError, match="request 1: xp_over_cap"):
        apply_requests(
            store, make_requests_df(spark, [award(1, 100), award(1, 101)]), strict=True
        )
    assert store.table("xp").isEmpty()


@pytest.mark.parametrize("school", ["sample", "empty"])
def test_store_assigns_sequence_numbers_and_dates_to_calls(spark, folders, school):
    tables = read_folder(folders[school])
    batch_dates = (date(2025, 1, 15), date(2025, 1, 31))
    requests = sorted(
        tables["requests"], key=lambda r: (r.request_date > batch_dates[0], r.seq)
    )
    reference = ReferenceProcessor(tables)
    log = reference.take_all(
        request._replace(
            seq=seq, request_date=batch_dates[request.request_date > batch_dates[0]]
        )
        for seq, request in enumerate(requests, start=1)
    )
    expected = [
        (
            call.seq,
            call.kind,
            outcome,
            check_id,
            check_id and reference.checks[check_id].check_date,
        )
        for call, outcome, check_id, _ in log
    ]
    assert_rows(run_query(writes.submit_calls, spark, folders[school]), expected)


def test_direct_calls_and_batch_requests_share_store_with_separate_sequences(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, **MINIMAL_TABLES)
    results = [
        calls.record_review(store, "ann", "bob", "K1_a", "Start", time(0, 1)),
        calls.record_grading(store, "ann", "K1_a", "Start", time(0, 2)),
        calls.award_xp(store, 1, 5),
    ]
    assert [(result.call_no, result.outcome) for result in results] == [
        (1, "accepted"),
        (2, "review_not_passed"),
        (3, "check_not_successful"),
    ]
    school = apply_requests(
        store, make_requests_df(spark, [review("Success"), award(1, 5)])
    ).school
    assert_rows(school.p2p, [(1, 1, "bob", "Start", 60), (2, 1, "bob", "Success", 60)])
    assert_rows(school.xp, [(1, 1, 5)])
    assert abs(school.checks.first().check_date - date.today()).days <= 1


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_repaired_ledger_passes_audit(spark, folders, tmp_path, school):
    tables = read_folder(folders[school])
    peer_by_check = {check.id: check.peer for check in tables["checks"]}
    start_events = [
        e
        for e in sorted(tables["p2p"])
        if e.state == "Start" and e.check_id in peer_by_check
    ]
    points_by_pair = Counter(
        (event.checking_peer, peer_by_check[event.check_id]) for event in start_events
    )
    expected = []
    for row in sorted(tables["transferred_points"]):
        amount = points_by_pair.pop(row[1:3], None)
        action = {None: "deleted", row.points_amount: "unchanged"}.get(
            amount, "updated"
        )
        expected.append((*row, amount, action))
    for id_, (pair, amount) in enumerate(
        points_by_pair.items(), start=expected[-1][0] + 1 if expected else 1
    ):
        expected.append((id_, *pair, None, amount, "inserted"))

    assert_rows(
        run_query(writes.repair_ledger, spark, folders[school], store=tmp_path),
        expected,
    )
    repaired_store = Store(spark, tmp_path)
    assert audit_ledger(repaired_store.snapshot().school).isEmpty()
    repair_ledger(repaired_store)
    expected_repairs = [(*row, 2) for row in expected if row[-1] != "unchanged"]
    assert_rows(repaired_store.table(LEDGER_REPAIRS), expected_repairs)
