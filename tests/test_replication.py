"""Test that applying captured changes to the old state reproduces the new state exactly."""

from datetime import date

import pytest

from peerlake import Store
from peerlake.jobs.replication import (
    DivergedCopyError,
    apply_changes,
    find_changes,
    read_changes,
)
from peerlake.plans import transfers
from peerlake.schema import TABLES
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Append, Upsert
from peerlake.writes.ledger import PAIR_KEY
from tests.support.line_by_line import (
    validate_deliveries,
    get_loaded_records,
    format_csv_record,
    append_records,
)
from tests.support.messy import generate_messy_tables
from tests.support.one_by_one import ReferenceProcessor
from tests.support.results import run_query
from tests.support.tables import (
    assert_rows,
    assert_school,
    make_df,
    read_folder,
    make_school,
    make_store,
)

LEDGER = "transferred_points"


def reference_changes(old, new):
    for name in TABLES:
        before, after = (
            {r[0]: format_csv_record(name, r, ";") for r in tables[name]}
            for tables in (old, new)
        )
        for key in before.keys() | after.keys():
            change_type = (
                "inserted"
                if key not in before
                else "updated" if key in after else "deleted"
            )
            if before.get(key) != after.get(key):
                yield name, str(key), change_type, before.get(key), after.get(key)


def reference_repaired_ledger(processor):
    ids, points_by_pair = {
        row[1:3]: row.id for row in sorted(processor.tables[LEDGER], reverse=True)
    }, {}
    for event in sorted(processor.tables["p2p"]):
        if event.state == "Start" and event.check_id in processor.checks:
            pair = event.checking_peer, processor.checks[event.check_id].peer
            points_by_pair[pair] = points_by_pair.get(pair, 0) + 1
    missing_pairs = [pair for pair in points_by_pair if pair not in ids]
    ids |= {
        pair: id_
        for id_, pair in enumerate(missing_pairs, processor.highest[LEDGER] + 1)
    }
    return [(ids[pair], *pair, points) for pair, points in points_by_pair.items()]


@pytest.mark.parametrize("school", ["sample", "empty"])
def test_replicates_changes_from_import_request_and_repair_jobs(
    spark, folders, tmp_path, school
):
    old = read_folder(folders[school])
    processor = ReferenceProcessor(
        append_records(old, get_loaded_records(validate_deliveries(old)))
    )
    processor.take_all(old["requests"])
    new = processor.tables | {LEDGER: reference_repaired_ledger(processor)}
    expected = list(reference_changes(old, new))
    assert school == "empty" or len({change[2] for change in expected}) == 3
    result_df = run_query(
        transfers.replicate_changes, spark, folders[school], store=tmp_path
    )
    assert_rows(result_df, expected)
    assert_school(Store(spark, tmp_path).snapshot().school, new)


def test_replication_handles_arbitrary_states_and_is_idempotent(spark, tmp_path):
    old, new = (
        {name: generate_messy_tables(seed)[name] for name in TABLES} for seed in (1, 2)
    )
    old["tasks"] += [("x", None, 1), ("y", "", 1), ("z", None, 1)]
    new["tasks"] += [("x", "", 1), ("y", None, 1), ("z", None, 1), ("Z", None, 1)]
    new["time_tracking"] += [
        (2**62, 'a;"\r\n', date.min, -1, None),
        (-(2**62), "", date.max, 360_000, 1),
    ]
    replica = make_store(spark, tmp_path, **old)
    changes_df = materialize(
        find_changes(make_school(spark, **old), make_school(spark, **new))
    )
    assert_rows(
        changes_df.where("table_name = 'tasks'").drop("table_name"),
        [
            ("x", "updated", "x;;1", 'x;"";1'),
            ("y", "updated", 'y;"";1', "y;;1"),
            ("Z", "inserted", None, "Z;;1"),
        ],
    )
    updated = apply_changes(replica, changes_df)
    assert_school(updated.school, new)
    assert apply_changes(replica, changes_df).version == updated.version == 2
    assert find_changes(updated, make_school(spark, **new)).isEmpty()

    pairs = {row[1:3] for row in old[LEDGER]}
    matched_df = updated.touched_by(
        LEDGER, make_df(spark, old[LEDGER], LEDGER), PAIR_KEY
    )
    assert_rows(
        matched_df.select(TABLES[LEDGER].columns),
        [r for r in new[LEDGER] if r[1:3] in pairs],
    )


def test_find_changes_skips_shared_files_and_intermediate_versions(spark, tmp_path):
    source = make_store(
        spark, tmp_path, xp=[(1, 1, 5)], friends=[(1, "a", "b"), (2, "a", "b")]
    )

    def upsert_friend(id_, peer):
        df = make_df(spark, [(id_, "a", peer)], "friends")
        return source.snapshot().commit({"friends": Upsert(df, ["id"])})

    old = [upsert_friend(2, peer) for peer in "xyz"][-1]
    replica = Store.create(spark, tmp_path / "copy", source.root)
    new = [upsert_friend(*row) for row in [(1, "c"), (1, "b"), (2, "c")]][-1]
    new = new.commit({"xp": Append(make_df(spark, [(2, 1, 6)], "xp"))})
    changes_df = find_changes(old, new)
    expected = [
        ("friends", "2", "updated", "2;a;z", "2;a;c"),
        ("xp", "2", "inserted", None, "2;1;6"),
    ]
    assert_rows(changes_df, expected)
    assert not [
        path
        for path in changes_df.inputFiles()
        if "source" in path and "friends" not in path
    ]
    assert_rows(
        apply_changes(replica, changes_df).school.friends,
        [(1, "a", "b"), (2, "a", "c")],
    )


def test_diverged_replica_raises_and_is_not_modified(spark, tmp_path):
    replica = make_store(spark, tmp_path, xp=[(1, 1, 7)])
    old = make_school(spark, xp=[(1, 1, 5)])
    new = make_school(spark, xp=[(1, 1, 6), (2, 1, 6)])
    with pytest.raises(DivergedCopyError, match="xp row 1"):
        apply_changes(replica, find_changes(old, new))
    assert replica.snapshot().version == 1
    with pytest.raises(FileNotFoundError, match="no complete set"):
        read_changes(spark, tmp_path)
