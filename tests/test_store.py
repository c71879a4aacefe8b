"""Test that store commits are atomic and intermediate tables use the checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from peerlake import Store, open_school
from peerlake.sources.files import CommitLog, ConcurrentWriteError
from peerlake.sources.scratch import materialize, scratch_path, temporary_tables
from peerlake.sources.store import PARTS_PER_COMPACTION, Append, Replace, Upsert
from tests.support.tables import (
    assert_rows,
    executed_plan,
    make_df,
    settings,
    make_store,
)


def friends(spark, *rows):
    return make_df(spark, rows, "friends")


def test_appends_upserts_and_compaction_keep_latest_rows(spark, tmp_path):
    store = make_store(spark, tmp_path, friends=[(1, "a", "b"), (2, "a", "c")])
    for change in (
        Append(friends(spark, (3, "a", "d"))),
        Upsert(friends(spark, (1, "x", "b"), (3, "x", "d"), (4, "x", "e")), ["id"]),
        Upsert(friends(spark, (1, "y", "b")), ["id"]),
        Append(friends(spark, (5, "z", "f"))),
    ):
        store.snapshot().commit({"friends": change})
    expected = [
        (1, "y", "b"),
        (2, "a", "c"),
        (3, "x", "d"),
        (4, "x", "e"),
        (5, "z", "f"),
    ]
    assert_rows(open_school(spark, store.root).friends, expected)

    store.compact(["friends"])
    assert_rows(store.table("friends"), expected)
    assert len(store.snapshot().tables["friends"].parts) == 1
    assert store.snapshot(version=1).table("friends").count() == 2
    assert open_school(spark, tmp_path / "source").friends.count() == 2


def test_part_count_is_bounded_and_batch_key_range_is_pushed_down(spark, tmp_path):
    snapshot = make_store(
        spark, tmp_path, friends=[(0, "a", "b"), (99, "a", "b")]
    ).snapshot()
    expected = {99: "b"}
    for batch_id in range(30):
        updates = dict.fromkeys([batch_id % 4, 100 + batch_id], str(batch_id))
        df = friends(spark, *[(id_, "a", peer) for id_, peer in updates.items()])
        snapshot = snapshot.commit({"friends": Upsert(df, ["id"])})
        expected = expected | updates
        assert len(snapshot.tables["friends"].parts) <= PARTS_PER_COMPACTION + 2
    assert_rows(snapshot.table("friends").select("id", "peer2"), expected.items())

    matched_df = snapshot.touched_by(
        "friends", friends(spark, (1, "", ""), (3, "", "")), ["id"]
    )
    assert_rows(matched_df, [(1, "a", "29"), (3, "a", "27")])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        plan = executed_plan(matched_df.select("*"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        "GreaterThanOrEqual(id,1), LessThanOrEqual(id,3)" in s for s in scans
    )


def test_time_tracking_files_are_clustered_by_date(spark, tmp_path):
    swipes = [(n, "ann", date(2024, 1 + n % 12, 1), 0, 1) for n in range(600)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        change = Append(make_df(spark, swipes, "time_tracking"))
        snapshot = (
            Store.create(spark, tmp_path).snapshot().commit({"time_tracking": change})
        )
    date_range = F.array(F.min("visit_date"), F.max("visit_date"))
    file_ranges_df = (
        snapshot.table("time_tracking").groupBy(F.input_file_name()).agg(date_range)
    )
    bounds = [
        bound
        for _, file_range in sorted(file_ranges_df.collect())
        for bound in file_range
    ]
    assert len(bounds) > 4 and bounds == sorted(bounds)


def test_cloned_store_contains_only_the_ten_base_tables(spark, tmp_path):
    change = Append(friends(spark, (1, "a", "b")))
    source = Store.create(spark, tmp_path / "origin")
    source.snapshot().commit({"friends": change, "derived": change}, {"done": True})
    clone = Store.create(spark, tmp_path / "copy", source.root).snapshot()
    assert_rows(clone.school.friends, [(1, "a", "b")])
    assert len(clone.tables) == 10 and not clone.marks


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    store = Store.create(spark, tmp_path)
    df = friends(spark, (1, "a", "b"))
    failing_df = spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        store.snapshot().commit(
            {"friends": Append(df), "other": Append(failing_df)}, {"done": True}
        )
    assert store.table("friends").isEmpty() and not store.snapshot().marks


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    store = Store.create(spark, tmp_path)
    first, second = store.snapshot(), store.snapshot()
    first.commit({"friends": Replace(friends(spark, (1, "a", "b")))})
    with pytest.raises(ConcurrentWriteError):
        second.commit({"friends": Replace(friends(spark, (2, "c", "d")))})
    assert_rows(store.table("friends"), [(1, "a", "b")])


def test_highest_ids_are_persisted_in_part_metadata(spark, tmp_path):
    store = make_store(spark, tmp_path, friends=[(-7, "a", "b")], xp=[(2**40, 1, 1)])
    snapshot = store.snapshot()
    expected = {"friends": -7, "xp": 2**40, "p2p": None}
    assert snapshot.highest_ids(list(expected)) == expected
    snapshot.commit({"friends": Append(friends(spark, (9, "a", "c")))})
    assert [part.highest_id for part in store.snapshot().tables["friends"].parts] == [
        -7,
        9,
    ]


def test_commit_log_returns_latest_version_as_it_grows(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    for version in range(10):
        assert log.latest_version() == version
        log.write(version + 1, {"text": "é"})
    assert log.read(10) == {"text": "é"}


def test_job_cleans_up_only_its_own_intermediate_tables(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained_df = materialize(spark.range(3))
            with temporary_tables(spark):
                temp_file, *_ = materialize(spark.range(3)).inputFiles()
    assert (
        str(tmp_path) in temp_file
        and not Path(temp_file.removeprefix("file:")).exists()
    )
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "table")
