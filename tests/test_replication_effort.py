"""Test that insert-only changes are replicated without shuffling the inserted rows."""

import pytest

from peerlake import Store
from peerlake.jobs.replication import (
    DivergedCopyError,
    apply_changes,
    read_changes,
    write_changes,
)
from peerlake.sources.store import Append, Replace
from tests.support.effort import effort_of
from tests.support.tables import assert_rows, make_df, make_store

NUM_ADDED_ROWS = 5_000


def test_updating_one_table_does_not_shuffle_inserts_into_another(spark, tmp_path):
    source = make_store(spark, tmp_path, xp=[(1, 1, 5), (2, 2, 5)])
    replica = Store.create(spark, tmp_path / "copy", source.root)
    friends_df = spark.range(NUM_ADDED_ROWS).selectExpr(
        "id", "'a;b' AS peer1", "'' AS peer2"
    )
    xp_rows = [(1, 1, 5), (2, 2, None)]
    old = source.snapshot()
    new = old.commit(
        {"friends": Append(friends_df), "xp": Replace(make_df(spark, xp_rows, "xp"))}
    )
    with effort_of(spark) as metrics:
        write_changes(old, new, tmp_path / "changes")
        apply_changes(replica, read_changes(spark, tmp_path / "changes"))
    assert metrics.shuffled < NUM_ADDED_ROWS / 10
    assert_rows(replica.table("friends"), friends_df.collect())
    assert_rows(replica.table("xp"), xp_rows)


def test_inserts_are_written_directly_to_target_tables(spark, tmp_path):
    source = make_store(spark, tmp_path)
    replica = Store.create(spark, tmp_path / "copy", source.root)
    friends_df = spark.range(NUM_ADDED_ROWS).selectExpr(
        "id", "'ann' AS peer1", "string(NULL) AS peer2"
    )
    old = source.snapshot()
    write_changes(
        old, old.commit({"friends": Append(friends_df)}), tmp_path / "changes"
    )
    with effort_of(spark) as metrics:
        apply_changes(replica, read_changes(spark, tmp_path / "changes"))
    # Allow four scans of the inserts: row count, key range, key lookup and write.
    assert metrics.read <= 4 * NUM_ADDED_ROWS
    assert_rows(replica.table("friends"), friends_df.collect())


def test_apply_changes_handles_null_keys_duplicates_and_missing_rows(spark, tmp_path):
    def make_changes_df(*rows):
        ddl = "table_name string, row_key string, old_record string, new_record string"
        return spark.createDataFrame(rows, ddl)

    replica = make_store(spark, tmp_path)
    inserts = [("xp", None, None, ";1;5"), *[("xp", "2", None, "2;2;")] * 2]
    no_ops = [("friends", "1", "1;ann;bob", None), ("peers", "ann", None, None)]
    updated = apply_changes(replica, make_changes_df(*inserts, *no_ops))
    assert_rows(replica.table("xp"), [(None, 1, 5), (2, 2, None), (2, 2, None)])
    assert (
        apply_changes(replica, make_changes_df(*inserts[1:], *no_ops)).version
        == updated.version
    )
    with pytest.raises(DivergedCopyError, match="friends row 1"):
        apply_changes(
            replica, make_changes_df(("friends", "1", "1;ann;bob", "1;ann;cy"))
        )
