"""Test that a restore splits large tables into small partitions."""

from peerlake.jobs.exports import export_school
from peerlake.jobs.restore import VIOLATIONS, restore
from tests.support.tables import assert_rows, make_school, settings

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
NUM_ROWS = 40_000


def test_restore_splits_large_file_and_audits_full_tables(spark, tmp_path):
    xp_rows = [(1, None, 5), (1, None, 5), (None, None, 5), (None, None, 5)]
    friends_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id", "repeat('a', 500) AS peer1", "'b' AS peer2"
    )
    school = make_school(spark, xp=xp_rows).with_tables(friends=friends_df)
    export_school(school, str(tmp_path / "export"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        restored = restore(spark, str(tmp_path / "export"), str(tmp_path / "store"))
    assert len(restored.table("friends").inputFiles()) > 1
    assert restored.table("friends").count() == NUM_ROWS
    assert_rows(restored.table("xp"), xp_rows)
    duplicates_df = restored.table(VIOLATIONS).where("rule = 'duplicate_key'")
    assert_rows(duplicates_df, [("xp", "1", "id", "duplicate_key")])
    assert spark.conf.get(SPLIT_SIZE_CONF, None) is None
