"""Test that initializing open-work tracking on a large store minimizes reads and shuffles."""

from datetime import date

from peerlake.sources.layouts import write_partitioned
from peerlake.writes.open_work import OPEN_WORK, open_work, track_open_work
from tests.support.effort import effort_of
from tests.support.tables import assert_rows, make_school, settings, make_store

DAY = date(2024, 1, 1)


def test_partitioned_write_reads_and_shuffles_rows_once(spark, tmp_path):
    df = spark.range(5_000).selectExpr("string(id) AS name")
    with effort_of(spark) as metrics:
        layout = write_partitioned(df, ["name"], 5_000, str(tmp_path / "layout"))
    assert (metrics.read, metrics.shuffled) == (5_000, 5_000)
    assert_rows(spark.read.parquet(layout.path).select("name"), df.collect())


def test_partitioned_write_splits_skewed_key_across_tasks(spark, tmp_path):
    df = spark.range(50_000, numPartitions=4).selectExpr(
        "'hot' AS name", "xxhash64(id) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        write_partitioned(df, ["name"], 50_000, str(tmp_path / "layout"))
    assert len(list(tmp_path.rglob("*.parquet"))) > 1


def test_unmatched_start_is_evaluated_across_checks_of_same_task(spark, tmp_path):
    checks = [
        (n, peer, "a", DAY) for n, peer in enumerate(["ann", "ann", "cy", "cy"], 1)
    ]
    events = [(1, "Start"), (2, "Success"), (4, "Failure"), (3, "Start")]
    p2p = [(n, check_id, "bob", state, 0) for n, (check_id, state) in enumerate(events)]
    store = make_store(spark, tmp_path, checks=checks, p2p=p2p, xp=[(1, 2, 5)])
    assert_rows(
        track_open_work(store).table(OPEN_WORK), [("review", 4, "bob", "cy", "a", DAY)]
    )


def test_initial_open_work_query_scans_each_table_once(spark, tmp_path, as_if_large):
    ids = range(300)
    tables = {
        "checks": [(n, f"p{n}", "a", DAY) for n in ids],
        "p2p": [(n, n, "bob", "Start", 0) for n in ids]
        + [(300 + n, n, "bob", "Success", 0) for n in ids[1:]],
        "verter": [(1, 1, "Start", 0)],
        "xp": [(n, n, 5) for n in ids[3:]],
    }
    school = make_store(spark, tmp_path, **tables).snapshot().school
    expected = [
        ("review", 0, "bob", "p0"),
        ("grading", 1, None, "p1"),
        ("xp", 2, None, "p2"),
    ]
    with effort_of(spark) as metrics:
        assert_rows(open_work(school), [(*row, "a", DAY) for row in expected])
    assert metrics.read == sum(map(len, tables.values()))


def test_open_work_handles_nulls_unknown_states_and_duplicate_ids(spark):
    peers = ["ann", "bob", "cy", "di", None, "ed"]
    checks = [(n, peer, "a", DAY) for n, peer in enumerate(peers, 1)] + [
        (6, "flo", "a", DAY)
    ]
    p2p = [
        *[(1, 1, None, "Start")] * 2,
        *[(2, 2, "ann", "Start"), (3, 2, "ann", None)],
        *[(4, 3, "ann", "Success"), (5, 3, "bob", "success")],
        *[(6, 4, "ann", "Start"), (7, 4, "bob", "Success"), (None, 4, "bob", "Start")],
        *[
            (8, 5, "ann", "Success"),
            (9, 6, "ann", "Success"),
            (10, None, "ann", "Start"),
        ],
    ]
    school = make_school(spark, checks=checks, p2p=[(*event, 0) for event in p2p])
    expected = [
        ("review", 1, None, "ann"),
        ("review", 4, "ann", "di"),
        ("xp", 4, None, "di"),
        ("xp", 6, None, "flo"),
    ]
    assert_rows(open_work(school), [(*row, "a", DAY) for row in expected])
