"""Test that jobs return correct results on a store already populated by other jobs."""

from datetime import date

from peerlake import Store
from peerlake.imports.folders import import_file
from peerlake.plans import transfers, writes
from peerlake.schema import TABLES
from tests.support.tables import assert_rows, write_folder

DAY = date(2025, 1, 1)


def delivery(delivery_id, **lines_by_table):
    return [
        (delivery_id, f"{name}.csv", ",", *line)
        for name in TABLES
        for line in enumerate(["header", *lines_by_table.get(name, [])], start=1)
    ]


def start(seq, reviewer, task):
    return seq, "review", DAY, "ann", reviewer, task, "Start", 60, None, None


def test_imports_requests_and_reports_run_sequentially_on_shared_store(spark, tmp_path):
    def write_source(name, **tables):
        return write_folder(tmp_path / name, tables)

    store = Store.create(spark, tmp_path / "store")
    (tmp_path / "peers.csv").write_text("header\nann,2000-01-01\n")
    assert import_file(store, "peers", tmp_path / "peers.csv").first()[:3] == (
        1,
        "peers",
        "loaded",
    )

    swipe = "7,ann,2025-01-01,00:00:05,1"
    peers = ["bob,2000-01-01", "cy,2000-01-01"]
    tasks = ["a,,1", "b,,1"]
    lines = delivery(1, peers=peers, tasks=tasks) + delivery(2, time_tracking=[swipe])
    deliveries_dir = write_source(
        "deliveries", import_lines=[(n, *line) for n, line in enumerate(lines)]
    )
    inserted_df = transfers.import_badge_files(spark, deliveries_dir, store=store.root)
    assert_rows(inserted_df, [(7, 2, "ann", DAY, 5, 1)])
    log_df = transfers.import_deliveries(spark, deliveries_dir, store=store.root)
    totals_df = log_df.groupBy("delivery_id", "status").agg(
        {"*": "count", "rows_added": "sum"}
    )
    assert_rows(
        totals_df.select("delivery_id", "status", "count(1)", "sum(rows_added)"),
        [(1, "loaded", 10, 4), (2, "duplicate_key", 10, 0)],
    )

    first_batch_dir = write_source(
        "first", requests=[start(1, "bob", "a"), start(2, "cy", "a")]
    )
    assert_rows(
        writes.apply_point_transfers(spark, first_batch_dir, store=store.root),
        [(1, "bob", "ann", 1, "inserted"), (2, "cy", "ann", 1, "inserted")],
    )
    second_batch_dir = write_source(
        "second", requests=[start(3, "bob", "b"), start(4, "ann", "b")]
    )
    assert_rows(
        writes.apply_point_transfers(spark, second_batch_dir, store=store.root).drop(
            "checked_peer"
        ),
        [
            (1, "bob", 2, "updated"),
            (2, "cy", 1, "unchanged"),
            (3, "ann", 1, "inserted"),
        ],
    )

    published_df = transfers.publish_reports(spark, second_batch_dir, store=store.root)
    assert dict(published_df.collect())["net_transfers"] == 3
    version = store.snapshot().version
    transfers.publish_reports(spark, second_batch_dir, store=store.root)
    assert store.snapshot().version == version

    store_copy = Store.create(spark, tmp_path / "copy", source=store.root)
    assert transfers.import_badge_files(
        spark, deliveries_dir, store=store_copy.root
    ).isEmpty()
