"""End-to-end CLI tests, from store initialization to reporting."""

from datetime import date

import pytest

from peerlake.cli import main
from tests.support.tables import assert_rows, write_inbox_file, write_folder


def run(*args):
    main([str(arg) for arg in args])


def test_query_accepts_typed_options(spark, tmp_path):
    write_inbox_file(
        tmp_path / "time_tracking.parquet",
        "time_tracking",
        [(1, "ann", date.min, 60, 1)],
    )
    options = ["--before", "00:01:01", "--min-entries", 1, "--out", tmp_path / "out"]
    run("run", "early_arrivers", tmp_path, *options)
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [("ann", 1)])


def test_import_stream_and_read_back(spark, tmp_path, capsys):
    store_dir = tmp_path / "store"
    peers_csv = tmp_path / "peers.csv"
    peers_csv.write_text("nickname;birthday\nann;2000-01-01\n")
    run("init", store_dir)
    run("import", store_dir, peers_csv, "--table", "peers", "--sep", ";")
    with pytest.raises(SystemExit, match="refused: duplicate_key"):
        run("import", store_dir, peers_csv, "--table", "peers", "--sep", ";")

    write_inbox_file(
        tmp_path / "time_tracking",
        "time_tracking",
        [(1, "ann", date(2024, 1, 2), 60, 1)],
    )
    run("stream", store_dir, tmp_path, "campus_presence")
    capsys.readouterr()
    run("table", store_dir, "campus_presence")
    assert "|ann |true     |2024-01-02|" in capsys.readouterr().out


def test_replicated_changes_appear_in_replica_open_work(spark, tmp_path, capsys):
    tables = {
        "checks": [(7, "ann", "a", date(2024, 1, 2))],
        "p2p": [(1, 7, "bob", "Start", 0)],
    }
    replica = tmp_path / "copy"
    changes = tmp_path / "changes"
    run("init", replica)
    run(
        "diff",
        replica,
        write_folder(tmp_path / "origin", tables),
        changes,
        "--old-version",
        1,
    )
    run("replicate", changes, replica)
    run("track", replica)
    capsys.readouterr()
    run("open-work", replica, "--peer", "ann")
    assert "|review   |7       |bob          |ann |" in capsys.readouterr().out


def test_missing_store_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="is not a store"):
        run("compact", tmp_path)
