"""Tests for byte-exact CSV exports and lossless restores."""

from datetime import date

import pytest

from peerlake import Store, open_school
from peerlake.imports.folders import import_file, import_folder
from peerlake.jobs.exports import export_school, export_table
from peerlake.jobs.restore import VIOLATIONS, restore
from peerlake.plans import transfers
from peerlake.schema import TABLES
from peerlake.sources import csv_tables
from tests.support.line_by_line import format_csv_record
from tests.support.results import run_query
from tests.support.tables import assert_rows, assert_school, read_folder, make_school

DAY = date(2000, 1, 2)


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_checks_export_matches_reference_csv(spark, folders, school):
    checks = read_folder(folders[school])["checks"]
    expected = [(check.id, format_csv_record("checks", check, ",")) for check in checks]
    assert_rows(
        run_query(transfers.export_checks_csv, spark, folders[school]), expected
    )


@pytest.mark.parametrize("school", ["messy", "empty"])
def test_export_summary_is_exact_across_part_files(spark, folders, school, monkeypatch):
    monkeypatch.setattr(csv_tables, "MAX_RECORDS_PER_FILE", 100)
    tables = read_folder(folders[school])
    expected = [
        (
            table.file_name,
            ";".join(table.columns),
            len(tables[name]),
            sum(
                len(format_csv_record(name, row, ";").encode()) for row in tables[name]
            ),
        )
        for name, table in TABLES.items()
    ]
    assert_rows(
        run_query(transfers.export_all_tables, spark, folders[school]), expected
    )


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_backup_and_restore_is_lossless(spark, folders, tmp_path, school):
    tables = read_folder(folders[school])

    def profile_table(name):
        values = [value for row in tables[name] for value in row]
        has_ids = tables[name] and TABLES[name].key == "id"
        char_count = sum(len(value) for value in values if isinstance(value, str))
        next_id = max(tables[name]).id + 1 if has_ids else None
        return name, len(tables[name]), values.count(None), char_count, next_id

    totals_df = run_query(
        transfers.backup_and_restore, spark, folders[school], store=tmp_path
    )
    assert_rows(totals_df, map(profile_table, TABLES))
    restored = Store(spark, tmp_path).snapshot()
    assert_school(restored.school, tables)
    assert restored.table(VIOLATIONS).isEmpty() == (school != "messy")


def test_export_imports_as_delivery_but_restore_requires_empty_store(
    spark, sample_data, tmp_path
):
    source_dir = str(sample_data / "sf0.001")
    export_dir = str(tmp_path / "export")
    export_school(open_school(spark, source_dir), export_dir + "/", "\t")
    store = Store.create(spark, tmp_path / "store")
    import_folder(store, export_dir, "\t")
    assert_school(store.snapshot().school, read_folder(source_dir))
    with pytest.raises(ValueError, match="not an empty store"):
        restore(spark, export_dir, store.root, "\t")


def test_out_of_range_times_are_restored_and_reported(spark, tmp_path):
    times = [-(2**31), -3600, -1, 0, 86_399, 86_400, 360_000, 2**31 - 1]
    swipes = [(seconds, "ann", DAY, seconds, 1) for seconds in times]
    export_school(
        make_school(spark, peers=[("ann", DAY)], time_tracking=swipes),
        tmp_path / "export",
    )
    restored = restore(spark, tmp_path / "export", tmp_path / "store")
    assert_rows(restored.school.time_tracking, swipes)
    violations = [
        ("time_tracking", str(n), "time_s", "outside_day")
        for n in times[:3] + times[5:]
    ]
    assert_rows(restored.table(VIOLATIONS), violations)


def test_export_import_round_trip_preserves_line_breaks(spark, tmp_path):
    peers = [
        (name, DAY) for name in ("a\nb", "\r", "c\r\n\nd,2000-01-01", '"\n"', "plain")
    ]
    export_path = export_table(
        make_school(spark, peers=peers), "peers", tmp_path / "export"
    )
    store = Store.create(spark, tmp_path / "store")
    assert import_file(store, "peers", export_path).first().status == "loaded"
    assert_rows(store.snapshot().school.peers, peers)


def test_only_complete_export_overwrites_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for nickname in ("first", "second"):
        school = make_school(spark, peers=[(nickname, DAY)])
        export_school(school, tmp_path)
    invalid = make_school(spark, peers=[("third", DAY)]).with_tables(
        xp=school.xp.drop("xp_amount")
    )
    with pytest.raises(Exception, match="xp_amount"):
        export_school(invalid, tmp_path)
    assert_rows(
        spark.read.csv(str(tmp_path / "peers.csv"), header=True), [("second", str(DAY))]
    )
    extra_entries = {path.name for path in tmp_path.iterdir()} - {
        f"{name}.csv" for name in TABLES
    }
    assert extra_entries == {"notes.txt", "_replaced"}

    export_table(school, "peers", tmp_path)
    with pytest.raises(ValueError, match="different exports"):
        restore(spark, tmp_path, tmp_path / "store")


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "peers.csv").write_text("not ours")
    with pytest.raises(FileExistsError):
        export_table(make_school(spark), "peers", tmp_path)
    assert (tmp_path / "peers.csv").read_text() == "not ours"


@pytest.mark.parametrize("sep", ["", ",,", '"', "\n", "7"])
def test_rejects_invalid_delimiters(spark, tmp_path, sep):
    with pytest.raises(ValueError, match="delimiter"):
        export_table(make_school(spark), "peers", tmp_path, sep)
