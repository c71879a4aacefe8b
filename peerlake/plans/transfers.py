"""Queries that import or export data and report what was written."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.imports import deliveries, quarantine, uploads, write_rules
from peerlake.imports.channels import VALID_LINES, Channel
from peerlake.jobs import (
    exports,
    ledger_repair,
    publishing,
    refresh,
    replication,
    restore,
)
from peerlake.plans.defaults import YEAR_END, working_copy
from peerlake.schema import TABLES
from peerlake.sources.csv_tables import read_raw_records
from peerlake.sources.scratch import scratch_path
from peerlake.sources.store import open_school
from peerlake.sources.tables import read_table
from peerlake.writes.requests import apply_requests


def import_deliveries(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Import each ten-file delivery atomically."""
    lines = read_table(spark, data_dir, "import_lines")
    snapshot = deliveries.import_deliveries(working_copy(spark, data_dir, store), lines)
    return Channel().own(snapshot.table(deliveries.IMPORT_LOG))


def explain_refused_deliveries(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Import deliveries and return the files and lines that caused each rejection."""
    lines = read_table(spark, data_dir, "import_lines")
    snapshot = deliveries.import_deliveries(working_copy(spark, data_dir, store), lines)
    return Channel().own(snapshot.table(deliveries.IMPORT_FAULTS)).drop("line_text")


def import_multiline_records(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Parse uploads that may contain multiline quoted fields and return each record's outcome."""
    lines = read_table(spark, data_dir, "upload_lines")
    snapshot = uploads.stage_uploads(working_copy(spark, data_dir, store), lines)
    return snapshot.table(uploads.RECORD_LOG)


def import_badge_files(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Import each badge file atomically and return the inserted swipes."""
    lines = read_table(spark, data_dir, "import_lines")
    table = "time_tracking"
    snapshot = deliveries.import_table_files(
        working_copy(spark, data_dir, store), lines, table
    )
    inserted_rows = Channel(scope=table).own(snapshot.written_here(table))
    return inserted_rows.select(
        "id", "delivery_id", "peer", "visit_date", "time_s", "state"
    )


def import_with_quarantine(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load valid input lines and quarantine invalid ones with a rejection reason."""
    lines = read_table(spark, data_dir, "import_lines")
    snapshot = quarantine.import_with_quarantine(
        working_copy(spark, data_dir, store), lines
    )
    return (
        Channel(scope=VALID_LINES)
        .own(snapshot.table(quarantine.LINE_LOG))
        .drop("delivery_id")
    )


def import_with_write_rules(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Import deliveries, transferring points for reviews and validating XP awards."""
    snapshot = deliveries.import_deliveries(
        working_copy(spark, data_dir, store),
        read_table(spark, data_dir, "import_lines"),
        load=write_rules.load_with_write_rules,
    )
    return write_rules.summarize_write_rules(snapshot)


def load_apply_report(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Import the deliveries, apply the requests and report every peer's totals."""
    return refresh.load_apply_report(
        working_copy(spark, data_dir, store),
        read_table(spark, data_dir, "import_lines"),
        read_table(spark, data_dir, "requests"),
    )


def replicate_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Capture import, request and repair changes and replay them on a copy of the initial state."""
    source_store = working_copy(spark, data_dir)
    initial_snapshot = source_store.snapshot()
    deliveries.import_deliveries(
        source_store, read_table(spark, data_dir, "import_lines")
    )
    apply_requests(source_store, read_table(spark, data_dir, "requests"))
    ledger_repair.repair_ledger(source_store)
    changes_dir = target or scratch_path(spark, "changes")
    replication.write_changes(initial_snapshot, source_store.snapshot(), changes_dir)
    changes = replication.read_changes(spark, changes_dir)
    replication.apply_changes(working_copy(spark, data_dir, store), changes)
    return changes


def export_checks_csv(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the checks table as CSV and return the raw records written."""
    school = open_school(spark, data_dir)
    csv_path = exports.export_table(
        school, "checks", target or scratch_path(spark, "export"), ","
    )
    return read_raw_records(spark, TABLES["checks"], csv_path, ",").selectExpr(
        "bigint(substring_index(line_text, ',', 1)) AS id", "line_text"
    )


def export_all_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None, sep: str = ";"
) -> DataFrame:
    """Export all ten tables as CSV, using the file names the importer expects."""
    export_dir = target or scratch_path(spark, "export")
    return exports.export_school(open_school(spark, data_dir), export_dir, sep)


def backup_and_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    store: str | None = None,
    sep: str = "|",
) -> DataFrame:
    """Export the school tables, restore them into an empty store and return its control totals."""
    export_dir = target or scratch_path(spark, "export")
    exports.export_school(open_school(spark, data_dir), export_dir, sep)
    restored = restore.restore(
        spark, export_dir, store or scratch_path(spark, "store"), sep
    )
    return restore.profile_tables(restored)


def publish_reports(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish the seventeen standard reports as tables and return their row counts."""
    target_store = working_copy(spark, data_dir, store)
    return publishing.publish_reports(target_store.snapshot(), target_store, YEAR_END)
