"""Line-level imports: load valid lines and quarantine invalid ones with a rejection reason."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.imports.channels import FEED, VALID_LINES, STREAM, Channel
from peerlake.imports.deliveries import LOADED
from peerlake.imports.records import (
    KEY_COLUMNS,
    parse_and_validate_lines,
    extract_foreign_keys,
    extract_key_usages,
    find_stored_keys,
    to_typed_rows,
)
from peerlake.operators.hierarchy import root_distances
from peerlake.operators.joins import flag_members, lookup
from peerlake.schema import TABLES
from peerlake.school import School
from peerlake.sources.long_records import add_continuation_lines
from peerlake.sources.scratch import materialize, temporary_tables
from peerlake.sources.store import Append, Change, Snapshot, Store

LINE_LOG = "line_log"
QUARANTINE = "quarantine"


def import_with_quarantine(
    store: Store, lines: DataFrame, source: str = FEED
) -> Snapshot:
    """Load the valid lines from all deliveries and write the rest to `quarantine`.

    New keys are deduplicated by keeping the first line. A line whose parent is neither stored nor
    loaded is an orphan, as are its descendants, which preserves referential integrity. Every outcome
    is written to `line_log`, and lines already logged for `source` are skipped.
    """
    snapshot = store.snapshot()
    channel = Channel(source, VALID_LINES)
    id_cols = ["delivery_id", "line_id"]
    if LINE_LOG in snapshot.tables:
        lines = lines.join(channel.own(snapshot.table(LINE_LOG)), id_cols, "left_anti")
    with temporary_tables(store.spark):
        records = materialize(parse_and_validate_lines(lines))
        stored_keys = _get_matching_stored_keys(snapshot.school, records)
        records = materialize(
            _mark_duplicates(records, stored_keys), partition_by="table_name"
        )
        records = materialize(
            _mark_orphans(records, _get_parent_keys_after_load(records, stored_keys)),
            partition_by="table_name",
        )
        outcome = F.coalesce("fault", F.lit(LOADED)).alias("outcome")
        log = Append(channel.stamp(records.select(*id_cols, "table_name", outcome)))
        return snapshot.commit(
            _load_or_quarantine(records, lines, TABLES, channel) | {LINE_LOG: log}
        )


def load_table_lines(school: School, lines: DataFrame, table: str) -> dict[str, Change]:
    """Build the changes to load one table's streamed lines, validated against stored parent keys.

    Orphans are excluded before deduplication, so a later line can resend the same row with a
    corrected foreign key.
    """
    records = materialize(parse_and_validate_lines(lines, [table]), spark=school.spark)
    stored_keys = _get_matching_stored_keys(school, records)
    validated = materialize(
        _mark_duplicates(_mark_orphans(records, stored_keys), stored_keys)
    )
    return _load_or_quarantine(validated, lines, [table], Channel(STREAM, VALID_LINES))


def _filter_valid(records: DataFrame) -> DataFrame:
    return records.where("fault IS NULL")


def _add_fault(records: DataFrame, condition: Column, fault: str) -> DataFrame:
    return records.withColumn("fault", F.coalesce("fault", F.when(condition, fault)))


def _get_matching_stored_keys(school: School, records: DataFrame) -> DataFrame:
    lookup_keys = materialize(
        extract_key_usages(_filter_valid(records)).select(KEY_COLUMNS).distinct()
    )
    return materialize(find_stored_keys(school, lookup_keys))


def _mark_duplicates(records: DataFrame, stored_keys: DataFrame) -> DataFrame:
    key_stats = (
        _filter_valid(records)
        .groupBy(KEY_COLUMNS)
        .agg(F.min("line_id").alias("owner"), F.count("*").alias("lines"))
    )
    duplicate_keys = (
        flag_members(key_stats, stored_keys, "is_stored")
        .where("is_stored OR lines > 1")
        .select(*KEY_COLUMNS, "owner", "is_stored")
    )
    is_duplicate = F.expr("is_stored OR line_id != owner")
    return _add_fault(
        lookup(records, duplicate_keys, KEY_COLUMNS), is_duplicate, "duplicate_key"
    ).select(records.columns)


def _mark_orphans(records: DataFrame, parent_keys: DataFrame) -> DataFrame:
    unresolved = lookup(
        extract_foreign_keys(_filter_valid(records)),
        parent_keys,
        KEY_COLUMNS,
        "left_anti",
    )
    flagged = flag_members(
        records, unresolved.select("line_id").distinct(), "is_orphan"
    )
    return _add_fault(flagged, F.col("is_orphan"), "orphan").select(records.columns)


def _get_parent_keys_after_load(
    records: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Return valid foreign key targets: stored keys plus accepted peers, tasks and checks."""

    def get_valid_records(table: str) -> DataFrame:
        return _filter_valid(records).where(F.col("table_name") == table)

    parent_keys = stored_keys.union(
        get_valid_records("peers").select(KEY_COLUMNS)
    ).union(
        _filter_tasks_with_valid_ancestors(
            get_valid_records("tasks"), stored_keys
        ).select(KEY_COLUMNS)
    )
    return parent_keys.union(
        _filter_valid(_mark_orphans(get_valid_records("checks"), parent_keys)).select(
            KEY_COLUMNS
        )
    )


def _filter_tasks_with_valid_ancestors(
    tasks: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Return the new tasks with no missing ancestors. Cycles are treated as valid."""
    edges = flag_members(
        extract_foreign_keys(tasks),
        stored_keys.union(tasks.select(KEY_COLUMNS)),
        "has_parent",
    )
    # Treat tasks with a missing parent as roots, so every task that reaches a root is an orphan.
    edges = edges.selectExpr(
        "child_key AS node", "IF(has_parent, row_key, NULL) AS parent"
    )
    orphans = root_distances(materialize(edges))
    return tasks.join(orphans.selectExpr("node AS row_key"), "row_key", "left_anti")


def _load_or_quarantine(
    records: DataFrame, lines: DataFrame, tables: Iterable[str], channel: Channel
) -> dict[str, Change]:
    quarantined = add_continuation_lines(
        records.where("fault IS NOT NULL"), lines
    ).selectExpr(
        "line_id",
        "delivery_id",
        "table_name",
        "line_no",
        "line_text",
        "fault AS reason",
        "nullif(concat_ws(': ', reason, bad_column), '') AS detail",
    )
    rows_by_table = {
        name: to_typed_rows(_filter_valid(records), name) for name in tables
    } | {QUARANTINE: quarantined}
    return {name: Append(channel.stamp(df)) for name, df in rows_by_table.items()}
