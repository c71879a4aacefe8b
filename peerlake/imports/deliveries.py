"""Atomic (all-or-nothing) delivery imports.

Deliveries are validated as if loaded sequentially in `delivery_id` order, but their lines are
parsed and checked together in one pass. A delivery gets the first status that applies:

- `missing_file`: the file for one of the imported tables is missing.
- `bad_line`: a line is malformed, lacks a required value or violates a domain constraint.
- `duplicate_key`: a key repeats in the delivery, or is in the store or an earlier loaded delivery.
- `orphan`: a foreign key has no match in any of those places.
- `loaded`: all checks passed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.rules import first_matching_rule
from peerlake.imports.channels import ALL_TABLES, FEED, Channel
from peerlake.imports.faults import explain_rejections
from peerlake.imports.records import (
    KEY_COLUMNS,
    parse_and_validate_lines,
    extract_key_usages,
    find_stored_keys,
    to_typed_rows,
)
from peerlake.imports.settlement import find_key_violations
from peerlake.operators.joins import flag_members
from peerlake.operators.sizing import materialize_coalesced
from peerlake.parallel import in_parallel
from peerlake.schema import TABLES
from peerlake.school import School
from peerlake.sources.long_records import drop_continuation_lines
from peerlake.sources.scratch import materialize, temporary_tables
from peerlake.sources.store import Append, Change, Snapshot, Store

IMPORT_LOG = "import_log"
IMPORT_FAULTS = "import_faults"
LOADED = "loaded"

# Maps the rows of accepted deliveries, keyed by table, to the changes to apply to the store.
LoadRule = Callable[[Snapshot, dict[str, DataFrame]], dict[str, Change]]


def load_as_delivered(
    snapshot: Snapshot, rows_by_table: dict[str, DataFrame]
) -> dict[str, Change]:
    """Append all rows as is, without transferring points or rejecting XP."""
    return {name: Append(df) for name, df in rows_by_table.items()}


def import_deliveries(
    store: Store,
    lines: DataFrame,
    load: LoadRule = load_as_delivered,
    source: str = FEED,
) -> Snapshot:
    """Load the valid deliveries in `lines`, whose ids were assigned by `source`.

    Statuses are written to `import_log` and rejection reasons to `import_faults`. Rows and logs are
    committed atomically and logged deliveries are skipped, so the job is safe to rerun after an
    interruption or on a feed with new data. A corrected delivery needs a new id.
    """
    return _import_deliveries(
        store, lines, list(TABLES), load, Channel(source, ALL_TABLES)
    )


def import_table_files(
    store: Store,
    lines: DataFrame,
    table: str,
    load: LoadRule = load_as_delivered,
    source: str = FEED,
) -> Snapshot:
    """Import a single table's files from `lines`. A file is rejected if any line is invalid."""
    table_lines = lines.where(F.col("file_name") == TABLES[table].file_name)
    return _import_deliveries(store, table_lines, [table], load, Channel(source, table))


def _import_deliveries(
    store: Store,
    lines: DataFrame,
    tables: Sequence[str],
    load: LoadRule,
    channel: Channel,
) -> Snapshot:
    snapshot = store.snapshot()
    if IMPORT_LOG in snapshot.tables:
        lines = lines.join(
            channel.own(snapshot.table(IMPORT_LOG)), "delivery_id", "left_anti"
        )
    with temporary_tables(store.spark):
        records = materialize(
            parse_and_validate_lines(lines, tables), partition_by="table_name"
        )
        initial_statuses = _validate_delivery_files(
            drop_continuation_lines(lines), records, tables
        )
        candidates = _find_conflict_candidates(
            snapshot.school, _filter_loaded_deliveries(records, initial_statuses)
        )
        key_violations = materialize_coalesced(find_key_violations(candidates))
        deliveries = _apply_key_violations(initial_statuses, key_violations)

        def build_load_changes() -> dict[str, Change]:
            accepted = _filter_loaded_deliveries(records, deliveries)
            rows_by_table = {
                name: channel.stamp(to_typed_rows(accepted, name)) for name in tables
            }
            log = channel.stamp(_build_log_rows(deliveries, tables))
            return {**load(snapshot, rows_by_table), IMPORT_LOG: Append(log)}

        def build_fault_changes() -> dict[str, Change]:
            faults = explain_rejections(
                deliveries, lines, records, key_violations, tables
            )
            return {IMPORT_FAULTS: Append(channel.stamp(faults))}

        staged = in_parallel(
            store.spark,
            lambda build: snapshot.stage_all(build()),
            [build_load_changes, build_fault_changes],
        )
        return snapshot.publish(staged[0] | staged[1])


def _filter_loaded_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    return df.join(
        deliveries.where(F.col("status") == LOADED), "delivery_id", "left_semi"
    )


def _validate_delivery_files(
    lines: DataFrame, records: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return each delivery's data line count per table and its status before key validation."""
    line_counts = [
        F.expr(
            f"sum(IF(file_name = '{TABLES[name].file_name}', int(line_no > 1), NULL)) AS {name}"
        )
        for name in tables
    ]
    invalid_ids = records.where("fault IS NOT NULL").select("delivery_id").distinct()
    rules = {
        "missing_file": F.exists(F.array(*tables), F.isnull),
        "bad_line": F.col("is_faulty"),
    }
    return materialize_coalesced(
        flag_members(
            lines.groupBy("delivery_id").agg(*line_counts), invalid_ids, "is_faulty"
        ).select(
            "delivery_id", first_matching_rule(rules, LOADED).alias("status"), *tables
        )
    )


def _find_conflict_candidates(school: School, records: DataFrame) -> DataFrame:
    """Return the keys that could cause a rejection, with their per-delivery row count in `copies`.

    This excludes the vast majority: new keys used by only one delivery, and stored parent keys.
    """
    key_usages = materialize_coalesced(
        extract_key_usages(records)
        .groupBy("delivery_id", *KEY_COLUMNS)
        .agg(F.count_if("is_own").alias("copies"))
    )
    return materialize_coalesced(
        flag_members(key_usages, find_stored_keys(school, key_usages), "is_stored")
        .where("copies > 0 OR NOT is_stored")
        .withColumn("deliveries", F.count("*").over(Window.partitionBy(KEY_COLUMNS)))
        .where("copies != 1 OR is_stored OR deliveries > 1")
    )


def _apply_key_violations(
    deliveries: DataFrame, key_violations: DataFrame
) -> DataFrame:
    key_status = F.expr("IF(max(copies) > 0, 'duplicate_key', 'orphan') AS verdict")
    joined = deliveries.join(
        key_violations.groupBy("delivery_id").agg(key_status), "delivery_id", "left"
    )
    status = F.coalesce("verdict", "status")
    return materialize_coalesced(joined.withColumn("status", status).drop("verdict"))


def _build_log_rows(deliveries: DataFrame, tables: Sequence[str]) -> DataFrame:
    rows_added = F.when(F.col("status") == LOADED, F.col("lines_read")).otherwise(0)
    return (
        deliveries.unpivot(
            ["delivery_id", "status"], list(tables), "table_name", "lines_read"
        )
        .fillna(0, ["lines_read"])
        .select(
            "delivery_id",
            "table_name",
            "status",
            "lines_read",
            rows_added.alias("rows_added"),
        )
    )
