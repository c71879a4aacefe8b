"""Diff two states of the ten tables and apply the resulting change set to a replica.

Each change holds a table name, a key, and the row's before and after images in semicolon-delimited
export format. Changes for all tables therefore fit in one human-readable, portable table that
contains everything a replica needs to catch up.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import parse_extended_time
from peerlake.functions.csv_fields import extract_field_text, split_line, format_field
from peerlake.functions.rules import first_matching_rule
from peerlake.imports.records import KEY_COLUMNS
from peerlake.operators.sizing import coalesce_if_small
from peerlake.operators.timeline import fits_one_task
from peerlake.parallel import in_parallel
from peerlake.schema import TABLES, Field, Table
from peerlake.school import School
from peerlake.sources import files
from peerlake.sources.layouts import KeySet
from peerlake.sources.scratch import materialize_with, temporary_tables
from peerlake.sources.store import Snapshot, Store, Upsert

SEP = ";"

_COLUMNS = [*KEY_COLUMNS, "change_type", "old_record", "new_record"]
_COMPLETE = "_COMPLETE"

State = Snapshot | School


class DivergedCopyError(ValueError):
    """Raised when a replica row matches neither the old nor new state. The replica is unchanged."""


def open_state(spark: SparkSession, path: str, version: int | None = None) -> State:
    """Open a store's latest snapshot or a given `version`, falling back to plain Parquet tables."""
    snapshot = Store(spark, path).snapshot(version)
    return snapshot if snapshot.version else School.read(spark, path)


def find_changes(old: State, new: State) -> DataFrame:
    """Return one row per table and key that was `inserted`, `deleted` or `updated`.

    Only net changes are reported. Comparison is null-safe, and strings must match exactly. Files
    shared by both snapshots are skipped, so only the new rows of an append-only table are scanned,
    and unmodified tables are not read.
    """

    def read_side(state: State, other: State, table: Table, side: str) -> DataFrame:
        read_table = state.table
        if isinstance(state, Snapshot) and isinstance(other, Snapshot):
            read_table = partial(state.not_shared_with, other)
        columns = [f"{column} AS {side}_{column}" for column in table.columns]
        return read_table(table.name).selectExpr(*columns, f"true AS is_{side}")

    changes = [
        _diff_table(
            read_side(old, new, table, "old"), read_side(new, old, table, "new"), table
        )
        for table in TABLES.values()
    ]
    return reduce(DataFrame.union, changes)


def _diff_table(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Return one table's changes, comparing values first so only changed rows are serialized."""
    join_keys = [f"{side}_{table.key}" for side in ("old", "new")]
    equality_checks = [
        "is_old <=> is_new",
        *(f"old_{name} <=> new_{name}" for name in table.columns),
    ]
    value_columns = [
        f"{side}_{name}" for side in ("old", "new") for name in table.columns
    ]
    change_type_rules = {"inserted": F.isnull("is_old"), "deleted": F.isnull("is_new")}
    return (
        old_df.join(new_df, F.col(join_keys[0]) == F.col(join_keys[1]), "full")
        .where(f"NOT ({' AND '.join(equality_checks)})")
        .selectExpr(
            "is_old", "is_new", *[f"string({name}) AS {name}" for name in value_columns]
        )
        .select(
            F.lit(table.name),
            F.coalesce(*join_keys),
            first_matching_rule(change_type_rules, "updated"),
            F.when(F.col("is_old"), _serialize_record(table, "old_")),
            F.when(F.col("is_new"), _serialize_record(table, "new_")),
        )
        .toDF(*_COLUMNS)
    )


def write_changes(old: State, new: State, folder: str) -> None:
    """Write the change set to a new folder, partitioned by table, then add a completion marker."""
    changes = find_changes(old, new)
    changes.write.parquet(str(folder), partitionBy="table_name")
    files.Folder(changes.sparkSession, folder).create_text(_COMPLETE, "")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    if not files.Folder(spark, folder).has(_COMPLETE):
        raise FileNotFoundError(f"{folder} holds no complete set of changes")
    ddl = ", ".join(f"{name} string" for name in _COLUMNS)
    return spark.read.schema(ddl).parquet(str(folder)).select(_COLUMNS)


def apply_changes(replica: Store, changes: DataFrame) -> Snapshot:
    """Apply a change set to `replica` in a single commit, writing only the changed rows.

    Rows already in the new state are skipped, so reruns are idempotent. Raises `DivergedCopyError`
    if a row matches neither state, for example when change sets are applied out of order.
    """
    snapshot = replica.snapshot()
    is_insert = F.expr("old_record IS NULL AND new_record IS NOT NULL")
    stats = (
        changes.groupBy("table_name").agg(F.count("*"), F.bool_and(is_insert)).collect()
    )
    if not (counts := {name: count for name, count, _ in stats}):
        return snapshot

    def lookup_stored_records(name: str) -> DataFrame:
        key = TABLES[name].fields[0]
        table_changes = coalesce_if_small(_filter_by_table(changes, name), counts[name])
        keys = table_changes.select(F.col("row_key").cast(key.sql_type).alias(key.name))
        is_large = not fits_one_task(replica.spark, counts[name])
        return _serialize_rows(
            snapshot.matching(name, KeySet(keys, is_large)), TABLES[name]
        )

    with temporary_tables(replica.spark):
        stored_df, matched_tables = materialize_with(
            reduce(
                DataFrame.union,
                in_parallel(replica.spark, lookup_stored_records, counts),
            ),
            F.collect_set("table_name"),
        )
        # Skip the comparison for tables whose changes only insert keys missing from the replica.
        append_only = [
            name
            for name, _, only_inserts in stats
            if only_inserts and name not in matched_tables
        ]
        joined_df = changes.where(~F.col("table_name").isin(append_only)).join(
            stored_df, KEY_COLUMNS[::-1], "left"
        )
        conflict_label = F.when(
            F.expr("record IS DISTINCT FROM old_record"),
            F.concat_ws(" row ", *KEY_COLUMNS),
        )
        pending_df, (first_conflict, *pending_tables) = materialize_with(
            joined_df.where("record IS DISTINCT FROM new_record"),
            F.concat(F.array(F.min(conflict_label)), F.collect_set("table_name")),
        )
        if first_conflict is not None:
            raise DivergedCopyError(
                f"{first_conflict} is neither as before nor as after the changes"
            )
        upsert_sources = dict.fromkeys(append_only, changes) | dict.fromkeys(
            pending_tables, pending_df
        )
        upserts = {
            name: _build_upsert(_filter_by_table(df, name), TABLES[name])
            for name, df in upsert_sources.items()
        }
        return snapshot.commit(upserts) if upserts else snapshot


def _filter_by_table(changes: DataFrame, table_name: str) -> DataFrame:
    return changes.where(F.col("table_name") == table_name)


def _serialize_record(table: Table, prefix: str = "") -> Column:
    fields = [
        format_field(field.kind, prefix + field.name, SEP) for field in table.fields
    ]
    return F.concat_ws(SEP, *fields)


def _serialize_rows(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        *[f"string({name}) AS {name}" for name in table.columns]
    ).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_key"),
        _serialize_record(table).alias("record"),
    )


def _build_upsert(changes: DataFrame, table: Table) -> Upsert:
    """Build an upsert that also deletes before images, so lookups by old values no longer match."""
    row_images = changes.selectExpr(
        "stack(2, old_record, true, new_record, false) AS (record, is_old)"
    )
    text_columns = [
        extract_field_text("fields", i).alias(name)
        for i, name in enumerate(table.columns)
    ]
    typed_df = (
        row_images.where("record IS NOT NULL")
        .withColumn("sep", F.lit(SEP))
        .withColumn("fields", split_line("record", "sep"))
        .select(*text_columns, "is_old")
        .select(
            *[_cast_field(field).alias(field.name) for field in table.fields], "is_old"
        )
    )
    return Upsert(typed_df, [table.key], removes="is_old")


def _cast_field(field: Field) -> Column:
    if field.kind == "time":
        return parse_extended_time(field.name)
    # Point transfers widen the ledger's `points_amount` to bigint.
    return F.col(field.name).cast(
        "bigint" if field.name == "points_amount" else field.kind
    )
