"""Parse delivered CSV lines into table records.

Lines for all ten tables are parsed in a single pass. Each record stores its values as canonical
strings, one column per field position, and rules are dispatched per position on the table name.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.csv_fields import (
    normalize_value,
    extract_field_text,
    split_line,
    format_field,
)
from peerlake.functions.rules import broken_domain, first_matching_rule
from peerlake.schema import NUMBERED_TABLES, TABLES
from peerlake.school import School
from peerlake.sources.layouts import get_id_bucket, build_range_filter
from peerlake.sources.long_records import judged_text, drop_continuation_lines

KEY_COLUMNS = ["table_name", "row_key"]

_LINEAGE_COLUMNS = [
    "line_id",
    "delivery_id",
    "line_no",
    "line_count",
    "line_text",
    "abridged",
    "table_name",
]
_MAX_FIELD_COUNT = max(len(table.fields) for table in TABLES.values())
VALUES = ["row_key", *(f"value_{position}" for position in range(1, _MAX_FIELD_COUNT))]


def _apply_rule_by_position(
    attr_name: str, rule: Callable[[Any, str], Column]
) -> dict[int, Column]:
    """Build `rule(field attribute, value column)` for each position, dispatched on table name.

    Tables with the same attribute value share a branch. Fields without the attribute yield null.
    """
    table_groups = defaultdict(list)
    for table in TABLES.values():
        for position, field in enumerate(table.fields):
            if getattr(field, attr_name):
                table_groups[position, getattr(field, attr_name)].append(table.name)
    branches = defaultdict(list)
    for (position, attr_value), table_names in table_groups.items():
        matches_table = F.expr(f"table_name IN ({', '.join(map(repr, table_names))})")
        branches[position].append(
            F.when(matches_table, rule(attr_value, VALUES[position]))
        )
    return {position: F.coalesce(*branches[position]) for position in sorted(branches)}


def declared_columns() -> Column:
    """Return an array of the column names in each record's table schema."""
    branches = (
        f"WHEN '{name}' THEN array{tuple(table.columns)}"
        for name, table in TABLES.items()
    )
    return F.expr(f"CASE table_name {' '.join(branches)} END")


def check_required_values() -> dict[int, Column]:
    """Return per-position checks that yield "null_value" when a required value is missing."""
    return _apply_rule_by_position(
        "required", lambda _, value: F.when(F.isnull(value), "null_value")
    )


def check_domains() -> dict[int, Column]:
    """Return per-position checks that yield the violated domain rule, if any."""
    return _apply_rule_by_position("domain", broken_domain)


def explode_findings(
    records: DataFrame, findings_by_position: dict[int, Column]
) -> DataFrame:
    """Unpivot to one row per record and non-null `finding`, with its `column_name` and `value`."""
    stack_args = [
        arg
        for position, finding in findings_by_position.items()
        for arg in (F.lit(position), F.col(VALUES[position]), finding)
    ]
    stacked = F.stack(F.lit(len(findings_by_position)), *stack_args).alias(
        "at", "value", "finding"
    )
    return (
        records.select("*", stacked)
        .where("finding IS NOT NULL")
        .withColumn("column_name", F.get(declared_columns(), "at"))
    )


def parse_lines(lines: DataFrame, tables: Iterable[str] = TABLES) -> DataFrame:
    """Parse each data line of the given tables' files into a record, skipping the header (line 1).

    Malformed lines get a `reason`, and type errors also report the first `bad_column`. The
    `VALUES` columns are only meaningful for well-formed lines.
    """
    normalized = _apply_rule_by_position(
        "kind", lambda kind, value: normalize_value(kind, f"{value}_text")
    )
    type_error_branches = " ".join(
        f"WHEN {value} IS NULL AND {value}_text IS NOT NULL THEN {position}"
        for position, value in enumerate(VALUES)
    )
    error_rules = {
        "bad_quoting": F.isnull("field_count"),
        "field_count": F.expr("field_count != size(declared)"),
        "bad_type": F.isnotnull("unreadable"),
    }
    parsed_df = (
        _split_data_lines(lines, tables)
        .withColumns(
            {VALUES[position]: value for position, value in normalized.items()}
        )
        .withColumn("unreadable", F.expr(f"CASE {type_error_branches} END"))
        .withColumn("declared", declared_columns())
        .withColumn("reason", first_matching_rule(error_rules))
        .withColumn(
            "bad_column", F.expr("IF(reason = 'bad_type', declared[unreadable], NULL)")
        )
    )
    return _add_pushdown_barrier(parsed_df, ["reason", "bad_column", *VALUES])


def _split_data_lines(lines: DataFrame, tables: Iterable[str]) -> DataFrame:
    file_names = [TABLES[name].file_name for name in tables]
    text_columns = {
        f"{value}_text": extract_field_text("fields", i)
        for i, value in enumerate(VALUES)
    }
    split_df = (
        drop_continuation_lines(lines)
        .where((F.col("line_no") > 1) & F.col("file_name").isin(file_names))
        .withColumn("table_name", F.substring_index("file_name", ".", 1))
        .withColumn("judged_text", judged_text(lines))
        .withColumn("fields", split_line("judged_text", "sep"))
        .withColumns({"field_count": F.array_size("fields"), **text_columns})
    )
    return _add_pushdown_barrier(split_df, ["field_count", *text_columns])


def _add_pushdown_barrier(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the lineage columns and pass `columns` through a single-row generator.

    The generator blocks predicate pushdown, which would otherwise reparse each line many times.
    It also starts a new codegen method, which matters because the JVM won't JIT very large ones.
    """
    column_list = ", ".join(columns)
    lineage_columns = [name for name in _LINEAGE_COLUMNS if name in lines.columns]
    return lines.selectExpr(
        *lineage_columns, f"stack(1, {column_list}) AS ({column_list})"
    )


def parse_and_validate_lines(
    lines: DataFrame, tables: Iterable[str] = TABLES
) -> DataFrame:
    """Run `parse_lines` and add `fault`: the first row-level validation error, or null."""
    first_error = F.coalesce(
        F.when(F.isnotnull("reason"), "malformed"),
        *check_required_values().values(),
        F.when(F.coalesce(*check_domains().values()).isNotNull(), "bad_domain"),
    )
    return parse_lines(lines, tables).withColumn("fault", first_error)


def fault_column() -> Column:
    """Return the first column causing a validated record's `fault`, or null for malformed lines."""
    checks_by_error = {
        "null_value": check_required_values(),
        "bad_domain": check_domains(),
    }
    positions = [
        F.when((F.col("fault") == error) & finding.isNotNull(), position)
        for error, findings_by_position in checks_by_error.items()
        for position, finding in findings_by_position.items()
    ]
    return F.get(declared_columns(), F.coalesce(*positions))


def record_text(sep: str) -> Column:
    """Serialize a well-formed record in the CSV export format, delimited by `sep`."""
    fields = _apply_rule_by_position(
        "kind", lambda kind, value: format_field(kind, value, sep)
    )
    return F.concat_ws(sep, *fields.values())


def _parent_tables_by_position() -> dict[int, Column]:
    return _apply_rule_by_position(
        "parent", lambda parent, value: F.when(F.isnotnull(value), parent)
    )


def extract_foreign_keys(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-null foreign key, with the (table_name, row_key) it references."""
    return explode_findings(records, _parent_tables_by_position()).selectExpr(
        "line_id",
        "delivery_id",
        "table_name AS child_table",
        "row_key AS child_key",
        "column_name",
        "finding AS table_name",
        "value AS row_key",
        *extra_columns,
    )


def extract_key_usages(records: DataFrame) -> DataFrame:
    """Return one row for each primary key (`is_own`) or foreign key in a record."""
    return explode_findings(
        records, {0: F.col("table_name"), **_parent_tables_by_position()}
    ).selectExpr(
        "delivery_id", "finding AS table_name", "value AS row_key", "at = 0 AS is_own"
    )


def find_stored_keys(school: School, lookup_keys: DataFrame) -> DataFrame:
    """Return the stored (table_name, row_key) pairs among `lookup_keys`, which is read twice.

    Scans are limited to the requested tables and a few ranges around the requested ids, so looking
    up new ids skips nearly all stored data, even if some rows reference very old ids.
    """
    numeric_id = F.when(
        F.col("table_name").isin(NUMBERED_TABLES), F.col("row_key").cast("bigint")
    )
    buckets = lookup_keys.where("row_key IS NOT NULL").groupBy(
        "table_name", get_id_bucket(numeric_id)
    )
    id_ranges = defaultdict(list)
    for name, _, min_id, max_id in buckets.agg(
        F.min(numeric_id), F.max(numeric_id)
    ).collect():
        id_ranges[name].append((min_id, max_id))
    matched_dfs = [lookup_keys.select(KEY_COLUMNS).limit(0)]
    for name in id_ranges:
        stored_df = school.table(name)
        key_expr = F.col("row_key")
        if name in NUMBERED_TABLES:
            stored_df = stored_df.where(build_range_filter("id", id_ranges[name]))
            key_expr = numeric_id
        key_column = TABLES[name].key
        table_keys = lookup_keys.where(F.col("table_name") == name).select(
            key_expr.alias(key_column)
        )
        matched_df = stored_df.join(table_keys, key_column, "left_semi")
        matched_dfs.append(matched_df.selectExpr(f"'{name}'", f"string({key_column})"))
    return reduce(DataFrame.union, matched_dfs)


def to_typed_rows(records: DataFrame, table_name: str) -> DataFrame:
    """Cast one table's well-formed records to its schema, keeping `delivery_id` and `line_id`."""
    cast_exprs = [
        f"CAST({value} AS {field.sql_type}) AS {field.name}"
        for value, field in zip(VALUES, TABLES[table_name].fields)
    ]
    return records.where(F.col("table_name") == table_name).selectExpr(
        *cast_exprs, "delivery_id", "line_id"
    )
