"""Validation reports for delivered lines, with enough detail for the sender to fix the errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.imports.records import (
    KEY_COLUMNS,
    check_domains,
    explode_findings,
    extract_foreign_keys,
    extract_key_usages,
    check_required_values,
    parse_lines,
    find_stored_keys,
)
from peerlake.operators.joins import flag_members, lookup
from peerlake.schema import PARENT_TABLES
from peerlake.school import School
from peerlake.sources.scratch import materialize


def _parse_valid_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where("reason IS NULL")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that fail to parse against their table's schema, with the reason."""
    return (
        parse_lines(lines)
        .where("reason IS NOT NULL")
        .selectExpr("line_id", "table_name", "reason", "bad_column AS column_name")
    )


def null_violations(lines: DataFrame) -> DataFrame:
    """Return one row per missing required value in well-formed lines."""
    violations = explode_findings(_parse_valid_lines(lines), check_required_values())
    return violations.select("line_id", "table_name", "column_name")


def domain_violations(lines: DataFrame) -> DataFrame:
    """Find unknown states and names or titles over the length limit in well-formed lines."""
    violations = explode_findings(_parse_valid_lines(lines), check_domains())
    return violations.selectExpr(
        "line_id", "table_name", "column_name", "finding AS rule"
    )


def duplicate_keys(school: School, lines: DataFrame) -> DataFrame:
    """Return keys of well-formed lines that are duplicated in the input or already stored."""
    keys = materialize(
        _parse_valid_lines(lines)
        .where("row_key IS NOT NULL")
        .groupBy(KEY_COLUMNS)
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    return (
        flag_members(keys, find_stored_keys(school, keys), "is_stored")
        .where("line_count > 1 OR is_stored")
        .select(*KEY_COLUMNS, "line_count", "is_stored", "first_line_id")
    )


def orphan_references(school: School, lines: DataFrame) -> DataFrame:
    """Return foreign keys of well-formed lines with no parent in storage or the same delivery."""
    records = materialize(_parse_valid_lines(lines).drop("line_text"))
    undelivered = materialize(
        extract_key_usages(records)
        .where(F.col("table_name").isin(PARENT_TABLES))
        .groupBy("delivery_id", *KEY_COLUMNS)
        .agg(F.bool_or("is_own").alias("is_delivered"))
        .where("NOT is_delivered")
    )
    missing = undelivered.join(
        find_stored_keys(school, undelivered), KEY_COLUMNS, "left_anti"
    )
    return lookup(
        extract_foreign_keys(records),
        missing,
        ["delivery_id", *KEY_COLUMNS],
        "left_semi",
    ).selectExpr(
        "line_id", "child_table AS table_name", "column_name", "row_key AS missing_key"
    )
