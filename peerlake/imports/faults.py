"""Report which files and lines caused a delivery to be rejected, and why."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.imports.records import (
    KEY_COLUMNS,
    declared_columns,
    fault_column,
    extract_foreign_keys,
)
from peerlake.operators.joins import lookup
from peerlake.schema import LOAD_ORDER
from peerlake.sources.long_records import add_continuation_lines
from peerlake.sources.scratch import materialize

_FAULT_COLUMNS = [
    "delivery_id",
    "table_name",
    "line_no",
    "reason",
    "column_name",
    "line_text",
]


def explain_rejections(
    deliveries: DataFrame,
    lines: DataFrame,
    records: DataFrame,
    key_violations: DataFrame,
    tables: Sequence[str],
) -> DataFrame:
    """Return all faults matching each delivery's rejection status, with the raw line text.

    Missing files have no line number, and malformed lines have no column name. If several columns
    in a line have the same fault, the first is reported. `is_first` marks where a sequential load
    would have failed. A very long record yields one row per line, each with the record's reason.
    """

    def filter_by_status(df: DataFrame, status: str) -> DataFrame:
        return df.join(
            deliveries.where(F.col("status") == status), "delivery_id", "left_semi"
        )

    missing_files = (
        deliveries.where("status = 'missing_file'")
        .unpivot(["delivery_id", "status"], list(tables), "table_name", "lines")
        .where("lines IS NULL")
        .selectExpr("delivery_id", "table_name", "status AS reason")
    )
    bad_lines = filter_by_status(
        records.where("fault IS NOT NULL"), "bad_line"
    ).withColumns({"reason": F.col("fault"), "column_name": fault_column()})
    duplicates = _find_duplicates(
        filter_by_status(records, "duplicate_key"), key_violations.where("copies > 0")
    )
    orphans = _find_orphans(
        filter_by_status(records, "orphan"), filter_by_status(key_violations, "orphan")
    )
    faults = (
        add_continuation_lines(bad_lines, lines)
        .select(_FAULT_COLUMNS)
        .union(duplicates.select(_FAULT_COLUMNS))
        .union(orphans.select(_FAULT_COLUMNS))
        .unionByName(missing_files, allowMissingColumns=True)
    )
    file_no = F.array_position(F.lit(LOAD_ORDER), F.col("table_name")).alias("file_no")
    faults = materialize(faults.withColumn("place", F.struct(file_no, "line_no")))
    first_positions = faults.groupBy("delivery_id").agg(
        F.min("place").alias("first_place")
    )
    return lookup(faults, first_positions, "delivery_id").selectExpr(
        "delivery_id",
        "concat(table_name, '.csv') AS file_name",
        "line_no",
        "reason",
        "column_name",
        "place = first_place AS is_first",
        "line_text",
    )


def format_fault_message() -> Column:
    """Format an `explain_rejections` row as a message, e.g. "xp.csv line 7: orphan in check_id"."""
    location = F.concat_ws(" line ", "file_name", "line_no")
    return F.concat_ws(": ", location, F.concat_ws(" in ", "reason", "column_name"))


def _find_duplicates(records: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return lines with duplicate keys, excluding the first occurrence of a key not yet stored."""
    join_keys = ["delivery_id", *KEY_COLUMNS]
    matches = lookup(records, duplicate_keys, join_keys, "inner")
    first_lines = matches.groupBy(join_keys).agg(
        F.min(F.struct("line_no", "line_id")).alias("first")
    )
    return (
        lookup(matches, first_lines, join_keys)
        .where("exists_already OR line_id != first.line_id")
        .withColumns(
            {"reason": F.lit("duplicate_key"), "column_name": declared_columns()[0]}
        )
    )


def _find_orphans(records: DataFrame, missing_keys: DataFrame) -> DataFrame:
    foreign_keys = extract_foreign_keys(records, "line_no", "line_text", "at")
    table = F.col("child_table").alias("table_name")
    return (
        lookup(foreign_keys, missing_keys, ["delivery_id", *KEY_COLUMNS], "left_semi")
        .groupBy("delivery_id", "line_id", table, "line_no", "line_text")
        .agg(F.min_by("column_name", "at").alias("column_name"))
        .withColumn("reason", F.lit("orphan"))
    )
