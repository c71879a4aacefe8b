"""Parse uploaded CSV files, including multiline quoted fields, into typed staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.imports.records import parse_lines, record_text, to_typed_rows
from peerlake.schema import TABLES
from peerlake.sources.csv_lines import join_quoted_lines
from peerlake.sources.long_records import merge_long_records, add_continuation_lines
from peerlake.sources.scratch import materialize, temporary_tables
from peerlake.sources.store import Replace, Snapshot, Store

RECORD_LOG = "record_log"
MALFORMED_RECORDS = "malformed_records"


def staging_table_name(table: str) -> str:
    return f"uploaded_{table}"


def stage_uploads(store: Store, lines: DataFrame, sep: str = ";") -> Snapshot:
    """Overwrite the `uploaded_<table>` staging tables with the well-formed records in `lines`.

    Only quoting and types are validated, so the ten core tables are not modified. Other records are
    quarantined in `malformed_records` with their raw text, lineage and reason. `record_log` holds
    every record's `outcome`, plus the valid records in export format, delimited by `sep`.

    An oversized malformed record is quarantined as one row per line, all sharing its first
    `line_id`. Oversized records are reassembled only if well-formed, since their values are needed.
    """
    with temporary_tables(store.spark):
        joined_lines = join_quoted_lines(lines)
        records = materialize(parse_lines(joined_lines), partition_by="table_name")
        is_valid = F.isnull("reason")
        if not (
            long_records := records.where(is_valid & F.isnotnull("abridged"))
        ).isEmpty():
            joined_lines = merge_long_records(joined_lines, long_records)
            records = materialize(parse_lines(joined_lines), partition_by="table_name")
        outputs = {
            staging_table_name(name): to_typed_rows(records.where(is_valid), name)
            for name in TABLES
        }
        outputs[MALFORMED_RECORDS] = add_continuation_lines(
            records.where(~is_valid), joined_lines
        ).select(
            *(
                "line_id",
                "delivery_id",
                "table_name",
                "line_no",
                "line_count",
                "line_text",
            ),
            *("reason", "bad_column"),
        )
        outputs[RECORD_LOG] = records.select(
            "line_id",
            "table_name",
            "line_count",
            F.coalesce("reason", F.lit("ok")).alias("outcome"),
            F.when(is_valid, record_text(sep)).alias("record_text"),
        )
        return store.snapshot().commit(
            {name: Replace(df) for name, df in outputs.items()}
        )
