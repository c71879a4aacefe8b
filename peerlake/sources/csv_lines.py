"""Read CSV files as numbered lines in the `import_lines` schema and assemble them into records."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlake.functions.csv_fields import validate_delimiter, has_unbalanced_quotes
from peerlake.operators.joins import flag_members
from peerlake.operators.timeline import in_hot_group, latest, look_back, total
from peerlake.schema import TABLES
from peerlake.sources import files
from peerlake.sources.long_records import (
    assemble_records,
    build_complete_record_columns,
)
from peerlake.sources.outputs import get_common_run_id
from peerlake.sources.scratch import materialize, materialize_counted

_BLOCK_KEY = ["file_path", "file_block_start"]


def read_delivery(
    spark: SparkSession, folder: str, sep: str, delivery_id: int
) -> DataFrame:
    """Read records from whichever of the ten `<table>.csv` files exist in `folder`."""
    delivery_folder = files.Folder(spark, folder)
    tables = [
        table for table in TABLES.values() if delivery_folder.has(table.file_name)
    ]
    if not tables:
        raise FileNotFoundError(f"{folder} holds no table's CSV file")
    get_common_run_id(delivery_folder, [table.file_name for table in tables])
    paths = {
        table.name: files.join(delivery_folder.path, table.file_name)
        for table in tables
    }
    return read_lines(spark, paths, sep, delivery_id)


def read_lines(
    spark: SparkSession, paths: Mapping[str, str], sep: str, delivery_id: int
) -> DataFrame:
    """Read the headers and records of a delivery. `paths` maps each table to a file or folder.

    `line_no` is the position within a file and `line_id` within the delivery. A multiline record
    takes both from its first line. Records may end in LF or CRLF. Large files are read in parallel
    blocks, and line numbers are derived from the line counts of the preceding blocks.
    See `join_quoted_lines` for how very long records are represented.
    """
    validate_delimiter(sep)
    scans = [
        spark.read.text(path, lineSep="\n").select(
            F.lit(TABLES[name].file_name).alias("file_name"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
        for name, path in paths.items()
    ]
    lines, line_count = materialize_counted(
        reduce(DataFrame.union, scans).withColumn(
            "delivery_id", F.lit(delivery_id).cast("bigint")
        )
    )
    if not line_count:
        raise ValueError(f"there is not even a header in {', '.join(paths.values())}")
    numbered_lines = lines.join(_compute_block_offsets(lines), _BLOCK_KEY).selectExpr(
        "row + in_delivery AS line_id",
        "delivery_id",
        "file_name",
        "file_path",
        "row + in_file AS line_no",
        "line_text",
    )
    headers = numbered_lines.where("line_no = 1")
    if (
        malformed := headers.where(F.col("line_text").rlike(r"(?s)\r."))
        .select("file_path")
        .first()
    ):
        raise ValueError(
            f"the lines of {malformed.file_path} end in neither LF nor CRLF"
        )
    lines = numbered_lines.select("*", F.lit(sep).alias("sep"))
    return join_quoted_lines(lines, ["file_path"], crlf=True).drop("file_path")


def join_quoted_lines(
    lines: DataFrame,
    file_key: Sequence[str] = ("delivery_id", "file_name"),
    crlf: bool = False,
) -> DataFrame:
    """Merge each record's lines into its first row, with the full `line_text` and a `line_count`.

    A record ends at the first line that leaves it with an even number of double quotes, or at the
    end of its file (identified by `file_key`). With `crlf`, a trailing carriage return there is
    part of the line terminator. A header is always a single line. Only files containing a line
    with unbalanced quotes are sorted.

    Very long records are not merged. Their first row holds only the first line and an `abridged`
    text for validation. Each continuation line is a separate row flagged `is_further`, with the
    record's `line_id` and its own `line_no`.
    """
    file_key = list(file_key)
    toggles_quote = (F.col("line_no") > 1) & has_unbalanced_quotes("line_text")

    def strip_trailing_cr(df: DataFrame, ends_record: Column) -> DataFrame:
        trimmed = F.when(ends_record, F.regexp_replace("line_text", r"\r\z", ""))
        return (
            df.withColumn("line_text", trimmed.otherwise(F.col("line_text")))
            if crlf
            else df
        )

    def to_single_line_records(df: DataFrame) -> DataFrame:
        return strip_trailing_cr(df, F.lit(True)).select(
            *lines.columns, *build_complete_record_columns(F.lit(1))
        )

    affected_files, file_count = materialize_counted(
        lines.where(toggles_quote).select(file_key).distinct()
    )
    if not file_count:
        return to_single_line_records(lines)

    flagged = flag_members(lines, affected_files, "is_affected")
    affected_lines = flagged.where("is_affected")
    running_aggs = {
        "toggled": total(toggles_quote),
        "opened_at": latest(F.when(toggles_quote, F.col("line_no"))),
        "offset": total(F.length("line_text") + 1),
    }
    scanned = look_back(
        affected_lines,
        file_key,
        ["line_no"],
        running_aggs,
        in_hot_group(affected_lines, file_key),
    )
    in_quotes = F.col("toggled") % 2 == 1
    record_start = F.when(in_quotes, F.col("opened_at")).when(
        toggles_quote, F.col("line_no")
    )
    with_boundaries = materialize(
        scanned.select(
            *lines.columns,
            record_start.alias("start"),
            (in_quotes & toggles_quote).alias("closes"),
            "offset",
        )
    )
    multiline_parts = strip_trailing_cr(
        with_boundaries.where("start IS NOT NULL"), F.col("closes")
    )
    return (
        to_single_line_records(flagged.where("NOT is_affected"))
        .union(to_single_line_records(with_boundaries.where("start IS NULL")))
        .union(assemble_records(multiline_parts, [*file_key, "start"], lines.columns))
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offsets that convert each block's consecutive `row` values to line numbers.

    The windows process only one row per block.
    """

    def compute_offset(partition_col: str) -> Column:
        running_total = F.sum("lines").over(
            Window.partitionBy(partition_col).orderBy(_BLOCK_KEY)
        )
        return running_total - F.col("lines") - F.col("first_row") + 1

    return (
        lines.groupBy("delivery_id", *_BLOCK_KEY)
        .agg(F.count("*").alias("lines"), F.min("row").alias("first_row"))
        .select(
            *_BLOCK_KEY,
            compute_offset("delivery_id").alias("in_delivery"),
            compute_offset("file_path").alias("in_file"),
        )
    )
