"""Read and write tables in a CSV format that round-trips losslessly.

A string is quoted if and only if it is empty or contains the delimiter, a double quote or a line
break. Embedded quotes are doubled. Null is an unquoted empty field. Whitespace is preserved.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import format_time, parse_extended_time
from peerlake.functions.csv_fields import (
    validate_delimiter,
    extract_field_text,
    has_unbalanced_quotes,
    split_line,
)
from peerlake.schema import Table
from peerlake.sources import files
from peerlake.sources.csv_lines import read_lines
from peerlake.sources.long_records import merge_long_records, drop_continuation_lines

# Cap the file size because other tools can't split a CSV file that may contain quoted line breaks.
MAX_RECORDS_PER_FILE = 1_000_000


def _build_csv_options(sep: str) -> dict[str, str | bool]:
    return {
        "header": True,
        "sep": validate_delimiter(sep),
        "escape": '"',
        "lineSep": "\n",
    }


def _get_time_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.kind == "time"]


def write_csv(rows: DataFrame, table: Table, path: str, sep: str) -> int:
    """Write a new folder of CSV files, each with a header, and return the number of records."""
    observation = Observation()
    (
        rows.select(table.columns)
        .withColumns(
            {name: format_time(F.col(name)) for name in _get_time_columns(table)}
        )
        .observe(observation, F.count("*").alias("records"))
        .write.options(
            **_build_csv_options(sep),
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            # The default comment character would cause a leading "#" to be quoted.
            comment="\n",
            maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        )
        .csv(path)
    )
    return observation.get["records"]


def read_csv(spark: SparkSession, table: Table, path: str, sep: str) -> DataFrame:
    """Read CSV with the table's schema, matching columns by position.

    A malformed record fails the job. Files of any size are read in parallel blocks. Times outside
    the 24-hour range are accepted as is.
    """

    def require_parsed(raw_col: str, parsed: Column) -> Column:
        error = F.raise_error(
            F.concat(F.lit(f"bad {raw_col} in {table.file_name}: "), raw_col)
        )
        return F.when(F.isnotnull(raw_col), F.coalesce(parsed, error))

    time_cols = _get_time_columns(table)
    types = {
        field.name: "string" if field.name in time_cols else field.kind
        for field in table.fields
    }
    if _has_quoted_line_breaks(spark, path):
        fields = split_line("line_text", "sep")
        valid_fields = require_parsed(
            "line_text", F.when(F.size(fields) == len(types), fields)
        )
        fields_df = _read_multiline_records(spark, table, path, sep).select(
            valid_fields.alias("fields")
        )
        values = [
            extract_field_text("fields", i).cast(dtype)
            for i, dtype in enumerate(types.values())
        ]
        df = fields_df.select(values).toDF(*types)
    else:
        df = (
            spark.read.schema(", ".join(map(" ".join, types.items())))
            # With a unique null sentinel, "" stays empty and only an unquoted empty field is null.
            .options(
                **_build_csv_options(sep), nullValue=files.unique_name("null")
            ).csv(path, mode="FAILFAST")
        )
    return df.withColumns(
        {name: require_parsed(name, parse_extended_time(name)) for name in time_cols}
    )


def read_raw_records(
    spark: SparkSession, table: Table, path: str, sep: str
) -> DataFrame:
    """Return the unparsed `line_text` of every record written by `write_csv`."""
    if _has_quoted_line_breaks(spark, path):
        return _read_multiline_records(spark, table, path, sep).select("line_text")
    lines = spark.read.text(path, lineSep="\n")
    return lines.where(F.col("value") != sep.join(table.columns)).toDF("line_text")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path, lineSep="\n")
        .where(has_unbalanced_quotes("value"))
        .isEmpty()
    )


def _read_multiline_records(
    spark: SparkSession, table: Table, path: str, sep: str
) -> DataFrame:
    """Read multiline records, merging very long ones only if they have the expected field count."""
    lines = read_lines(spark, {table.name: path}, sep, delivery_id=0).where(
        "line_no > 1"
    )
    to_merge = lines.where(
        F.array_size(split_line("abridged", "sep")) == len(table.fields)
    )
    return drop_continuation_lines(merge_long_records(lines, to_merge))
