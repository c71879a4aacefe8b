"""Assembly of multiline CSV records of any length.

An unmatched quote consumes all lines up to the next quote, which may be gigabytes away. Quoting and
field counts are therefore checked line by line, and an oversized record stays as one row per line.
It is validated using a short *abridged* text that violates the same rule in the same column as the
full record would.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.csv_fields import split_line
from peerlake.operators.joins import flag_members, lookup
from peerlake.schema import TABLES
from peerlake.sources.scratch import materialize_counted

# Records up to this size are merged into a single row.
GATHERED_BYTES = 1 << 20

_RECORD = ["delivery_id", "line_id"]
_MOST_FIELDS = max(len(table.fields) for table in TABLES.values())
# Only names and titles may contain line breaks. This bounds their combined length in one row.
_MOST_TEXT = max(
    sum(field.domain.max_length or 0 for field in table.fields if field.domain)
    for table in TABLES.values()
)


def build_complete_record_columns(line_count: Column) -> list[Column]:
    """Build the metadata columns that mark a row as a complete record."""
    return [
        line_count.cast("bigint").alias("line_count"),
        F.lit(None).cast("string").alias("abridged"),
        F.lit(False).alias("is_further"),
    ]


def assemble_records(
    lines: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assemble records by `key`, returning `columns`, `line_count`, `abridged` and `is_further`.

    Each input line has its record's `start` line, its character `offset` and a `closes` flag.
    """
    is_interior = F.expr("separators = 0 AND line_no != start AND NOT closes")
    lines = lines.withColumn("separators", _count_separators()).withColumn(
        "is_filling", is_interior
    )
    aggregates = {
        "line_count": "count(*)",
        "first_id": "min_by(line_id, line_no)",
        "bytes": "sum(octet_length(line_text) + 1)",
        "fields": "IF(bool_or(closes) AND count(separators) = count(*), sum(separators) + 1, NULL)",
        "filling": "sum(IF(is_filling, length(line_text) + 1, 0))",
    }
    may_be_valid = F.expr(
        f"(fields <= {_MOST_FIELDS} AND filling <= {_MOST_TEXT}) IS TRUE"
    )
    long_stats, long_count = materialize_counted(
        lines.groupBy(*key)
        .agg(*[F.expr(expr).alias(name) for name, expr in aggregates.items()])
        .where((F.col("bytes") > GATHERED_BYTES) & ~may_be_valid)
    )
    if not long_count:
        return _merge_record_lines(lines, key, columns)

    long_lines = lookup(lines, long_stats, key, "inner")
    is_continuation = F.col("line_no") != F.col("start")
    abridged = (
        F.when(F.isnull("fields"), '"')
        .when(F.col("fields") > _MOST_FIELDS, F.repeat("sep", _MOST_FIELDS))
        .otherwise(F.col("outline"))
    )
    unmerged = lookup(long_lines, _abridge_records(long_lines, key), key).withColumns(
        {
            "line_id": F.col("first_id"),
            "line_count": F.when(is_continuation, 0).otherwise(F.col("line_count")),
            "abridged": F.when(~is_continuation, abridged),
            "is_further": is_continuation,
        }
    )
    merged = _merge_record_lines(
        lookup(lines, long_stats, key, "left_anti"), key, columns
    )
    return merged.union(unmerged.select(merged.columns))


def judged_text(lines: DataFrame) -> Column:
    return F.coalesce(
        *[name for name in ("abridged", "line_text") if name in lines.columns]
    )


def drop_continuation_lines(lines: DataFrame) -> DataFrame:
    """Drop continuation lines, leaving one row per record."""
    return lines.where("NOT is_further") if "is_further" in lines.columns else lines


def add_continuation_lines(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a row to validated `records` per continuation line, copying its record's results."""
    if "is_further" not in lines.columns:
        return records
    line_columns = ["line_no", "line_text", "line_count", "abridged"]
    continuations = lines.where("is_further").select(*_RECORD, *line_columns)
    long_records = records.where("abridged IS NOT NULL").drop(*line_columns)
    return records.unionByName(lookup(continuations, long_records, _RECORD, "inner"))


def merge_long_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Merge the `lines` of the given long `records` into one row each, to expose their values."""
    flagged = flag_members(lines, records.select(_RECORD), "is_wanted")
    columns = lines.drop("line_count", "abridged", "is_further").columns
    other_lines = flagged.where("NOT is_wanted").select(lines.columns)
    return other_lines.unionByName(
        _merge_record_lines(flagged.where("is_wanted"), _RECORD, columns)
    )


def _count_separators() -> Column:
    """Count the field separators in a line, or return null if its quoting is malformed.

    Quotes are added where a quoted field crosses a line boundary, so the line parses on its own.
    """
    prefix = F.expr("IF(line_no = start, '', '\"')")
    suffix = F.expr("IF(closes, '', '\"')")
    return F.array_size(split_line(F.concat(prefix, "line_text", suffix), "sep")) - 1


def _abridge_records(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the lines where a record's fields start or end, and replace the rest with line feeds.

    Each omitted character becomes one line feed, capped at a length that no valid value can reach.
    """
    next_offset = F.lead("offset").over(Window.partitionBy(*key).orderBy("line_no"))
    omitted_chars = F.zeroifnull(
        next_offset - F.col("offset") - F.length("line_text") - 1
    )
    padding = F.repeat(
        F.lit("\n"), F.least(omitted_chars, F.lit(_MOST_TEXT)).cast("int")
    )
    return (
        lines.where(f"fields <= {_MOST_FIELDS} AND NOT is_filling")
        .withColumn("line_text", F.concat("line_text", padding))
        .groupBy(*key)
        .agg(_concat_line_texts().alias("outline"))
    )


def _merge_record_lines(
    lines: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    first = F.min_by(
        F.struct(*[name for name in columns if name != "line_text"]), "line_no"
    )
    return (
        lines.groupBy(*key)
        .agg(
            first.alias("first"),
            _concat_line_texts().alias("line_text"),
            F.count("*").alias("lines"),
        )
        .select("first.*", "line_text", "lines")
        .select(*columns, *build_complete_record_columns(F.col("lines")))
    )


def _concat_line_texts() -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return F.array_join(sorted_lines["line_text"], "\n")
