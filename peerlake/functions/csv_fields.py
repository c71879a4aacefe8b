"""Strict parsing of a column of CSV lines, with a per-row delimiter.

Spark's `from_csv` requires a fixed delimiter and silently repairs malformed quoting, so it can
neither parse a mix of deliveries nor report why a line is invalid.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.functions.clock import format_time, parse_time

# These patterns expect the line to be prefixed with its delimiter. Group 1 captures it, so one
# compiled pattern handles any delimiter. Possessive quantifiers keep matching linear on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:(?!\1)[^"])*+)'
_WELL_QUOTED_LINE = rf"(?s)\A(.){_FIELD}(?:\1{_FIELD})*+\z"
_NEXT_FIELD = rf"(?s)\G(.)({_FIELD})"

_INTEGER = r"\A-?[0-9]+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# All characters that can appear in a formatted number, date or time.
_TYPED_VALUE_CHARS = set("0123456789+-:")


def validate_delimiter(sep: str) -> str:
    """Return `sep`, or raise `ValueError` if it isn't a valid delimiter."""
    if len(sep) != 1 or sep.isalnum() or sep in '"\\\r\n':
        raise ValueError(f"{sep!r} can't be used as a delimiter")
    return sep


def has_unbalanced_quotes(line_col: str) -> Column:
    """Check whether a line has an odd number of quotes, opening or closing a multiline field."""
    return (
        F.octet_length(line_col) - F.octet_length(F.replace(line_col, F.lit('"')))
    ) % 2 == 1


def split_line(line_col: Column | str, sep_col: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    prefixed_line = F.concat(sep_col, line_col)
    return F.when(
        F.instr(line_col, '"') == 0, F.split(line_col, F.concat(F.lit("\\"), sep_col))
    ).when(
        prefixed_line.rlike(_WELL_QUOTED_LINE),
        F.regexp_extract_all(prefixed_line, F.lit(_NEXT_FIELD), 2),
    )


def extract_field_text(fields_col: str, position: int) -> Column:
    """Extract and unquote one `split_line` field. Unquoted empty or out-of-range fields are null."""
    field = f"get({fields_col}, {position})"
    return F.expr(f"""CASE WHEN startswith({field}, '"')
                 THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
                 WHEN {field} != '' THEN {field} END""")


def normalize_value(data_type: str, text_col: str) -> Column:
    """Return a field's canonical string form, or null if it isn't a valid `data_type` value.

    Leading zeros are stripped from integers and times are converted to seconds, so values can be
    compared as strings and cast directly to the storage type.
    """
    if data_type == "string":
        return F.col(text_col)
    if data_type == "time":
        return parse_time(text_col).cast("string")
    cast_expr = f"try_cast({text_col} AS {data_type})"
    if data_type == "date":
        return F.expr(
            f"IF({text_col} RLIKE r'{_DATE}' AND {cast_expr} IS NOT NULL, {text_col}, NULL)"
        )
    return F.expr(f"IF({text_col} RLIKE r'{_INTEGER}', string({cast_expr}), NULL)")


def format_field(data_type: str, value_col: str, sep: str) -> Column:
    """Format a `normalize_value` result for CSV export, quoting only where necessary."""
    field = F.col(value_col)
    if data_type == "time":
        field = format_time(field.cast("int"))
    if data_type != "string" and not set(sep) <= _TYPED_VALUE_CHARS:
        return F.coalesce(field, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = reduce(or_, map(field.contains, ['"', "\r", "\n", sep]), field == "")
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(field, F.lit("")))
