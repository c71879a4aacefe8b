"""Date and time helpers. Times of day are stored as whole seconds since midnight."""

from datetime import date, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.schema import SECONDS_PER_DAY

_TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_EXTENDED_TIME_PATTERN = r"\A-?[0-9]{2,6}:[0-5][0-9]:[0-5][0-9]\z"


def seconds_since_midnight(time_of_day: time) -> int:
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second


def is_time_of_day(seconds_col: str) -> Column:
    return F.col(seconds_col).between(0, SECONDS_PER_DAY - 1)


def format_time(seconds: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss, allowing negative values and hours above 23."""
    abs_seconds = F.abs(seconds.cast("bigint"))
    parts = (
        F.floor(abs_seconds / 3600),
        F.floor(abs_seconds / 60) % 60,
        abs_seconds % 60,
    )
    padded = [
        F.concat(F.when(part < 10, "0").otherwise(""), part.cast("string"))
        for part in parts
    ]
    sign = F.when(seconds < 0, "-").when(seconds >= 0, "")
    return F.concat(sign, F.concat_ws(":", *padded))


def parse_time(text_col: str) -> Column:
    """Parse a strict HH:mm:ss time of day into seconds since midnight, or null if invalid."""
    hours, minutes, seconds = (
        f"int(substring({text_col}, {start}, 2))" for start in (1, 4, 7)
    )
    total = f"{hours} * 3600 + {minutes} * 60 + {seconds}"
    return F.expr(f"IF({text_col} RLIKE r'{_TIME_OF_DAY_PATTERN}', {total}, NULL)")


def parse_extended_time(text_col: str) -> Column:
    """Parse any `format_time` output back into seconds, or null if invalid."""
    hours, minutes, seconds = (
        f"abs(bigint(split_part({text_col}, ':', {n})))" for n in (1, 2, 3)
    )
    total = f"IF(startswith({text_col}, '-'), -1, 1) * ({hours} * 3600 + {minutes} * 60 + {seconds})"
    return F.expr(
        f"IF({text_col} RLIKE r'{_EXTENDED_TIME_PATTERN}', try_cast({total} AS int), NULL)"
    )


def day_or_today(day: date | None) -> Column:
    return F.current_date() if day is None else F.lit(day)


def month_name(month_col: str) -> Column:
    """Return the English name for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month_col, F.lit(15)), "MMMM")


def is_same_month_and_day(left_col: str, right_col: str) -> Column:
    """Check whether two dates have the same month and day. 29 February matches only itself."""
    return (F.month(left_col) == F.month(right_col)) & (
        F.dayofmonth(left_col) == F.dayofmonth(right_col)
    )
