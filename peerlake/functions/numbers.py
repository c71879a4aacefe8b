"""Exact integer arithmetic for percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_percent(part: Column, total: Column) -> Column:
    """Return `part` as a truncated percentage of `total`, or null if `total` is 0."""
    return F.call_function("div", part * 100, F.when(total != 0, total))


def meets_percent_threshold(amount_col: str, max_col: str, percent: int) -> Column:
    """Check whether `max_col` is positive and `amount_col` is at least `percent`% of it."""
    scaled_threshold = F.col(max_col).cast("bigint") * percent
    return (F.col(max_col) > 0) & (
        F.col(amount_col).cast("bigint") * 100 >= scaled_threshold
    )
