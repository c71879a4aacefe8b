"""Split a DataFrame into consecutive batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_QUANTILE_ACCURACY = 100


def split_by_range(df: DataFrame, order_col: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` ordered, roughly equal-sized ranges of a numeric column.

    Each batch is a simple range filter, which allows data skipping at scan time.
    """
    if num_batches < 2:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = df.agg(
        F.percentile_approx(order_col, quantiles, _QUANTILE_ACCURACY)
    ).first()[0]
    bounds = bounds or [0] * len(quantiles)
    key = F.col(order_col)
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        df.where(predicate)
        for predicate in (key <= bounds[0], *inner_ranges, key > bounds[-1])
    ]
