"""Top-N rows per group and global ranking.

Filtering on a rank lets Spark keep only each task's local top rows before the shuffle, so a skewed
group is not sent to a single task in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.operators.joins import lookup
from peerlake.operators.timeline import look_back, total


def top_with_ties(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Return the highest-scoring rows in each group, including ties."""
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    return (
        df.withColumn("_rank", F.rank().over(window)).where("_rank = 1").drop("_rank")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first `places` rows of each group, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= places)


def with_global_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a global rank: one plus the number of higher-scoring rows. Sorts only distinct scores."""
    histogram_df = (
        df.groupBy(score_col).count().withColumn("_best_first", -F.col(score_col))
    )
    cumulative_df = look_back(
        histogram_df, [], ["_best_first"], {"above": total(F.col("count"))}
    )
    return lookup(
        df,
        cumulative_df.select(score_col, (F.col("above") + 1).alias(output_col)),
        score_col,
    )
