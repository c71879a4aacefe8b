"""Helpers for peer lookups and for aggregating metrics over all enrolled peers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.school import School


def get_nicknames(school: School, col_name: str = "peer") -> DataFrame:
    """Return all nicknames in a single column named `col_name`."""
    return school.peers.select(F.col("nickname").alias(col_name))


def get_birthdays(school: School) -> DataFrame:
    """Return a (peer, birthday) row for each peer."""
    return school.peers.withColumnRenamed("nickname", "peer")


def sum_per_peer(school: School, *metric_dfs: DataFrame) -> DataFrame:
    """Sum each metric column for every enrolled peer, defaulting to 0. Unknown peers are dropped.

    Each input has a `peer` column and numeric columns. The inputs are unioned and summed in one
    shuffle with partial aggregation, which avoids a shuffle and a join per input.
    """
    unioned = get_nicknames(school).withColumn("enrolled", F.lit(True))
    for metric_df in metric_dfs:
        unioned = unioned.unionByName(metric_df, allowMissingColumns=True)
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in unioned.columns[2:]]
    return (
        unioned.groupBy("peer")
        .agg(F.bool_or("enrolled").alias("enrolled"), *sum_exprs)
        .where("enrolled")
        .drop("enrolled")
    )
