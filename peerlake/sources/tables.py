"""DataFrames with explicit schemas. Schema inference is never used."""

from collections.abc import Mapping, Sequence
from json import dumps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.schema import get_ddl
from peerlake.sources import files


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table or feed from `<folder>/<name>.parquet`."""
    return spark.read.schema(get_ddl(name)).parquet(table_path(folder, name))


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, without starting Python workers."""
    parsed = F.from_json(F.lit(dumps(rows)), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return literal_table(spark, [], ddl).limit(0)
