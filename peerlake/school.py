"""A consistent snapshot of the ten tables, used as the input to every report."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from peerlake.schema import TABLES
from peerlake.sources.tables import empty_table, read_table


class School:
    """The ten tables as DataFrames, each loaded lazily on first access."""

    peers: DataFrame
    tasks: DataFrame
    checks: DataFrame
    p2p: DataFrame
    verter: DataFrame
    xp: DataFrame
    transferred_points: DataFrame
    friends: DataFrame
    recommendations: DataFrame
    time_tracking: DataFrame

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> School:
        """Read a school from a folder of `<table>.parquet` files or directories."""
        return cls(spark, lambda name: read_table(spark, folder, name))

    @classmethod
    def empty(cls, spark: SparkSession) -> School:
        """Create a school of empty tables with the declared schemas."""
        return cls(spark, lambda name: empty_table(spark, TABLES[name].ddl))

    def with_tables(self, **tables: DataFrame) -> School:
        """Return a copy of this school with the given tables replaced."""
        if unknown := tables.keys() - TABLES.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        return School(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )
