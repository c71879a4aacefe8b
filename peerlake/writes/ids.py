"""Assign ids to incoming rows without validating them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.operators.timeline import number_rows
from peerlake.school import School
from peerlake.writes.batch import TARGET_TABLES


def _select_by_kind(values: Mapping[str, Column | str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == kind, value) for kind, value in values.items()]
    )


def assign_ids(school: School, requests: DataFrame) -> DataFrame:
    """Return each distinct request's target table and next available id, assigned in `seq` order."""
    deduplicated = (
        requests.where(F.col("kind").isin(*TARGET_TABLES))
        .select("seq", "kind")
        .distinct()
    )
    max_ids = {
        kind: school.table(table).agg(F.zeroifnull(F.max("id"))).scalar()
        for kind, table in TARGET_TABLES.items()
    }
    return number_rows(deduplicated, ["kind"], ["seq"], "position").select(
        "seq",
        _select_by_kind(TARGET_TABLES).alias("table_name"),
        (_select_by_kind(max_ids) + F.col("position")).alias("new_id"),
    )
