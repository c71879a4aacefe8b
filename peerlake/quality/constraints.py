"""Validation of key, not-null and domain constraints on stored tables.

Parquet enforces none of them. Every check returns (table_name, row_key, column_name, rule).
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import is_time_of_day
from peerlake.functions.rules import broken_domain
from peerlake.parallel import in_parallel
from peerlake.schema import PARENT_TABLES, TABLES, Field, Table
from peerlake.school import School
from peerlake.sources.scratch import materialize_counted


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _row_identifier_exprs(table: Table) -> list[str]:
    return [f"'{table.name}' AS table_name", f"string({table.key}) AS row_key"]


def _violated_rule(field: Field) -> Column:
    rule = F.when(F.isnull(field.name), "null_value" if field.required else None)
    if field.kind == "time":
        return rule.when(~is_time_of_day(field.name), "outside_day")
    return (
        rule.otherwise(broken_domain(field.domain, field.name))
        if field.domain
        else rule
    )


def bad_values(school: School, table: Table) -> DataFrame:
    """Find not-null, domain and time-of-day violations in a single scan."""
    stack_args = [
        arg
        for field in table.fields
        for arg in (F.lit(field.name), _violated_rule(field))
    ]
    violations = F.stack(F.lit(len(table.fields)), *stack_args).alias(
        "column_name", "rule"
    )
    return (
        school.table(table.name)
        .select(*map(F.expr, _row_identifier_exprs(table)), violations)
        .where("rule IS NOT NULL")
    )


def repeated_keys(school: School, table: Table) -> DataFrame:
    """Return one row per duplicate primary key."""
    return (
        school.table(table.name)
        .groupBy(table.key)
        .agg(F.count(table.key).alias("copies"))
        .where("copies > 1")
        .selectExpr(
            *_row_identifier_exprs(table),
            f"'{table.key}' AS column_name",
            "'duplicate_key' AS rule",
        )
    )


def find_orphans(school: School, parent: Table) -> DataFrame:
    """Find foreign keys, across all tables, that have no matching row in `parent`.

    Only distinct keys are shuffled. Child tables are rescanned only if a key is missing.
    """
    references = _union(
        school.table(table.name).selectExpr(
            *_row_identifier_exprs(table),
            f"'{field.name}' AS column_name",
            f"{field.name} AS parent_key",
        )
        for table in TABLES.values()
        for field in table.fields
        if field.parent == parent.name
    )
    parent_keys = school.table(parent.name).selectExpr(f"{parent.key} AS parent_key")
    child_keys = references.select("parent_key").dropna().distinct()
    missing, count = materialize_counted(
        child_keys.join(parent_keys, "parent_key", "left_anti")
    )
    orphans = (
        references.join(missing, "parent_key", "left_semi")
        if count
        else references.limit(0)
    )
    return orphans.selectExpr(
        "table_name", "row_key", "column_name", "'orphan' AS rule"
    )


def audit_constraints(school: School) -> DataFrame:
    """Return not-null, domain, primary key and foreign key violations across all ten tables."""
    return _union(
        [
            check(school, table)
            for table in TABLES.values()
            for check in (bad_values, repeated_keys)
        ]
        + in_parallel(
            school.spark, lambda name: find_orphans(school, TABLES[name]), PARENT_TABLES
        )
    )


def audit_unchecked_rows(school: School, unchecked: DataFrame) -> DataFrame:
    """Run `audit_constraints` on the stored tables plus unvalidated rows added by another tool.

    Rows are assigned to tables by exact match on `table_name`. Unmatched rows are ignored.
    """

    def union_unchecked(table: Table) -> DataFrame:
        new_rows = unchecked.where(F.col("table_name") == table.name)
        if table.name == "time_tracking":
            new_rows = new_rows.withColumn("state", F.col("badge_state"))
        return school.table(table.name).unionByName(new_rows.select(table.columns))

    return audit_constraints(
        School(school.spark, lambda name: union_unchecked(TABLES[name]))
    )
