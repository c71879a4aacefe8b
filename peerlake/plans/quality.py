"""Data quality queries for input lines and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.quality import audits, constraints, delivered
from peerlake.sources.store import open_school
from peerlake.sources.tables import read_table


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input lines that fail to parse, with the failure reason."""
    return delivered.malformed_lines(read_table(spark, data_dir, "import_lines"))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL violations in input lines."""
    return delivered.null_violations(read_table(spark, data_dir, "import_lines"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid states and over-length names or titles in input lines."""
    return delivered.domain_violations(read_table(spark, data_dir, "import_lines"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input keys that are duplicated or already exist in the store."""
    lines = read_table(spark, data_dir, "import_lines")
    return delivered.duplicate_keys(open_school(spark, data_dir), lines)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input foreign keys with no matching peer, task or check."""
    lines = read_table(spark, data_dir, "import_lines")
    return delivered.orphan_references(open_school(spark, data_dir), lines)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows that violate key, domain or NOT NULL constraints."""
    return constraints.audit_constraints(open_school(spark, data_dir))


def audit_unchecked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constraint violations in stored rows combined with unvalidated external rows."""
    unvalidated_rows = read_table(spark, data_dir, "unchecked_rows")
    return constraints.audit_unchecked_rows(
        open_school(spark, data_dir), unvalidated_rows
    )


def audit_task_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks that are unreachable or one of multiple roots in the curriculum tree."""
    return audits.audit_task_tree(open_school(spark, data_dir))


def audit_stage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checks whose events violate the per-stage sequence of a Start, then one verdict."""
    return audits.audit_stage_pairs(open_school(spark, data_dir))


def audit_grader_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grader events for checks without a successful review."""
    return audits.audit_grader_gate(open_school(spark, data_dir))


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peer pairs whose ledger entries do not reconcile with their started reviews."""
    return audits.audit_ledger(open_school(spark, data_dir))


def audit_xp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored awards that exceed the task's maximum XP or lack a successful check."""
    return audits.audit_xp(open_school(spark, data_dir))


def audit_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a peer's entry and exit counts differ."""
    return audits.audit_attendance(open_school(spark, data_dir))
