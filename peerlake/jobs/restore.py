"""Restore an export into a new store."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.parallel import in_parallel
from peerlake.quality.constraints import audit_constraints
from peerlake.schema import NUMBERED_TABLES, TABLES, Table
from peerlake.session import default_settings
from peerlake.sources import files
from peerlake.sources.csv_tables import read_csv
from peerlake.sources.outputs import get_common_run_id
from peerlake.sources.store import Replace, Snapshot, Store, TableFiles

VIOLATIONS = "constraint_violations"

_RESTORED_FROM = "restored_from"

# Each task buffers all its rows to sort them or count keys. These rows are narrow and compress
# well, so Spark's default partition sizes would put many millions in a single task.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def restore(spark: SparkSession, folder: str, root: str, sep: str = ",") -> Snapshot:
    """Load every row of the export in `folder` into an empty store at `root`.

    Unlike an import, a restore rejects no rows, since it must reproduce the original data. Key and
    domain violations and out-of-range times of day are logged to `constraint_violations`.
    """
    export_dir = files.Folder(spark, folder)
    file_names = [table.file_name for table in TABLES.values()]
    fingerprint = [export_dir.path, get_common_run_id(export_dir, file_names)]
    snapshot = Store.create(spark, root).snapshot()
    if snapshot.marks.get(_RESTORED_FROM) == fingerprint:
        return snapshot
    if any(table.parts for table in snapshot.tables.values()):
        raise ValueError(f"{root} is not an empty store")

    def stage_table(table: Table) -> TableFiles:
        df = read_csv(spark, table, files.join(folder, table.file_name), sep)
        return snapshot.stage(table.name, Replace(df))

    with default_settings(spark, _PARTITION_SIZE_CONF):
        staged_tables = dict(
            zip(TABLES, in_parallel(spark, stage_table, TABLES.values()))
        )
        violations = audit_constraints(replace(snapshot, tables=staged_tables).school)
        staged_violations = snapshot.stage(VIOLATIONS, Replace(violations))
    return snapshot.publish(
        {**staged_tables, VIOLATIONS: staged_violations}, {_RESTORED_FROM: fingerprint}
    )


def profile_tables(snapshot: Snapshot) -> DataFrame:
    """Return per-table control totals for a restore: rows, nulls, text length and next id."""
    max_ids = snapshot.highest_ids(NUMBERED_TABLES)

    def profile_table(table: Table) -> DataFrame:
        null_counts = [f"count_if({field.name} IS NULL)" for field in table.fields]
        text_lengths = [
            f"zeroifnull(sum(length({f.name})))"
            for f in table.fields
            if f.kind == "string"
        ]
        return snapshot.table(table.name).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.expr(" + ".join(null_counts)).alias("null_fields"),
            F.expr(" + ".join(text_lengths) or "0L").alias("text_chars"),
            (F.lit(max_ids.get(table.name)).cast("bigint") + 1).alias("id_counter"),
        )

    return reduce(DataFrame.union, map(profile_table, TABLES.values()))
