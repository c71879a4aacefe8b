"""Export tables as CSV.

Each table is written to the folder `<target>/<table>.csv`. An export replaces the previous one only
after all its files are written, and leaves everything else in the target untouched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.parallel import in_parallel
from peerlake.schema import TABLES, Table
from peerlake.school import School
from peerlake.sources import files
from peerlake.sources.csv_tables import write_csv
from peerlake.sources.outputs import publishing
from peerlake.sources.tables import literal_table


def export_table(school: School, table: str, target: str, sep: str = ",") -> str:
    """Export one table and return the folder containing its CSV files."""
    file_name = TABLES[table].file_name
    with publishing(files.Folder(school.spark, target), [file_name]) as staging_dir:
        write_csv(
            school.table(table), TABLES[table], files.join(staging_dir, file_name), sep
        )
    return files.join(target, file_name)


def export_school(school: School, folder: str, sep: str = ",") -> DataFrame:
    """Export all ten tables as `<table>.csv` folders and return a summary row for each.

    `record_bytes` excludes headers and line terminators.
    """
    spark = school.spark
    file_names = [table.file_name for table in TABLES.values()]
    with publishing(files.Folder(spark, folder), file_names) as staging_dir:

        def write_table(table: Table) -> dict[str, str | int]:
            path = files.join(staging_dir, table.file_name)
            return {
                "file_name": table.file_name,
                "header": sep.join(table.columns),
                "record_count": write_csv(school.table(table.name), table, path, sep),
            }

        summaries = in_parallel(spark, write_table, TABLES.values())

    file_sizes = (
        spark.read.format("binaryFile")
        .load([files.join(folder, name) for name in file_names])
        .groupBy(F.expr("split_part(path, '/', -2) AS file_name"))
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )
    return (
        literal_table(
            spark, summaries, "file_name string, header string, record_count bigint"
        )
        .join(file_sizes, "file_name")
        .selectExpr(
            "file_name",
            "header",
            "record_count",
            "bytes - files * (octet_length(header) + 1) - record_count AS record_bytes",
        )
    )
