"""Direct file I/O from tasks, for formats that have no Spark data source.

Each task attempt writes uniquely named files and emits their names as rows. Spark commits only
rows from successful attempts, and the resulting manifest table lists the valid files. Orphaned
files from lost executors are never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.sources import files

_MANIFEST = "manifest"


def new_file_name(suffix: str) -> str:
    return f"{uuid.uuid4().hex}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's escaped, fully qualified URI, which resolves the same on every node."""
    qualified_path = spark._jvm.org.apache.hadoop.fs.Path(
        files.Folder(spark, folder).path
    )
    return qualified_path.toUri().toASCIIString()


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Commit a manifest with one row per `file`. Fails if the folder already has a manifest."""
    manifest.write.parquet(files.join(folder, _MANIFEST))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed manifest and add the `uri` of each file."""
    manifest = spark.read.parquet(files.join(folder, _MANIFEST))
    return manifest.withColumn(
        "uri", F.concat(F.lit(folder_uri(spark, folder) + "/"), "file")
    )


def distribute_files(listing: DataFrame) -> DataFrame:
    """Repartition a file listing to spread the files across all tasks.

    Spark would otherwise size partitions by the listing's bytes rather than by the listed files.
    """
    return listing.repartition(
        int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
