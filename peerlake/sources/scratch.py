"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts lineage and survives the loss of executors. It also has a true size, which
Spark checks before it decides to broadcast it. Each application makes a folder of its own there,
which is removed when it exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerlake.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_folder_creation_lock = Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="peerlake-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _folder_creation_lock:
        shared_dir = _get_shared_folder(spark)
        app_id = spark.sparkContext.applicationId
        if (app_id, shared_dir) not in _application_folders:
            app_dir = files.Folder(spark, shared_dir).new_temporary_folder(
                f"peerlake-{app_id}"
            )
            _application_folders[app_id, shared_dir] = app_dir
        return _application_folders[app_id, shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(
        _scope.get() or _get_application_folder(spark), files.unique_name(prefix)
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory, and remove it on exit.

    Intended for jobs that write their results elsewhere before the block ends.
    """
    parent = _get_application_folder(spark)
    name = files.unique_name("job")
    token = _scope.set(files.join(parent, name))
    try:
        yield
    finally:
        _scope.reset(token)
        files.Folder(spark, parent).remove(name)


def materialize(
    df: DataFrame, partition_by: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back using `spark`, or by default its own session.

    Pass `spark` for micro-batches, because a stream's session may have adaptive execution disabled.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with(
    df: DataFrame, metric: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with an aggregate `metric` observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, metric.alias("metric")), spark=spark
    )
    return materialized, observation.get["metric"]


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with(df, F.count("*"))


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk.

    Checkpoints use the scratch scope that was active at construction, not the one at write time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.Folder(spark, scratch_path(spark, "states"))
        self._written = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous checkpoint, which can no longer be read."""
        path = files.join(self._folder.path, str(self._written))
        df.write.parquet(path)
        if self._written:
            self._folder.remove(str(self._written - 1))
        self._written += 1
        return self._spark.read.schema(df.schema).parquet(path)
