"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

# Maximum number of rows of fixed-width keys to broadcast.
BROADCAST_ROWS_SETTING = "spark.peerlake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

ARROW_BATCH_BYTES = 12_000_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row. Downstream filters on its fields don't re-evaluate it.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in rows.select(fields).columns}
    return rows.select(
        *[column(c) for c in rows.columns if c.lower() not in field_names], fields
    )


def unwrap(rows: DataFrame, struct_name: str, /, **new_cols: Column) -> DataFrame:
    """Select the fields of `struct_name` plus `new_cols`, which replace fields of the same name.

    Operators wrap their input in a struct to avoid name collisions with their internal columns.
    """
    fields = [
        new_cols.pop(name, F.col(struct_name)[name]).alias(name)
        for name in rows.schema[struct_name].dataType.names
        if name in new_cols or name.lower() not in new_cols
    ]
    return rows.select(
        *fields, *[value.alias(name) for name, value in new_cols.items()]
    )


def cogroup(
    left: DataFrame, left_keys: list[str], right: DataFrame, right_keys: list[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, which may be derived from the same source."""
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    return left.groupBy(left_keys).cogroup(right.groupBy(right_keys))


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text for deduplication. Null is treated as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the configured limit.

    Rows are assumed to be narrow. Larger DataFrames are left to be shuffled.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= limit else df


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured.

    Several copies of each batch are held in memory, in the worker and off-heap on the executor.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps that write a table."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
