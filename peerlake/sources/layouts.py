"""Hash-partitioned table layouts that let a small batch read only the data for its keys.

Rows are partitioned by the leading bits of their key hash, and sorted by that hash into small
pages. A batch's hashes become filters for Spark partition pruning and Parquet page skipping.
Adjacent ids share a hash, so consecutive ids stay co-located. A batch's id or date ranges are also
used as a filter, which helps even on files without a layout.
"""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

LAYOUT_COLUMNS = ["_hash", "_bucket"]
# Batches with up to this many hashes use page skipping; larger ones only use partition pruning.
MAX_HASHES = 1_000
MAX_RANGES = 16

_HASH_BITS = 31
_MAX_BUCKET_BITS = 16
# Number of low-order bits dropped from an id before hashing.
_NEIGHBOUR_BITS = 8
# Approximate width of an id bucket, relative to the magnitude of its ids.
_CELL_WIDTH = 1 / 256
_PAGES = {"parquet.page.row.count.limit": 512, "parquet.dictionary.page.size": 16 << 10}
# Spark pushes the individual values of an IN list down to Parquet only up to this length.
_PUSHED_VALUES = 10


class Layout(NamedTuple):
    """A directory with 2^`bits` partitions."""

    path: str
    bits: int


def write_partitioned(
    rows: DataFrame, key: Sequence[str], count: int, path: str
) -> Layout:
    """Write `count` rows hash-partitioned by `key`. A hot key is spread across many tasks.

    The number of partitions and their size both grow with the square root of the row count.
    """
    bits = min(max(math.ceil(math.log2(count) / 2) - 4, 2), _MAX_BUCKET_BITS)
    # Spark sorts by one numeric column far faster than by two, and the second sort then gets
    # presorted input. The single-row explode stops the optimizer from eliminating the first sort.
    bucket = F.explode(F.array(F.shiftright("_hash", _HASH_BITS - bits)))
    (
        rows.withColumn("_hash", _hash_keys(rows.select(*key)))
        .withColumn("_bucket", bucket)
        .hint("rebalance", "_bucket")
        .sortWithinPartitions("_hash")
        .withColumn("_bucket", bucket)
        .sortWithinPartitions("_bucket", "_hash")
        .write.options(**_PAGES)
        .parquet(path, partitionBy="_bucket")
    )
    return Layout(path, bits)


def get_id_bucket(ids: Column) -> Column:
    """Map ids to fewer than 23,000 log-scale buckets that preserve large gaps between ids."""
    value = ids.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) / _CELL_WIDTH)


def build_range_filter(column: str, bounds: Sequence[tuple[int, int]]) -> Column:
    """Build a filter of at most `MAX_RANGES` ranges that covers all (low, high) id bounds."""
    ranges = _merge_ranges(sorted(bounds)) if bounds else []
    return _any(f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in ranges)


class KeySet:
    """A batch's lookup keys and the filters that cover them. `rows` is read repeatedly.

    The driver collects a bounded amount: at most one summary row per possible partition or id
    bucket. If `is_large`, the batch has more rows than a layout has partitions, so only range
    filters are used.
    """

    def __init__(self, rows: DataFrame, is_large: bool = False):
        self.rows = rows
        self._is_large = is_large
        self._first = rows.schema[0]

    def in_ranges(self) -> Column:
        """Return a range filter on the first key column. Strings aren't clustered, so all pass."""
        if isinstance(self._first.dataType, StringType):
            return F.lit(True)
        name, bounds = self._first.name, self._spans
        if isinstance(self._first.dataType, IntegralType) or not bounds:
            return build_range_filter(name, bounds)
        return F.col(name).between(min(bounds)[0], max(high for _, high in bounds))

    def in_layout(self, layout: Layout) -> Column | None:
        """Return a filter on `LAYOUT_COLUMNS`, or None if it would match most rows."""
        if self._is_large:
            return None
        hashes = sorted(hash_ for hash_, _, _ in self._summary)
        buckets = sorted({hash_ >> (_HASH_BITS - layout.bits) for hash_ in hashes})
        bucket_filter = _any(
            [_build_in_predicate("_bucket", buckets)] if buckets else []
        )
        if self._few is None:
            return bucket_filter if 2 * len(buckets) <= 1 << layout.bits else None
        offsets = range(0, len(hashes), _PUSHED_VALUES)
        predicates = [
            _build_in_predicate("_hash", hashes[i : i + _PUSHED_VALUES])
            for i in offsets
        ]
        return bucket_filter & _any(predicates)

    @cached_property
    def _few(self) -> list[tuple[int, Any, Any]] | None:
        if self._is_large:
            return None
        hash_stats = self._extremes(_hash_keys(self.rows)).take(MAX_HASHES + 1)
        return hash_stats if len(hash_stats) <= MAX_HASHES else None

    @cached_property
    def _summary(self) -> list[tuple[int, Any, Any]]:
        """The min and max key per hash or, with too many hashes, per finest-grained partition."""
        if self._few is not None:
            return self._few
        bucket_mask = -1 << (_HASH_BITS - _MAX_BUCKET_BITS)
        return self._extremes(_hash_keys(self.rows).bitwiseAND(bucket_mask)).collect()

    @cached_property
    def _spans(self) -> list[tuple[Any, Any]]:
        """Key bounds. Large id sets use id buckets, since a partition mixes old and new ids."""
        if self._few is None and isinstance(self._first.dataType, IntegralType):
            groups = self._extremes(get_id_bucket(F.col(self._first.name))).collect()
        else:
            groups = self._summary
        return [(low, high) for _, low, high in groups]

    def _extremes(self, group: Column) -> DataFrame:
        first_column = self._first.name
        return (
            self.rows.dropna()
            .groupBy(group)
            .agg(F.min(first_column), F.max(first_column))
        )


def _hash_keys(keys: DataFrame) -> Column:
    values = [
        (
            F.shiftright(F.col(field.name).cast("bigint"), _NEIGHBOUR_BITS)
            if isinstance(field.dataType, IntegralType)
            else F.col(field.name)
        )
        for field in keys.schema
    ]
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - _HASH_BITS).cast("int")


def _merge_ranges(bounds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted bounds into at most `MAX_RANGES` ranges, splitting at the widest gaps."""
    running_max = list(accumulate((high for _, high in bounds), max))
    gaps = {i: bounds[i][0] - running_max[i - 1] for i in range(1, len(bounds))}
    widest = sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1]
    splits = [
        0,
        *sorted(i for i in widest if gaps[i] > 1 << _NEIGHBOUR_BITS),
        len(bounds),
    ]
    return [
        (bounds[start][0], running_max[stop - 1]) for start, stop in pairwise(splits)
    ]


def _build_in_predicate(column: str, values: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})"


def _any(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")
