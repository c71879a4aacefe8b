"""Partition an ordered table into shards, minimizing the size of the largest shard.

Rows form groups that cannot be split. Groups occupy consecutive ranges of cumulative size, and a
binary search finds the minimum capacity at which a greedy scan needs no more than the requested
number of shards.

Boundaries are then placed as close to an even split as that capacity allows. A purely greedy split
would leave all the unused capacity in one shard.

A scan only looks up which group covers a position, a few times per shard. So the groups stay in a
table, and only the cells (fixed-width position ranges) that may contain a boundary are collected.
Elsewhere a scan assumes it can split anywhere, which never makes a feasible capacity look
infeasible. Once the scans at the minimum capacity need no such assumption, they are exact.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.frames import unwrap
from peerlake.operators.joins import lookup
from peerlake.operators.timeline import look_back, total
from peerlake.sources.scratch import materialize, materialize_with

GROUPS_PER_CELL = 256


class Boundary(NamedTuple):
    """A boundary between two groups, with the cumulative size and row count before it."""

    position: int
    rows: int = 0


class _BoundaryIndex:
    """A driver-side index of the start and end boundaries of the groups collected so far."""

    def __init__(self, length: int):
        self.length = length
        self.assumed: set[int] = set()
        self._known: list[tuple[Boundary, Boundary]] = []

    def learn(self, groups_df: DataFrame) -> None:
        collected = [
            (Boundary(g.start, g.start_row), Boundary(g.stop, g.stop_row))
            for g in groups_df.collect()
        ]
        self._known = sorted({*self._known, *collected})

    def around(self, position: int) -> tuple[Boundary, Boundary]:
        """Return the boundaries of the group covering `position`, assuming size 1 if unknown."""
        index = bisect_right(
            self._known, position, key=lambda bounds: bounds[0].position
        )
        if index and position < self._known[index - 1][1].position:
            return self._known[index - 1]
        self.assumed.add(position)
        return Boundary(position), Boundary(position + 1)


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    groups_per_cell: int = GROUPS_PER_CELL,
) -> DataFrame:
    """Add each row's zero-based `shard` and its consecutive, zero-based `slot` in that shard.

    Rows with the same `group` share a shard. Groups are sorted by their minimum `order`, and each
    shard is a contiguous range of groups. A group larger than the capacity gets its own shard, so a
    skewed group doesn't inflate the others. With too few groups, the last shards stay empty.

    A `size` that is null or below 1 counts as 1, null groups form one group, and a null `order`
    sorts first. Ties and duplicate rows get adjacent slots. Empty input gives empty output. Input
    columns named `shard` or `slot` are replaced. All columns are shuffled, so drop any wide columns
    that aren't needed.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    offsets_df = _with_offsets(rows, size, group, order)
    groups_df, stats = materialize_with(
        offsets_df.groupBy("group")
        .agg(
            F.min("offset").alias("start"),
            F.max(F.col("offset") + F.col("size")).alias("stop"),
            F.min("row_no").alias("start_row"),
            (F.max("row_no") + 1).alias("stop_row"),
        )
        .drop("group"),
        F.struct(
            F.count("*").alias("groups"), F.zeroifnull(F.max("stop")).alias("length")
        ),
    )
    cell_width = max(1, groups_per_cell * stats.length // max(stats.groups, 1))
    starts, first_rows = zip(
        *_minimax_boundaries(groups_df, stats.length, num_shards, cell_width)
    )
    sharded_df = offsets_df.withColumn("shard", _floor_index(starts, F.col("offset")))
    slot = F.col("row_no") - _literal_array(first_rows)[F.col("shard")]
    return unwrap(sharded_df, "row", shard=F.col("shard"), slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _with_offsets(
    rows: DataFrame, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add each row's starting `offset` and `row_no`, in an order that keeps groups contiguous."""
    keyed_df = materialize(
        rows.select(
            F.struct("*").alias("row"),
            F.struct(group.alias("key")).alias("group"),
            order.alias("order"),
            F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        )
    )
    joined_df = lookup(
        keyed_df, keyed_df.groupBy("group").agg(F.min("order").alias("leader")), "group"
    )
    running_totals = {"offset": total(F.col("size")), "row_no": total(F.lit(1))}
    return materialize(
        look_back(joined_df, [], ["leader", "group", "order"], running_totals)
    )


def _minimax_boundaries(
    groups_df: DataFrame, length: int, num_shards: int, cell_width: int
) -> list[Boundary]:
    """Return the start boundary of each shard at the minimum feasible capacity."""
    index = _BoundaryIndex(length)
    # A feasible split has at most `num_shards` oversized groups, so this collects all of them.
    index.learn(groups_df.orderBy(F.col("start") - F.col("stop")).limit(num_shards))
    cells = F.expr(
        f"explode(sequence(start div {cell_width}, (stop - 1) div {cell_width}))"
    )

    def is_feasible(capacity: int) -> bool:
        return _greedy_boundaries(index, num_shards, capacity)[-1].position == 0

    while True:
        capacity = bisect_left(range(length + 1), True, key=is_feasible)
        index.assumed.clear()
        boundaries = _balanced_boundaries(
            index, _greedy_boundaries(index, num_shards, capacity), capacity
        )
        if not index.assumed:
            return boundaries
        cell_filter = F.col("cell").isin(
            {position // cell_width for position in index.assumed}
        )
        index.learn(groups_df.withColumn("cell", cells).where(cell_filter))


def _greedy_boundaries(
    index: _BoundaryIndex, num_shards: int, capacity: int
) -> list[Boundary]:
    """Return the boundaries reached by greedily filling 0 to `num_shards` shards from the end."""
    boundaries = [Boundary(index.length)]
    for _ in range(num_shards):
        end = boundaries[-1].position
        if end <= capacity:
            boundaries.append(Boundary(0))
        else:
            lower, upper = index.around(end - capacity - 1)
            boundaries.append(upper if upper.position < end else lower)
    return boundaries


def _balanced_boundaries(
    index: _BoundaryIndex, min_starts: list[Boundary], capacity: int
) -> list[Boundary]:
    """Split as evenly as `capacity` and the `min_starts` of the remaining shards allow."""
    boundaries = [Boundary(0)]
    for remaining in range(len(min_starts) - 2, 0, -1):
        start = boundaries[-1].position
        if start == index.length:
            break
        target = start + (index.length - start) // (remaining + 1)
        candidates = [
            boundary for boundary in index.around(target) if boundary.position > start
        ]
        boundary = max(
            min(candidates, key=lambda boundary: abs(boundary.position - target)),
            min_starts[remaining],
        )
        if boundary.position > start + capacity:
            lower, upper = index.around(start + capacity)
            boundary = lower if lower.position > start else upper
        boundaries.append(boundary)
    return boundaries


def _literal_array(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _floor_index(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search for the index of the last element that doesn't exceed `value`."""
    array_col = _literal_array(sorted_values)
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(array_col, acc + step) <= value, acc + step
        ).otherwise(acc),
    )
