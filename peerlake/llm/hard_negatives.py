"""Hard negative mining for contrastive training, using exact search.

A hard negative has a different label from its anchor but scores nearly as high as one of the
anchor's positives. Candidates that score as high or higher are often mislabelled and are excluded.

Anchors are partitioned into groups and all rows into shards, both of bounded size. Each task
multiplies one group by one shard, tile by tile with Strassen's algorithm, and tracks the best
scores in top-k heaps that Spark merges across shards. The first pass finds the positives. The
second finds the negatives, with one heap for the score window below each positive.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.frames import (
    cogroup,
    column,
    limit_arrow_batches,
    num_partitions_for,
    short_lived_shuffles,
)
from peerlake.llm.heaps import NO_SCORE, TopKHeaps
from peerlake.llm.parcels import pack, unpack
from peerlake.llm.strassen import inner_products
from peerlake.llm.vectors import integer_matrix, is_valid_vector
from peerlake.operators.ranking import top_n_per_group
from peerlake.sources.scratch import materialize, materialize_with

# Target number of vector components per anchor group and per candidate shard.
GROUP_COMPONENTS = 4 << 20
SHARD_COMPONENTS = 32 << 20
TILE_ANCHORS = 128
TILE_CANDIDATES = 1024

# Approximate memory used by one anchor's heaps, measured in vector components.
_HEAP_COMPONENTS = 100
_ENTRIES = "anchor bigint, heap bigint, score bigint, id bigint"


class _Rows(NamedTuple):
    """A batch of anchors or candidates, sorted by label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, scale: int) -> "_Rows":
        ids, labels = (rows[name].to_numpy() for name in ("id", "label"))
        return cls(ids, labels, integer_matrix(rows["vector"], scale))

    @classmethod
    def unpacked(cls, tile: pa.ChunkedArray) -> "_Rows":
        fields = unpack(tile)
        return cls(
            fields[0], fields[1], np.ascontiguousarray((fields[3:] + fields[2]).T)
        )

    def packed(self) -> bytes:
        """Serialize the rows, storing components as offsets from the minimum to use fewer bytes."""
        min_component = np.full(len(self.ids), self.vectors.min(initial=0))
        return pack(
            np.vstack(
                [self.ids, self.labels, min_component, self.vectors.T - min_component]
            )
        )

    def take(self, rows: slice | np.ndarray) -> "_Rows":
        return _Rows(*(field[rows] for field in self))

    def scores(self, other: "_Rows") -> np.ndarray:
        dim = min(self.vectors.shape[1], other.vectors.shape[1])
        return inner_products(self.vectors[:, :dim], other.vectors[:, :dim])


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Return triplets as (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` must have an integer `vec_id`, an `embedding` and an integer `label`. A score is the inner
    product of two vectors quantized as `floor(scale * x)`. Candidates are ranked by descending
    score, then ascending id. For each anchor, the top `positives` other rows with the same label are
    selected. Each is paired with the top `negatives` rows with a different label whose score is
    within `window`, given as percentages of the positive's score.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    and empty vectors are zero-padded. Duplicate rows count separately, but rows with the same id are
    never each other's positives. Anchors without triplets are omitted, and other columns are
    ignored. Vectors whose scores could overflow raise an error. The cost is O(anchors * rows),
    computed in tiles.
    """
    if min(positives, negatives) < 1 or max(map(abs, window)) > 100:
        raise ValueError("need a positive, a negative and a window within 100 percent")
    spark = rows.sparkSession
    limit_arrow_batches(spark)
    rows = rows.select(
        column("vec_id").cast("bigint").alias("id"),
        column("label").cast("bigint").alias("label"),
        column("embedding").alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where(F.isnotnull("id") & F.isnotnull("label") & is_valid_vector(F.col("vector")))
    anchors, anchor_components = materialize_with(
        rows.where("is_anchor").withColumn("anchor", F.monotonically_increasing_id()),
        F.sum(F.size("vector") + _HEAP_COMPONENTS),
    )
    tiles, tile_components = materialize_with(
        _build_candidate_tiles(rows, scale), F.sum("components")
    )
    num_groups = num_partitions_for(anchor_components, GROUP_COMPONENTS)
    min_shards = num_partitions_for(spark.sparkContext.defaultParallelism, num_groups)
    grid = _Grid(
        tiles,
        num_groups,
        max(num_partitions_for(tile_components, SHARD_COMPONENTS), min_shards),
    )

    with short_lived_shuffles(spark):
        positives_df = grid.search(
            anchors,
            lambda *cell: _find_top_positives(*cell, scale, positives),
            positives,
        )
        sorted_positives = F.sort_array(
            F.collect_list(F.struct("place", "id", "score"))
        )
        positives_df = materialize(
            positives_df.groupBy("anchor").agg(sorted_positives.alias("positives"))
        )
    anchors = anchors.join(positives_df, "anchor")
    triplets = grid.search(
        anchors.withColumn("positives", F.col("positives.score")),
        lambda *cell: _find_top_negatives(*cell, scale, negatives, window),
        negatives,
    )
    anchor_lookup = anchors.selectExpr("anchor", "id AS anchor_id", "positives")
    return triplets.join(anchor_lookup, "anchor").selectExpr(
        "anchor_id",
        "positives[heap].id AS positive_id",
        "place AS rank",
        "id AS negative_id",
        "positives[heap].score AS positive_score",
        "score AS negative_score",
    )


def _build_candidate_tiles(rows: DataFrame, scale: int) -> DataFrame:
    """Pack all rows into tiles, with sequential `turn` values for round-robin sharding."""

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_CANDIDATES):
                tile = _Rows.of(
                    batch.slice(start, TILE_CANDIDATES).sort_by("label"), scale
                )
                num_components = sum(field.size for field in tile)
                yield pa.record_batch(
                    {"components": [num_components], "tile": [tile.packed()]}
                )

    tiles = rows.drop("is_anchor").mapInArrow(
        split_into_tiles, "components bigint, tile binary"
    )
    index_in_partition = F.monotonically_increasing_id() % (1 << 33)
    return tiles.withColumn("turn", F.spark_partition_id() + index_in_partition)


class _Grid(NamedTuple):
    """A task grid with one cell for each pair of anchor group and candidate shard."""

    tiles: DataFrame
    groups: int
    shards: int

    def search(
        self,
        anchors: DataFrame,
        build_heaps: Callable[[pa.Table, pa.ChunkedArray], TopKHeaps],
        size: int,
    ) -> DataFrame:
        """Return the top `size` entries of each heap across all shards, with their rank in `place`.

        `build_heaps` runs once per cell and must create the same number of heaps for every anchor.
        The `heap` column is the index of an entry's heap within its anchor.
        """

        def search_cell(group: pa.Table, shard: pa.Table) -> pa.Table:
            group = group.sort_by("label")
            heaps = build_heaps(group, shard["tile"])
            heap_indices, scores, ids = heaps.entries()
            rows, heap_offsets = np.divmod(
                heap_indices, max(len(heaps.scores), 1) // max(len(group), 1)
            )
            return pa.table(
                {
                    "anchor": group["anchor"].take(rows),
                    "heap": heap_offsets,
                    "score": scores,
                    "id": ids,
                }
            )

        def replicate_to_cells(
            rows: DataFrame, start: Column, count: int, step: int
        ) -> DataFrame:
            cells = F.sequence(start, start + (count - 1) * step, F.lit(step)).cast(
                "array<int>"
            )
            # Cells are compute-heavy for their size, so small ones must not be coalesced into one task.
            return rows.withColumn("cell", F.explode(cells)).repartitionById(
                num_tasks, "cell"
            )

        num_tasks = self.groups * self.shards
        group_id = F.pmod(F.xxhash64("anchor"), self.groups)
        shard_id = F.col("turn") % self.shards
        anchors = replicate_to_cells(anchors, group_id * self.shards, self.shards, 1)
        tiles = replicate_to_cells(self.tiles, shard_id, self.groups, self.shards)
        entries = cogroup(anchors, ["cell"], tiles, ["cell"]).applyInArrow(
            search_cell, _ENTRIES
        )
        return top_n_per_group(
            entries, ["anchor", "heap"], [F.desc("score"), "id"], size
        )


def _iter_tile_pairs(
    anchors: _Rows, tiles: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, _Rows, _Rows]]:
    """Yield (anchor row indices, anchor tile, candidate tile) for every pair of tiles."""
    row_indices = np.arange(len(anchors.ids))
    for index in range(len(tiles)):
        candidates = _Rows.unpacked(tiles[index : index + 1])
        for start in row_indices[::TILE_ANCHORS]:
            row_slice = slice(start, start + TILE_ANCHORS)
            yield row_indices[row_slice], anchors.take(row_slice), candidates


def _find_top_positives(
    group: pa.Table, tiles: pa.ChunkedArray, scale: int, size: int
) -> TopKHeaps:
    """Return one heap per anchor, scoring only candidates in each anchor tile's label range."""
    heaps = TopKHeaps(len(group), size)
    for rows, anchors, candidates in _iter_tile_pairs(_Rows.of(group, scale), tiles):
        start = np.searchsorted(candidates.labels, anchors.labels[0])
        stop = np.searchsorted(candidates.labels, anchors.labels[-1], side="right")
        if start < stop:
            in_range = candidates.take(slice(start, stop))
            is_positive = (anchors.labels[:, None] == in_range.labels) & (
                anchors.ids[:, None] != in_range.ids
            )
            heaps.offer_tile(
                rows,
                np.where(is_positive, anchors.scores(in_range), NO_SCORE),
                in_range.ids,
            )
    return heaps


def _find_top_negatives(
    group: pa.Table,
    tiles: pa.ChunkedArray,
    scale: int,
    size: int,
    window: tuple[int, int],
) -> TopKHeaps:
    """Return one heap per (anchor, positive) pair. Missing positives get an empty score window."""
    positive_scores = group["positives"].combine_chunks()
    counts = positive_scores.value_lengths().to_numpy()
    has_positive = np.arange(counts.max(initial=0)) < counts[:, None]
    lower = np.ones(has_positive.shape, np.int64)
    upper = np.zeros(has_positive.shape, np.int64)
    lower[has_positive] = -(-window[0] * positive_scores.flatten().to_numpy() // 100)
    upper[has_positive] = window[1] * positive_scores.flatten().to_numpy() // 100

    heaps = TopKHeaps(has_positive.size, size)
    heaps_per_anchor = has_positive.shape[1]
    for rows, anchors, candidates in _iter_tile_pairs(_Rows.of(group, scale), tiles):
        scores = anchors.scores(candidates)
        scores[anchors.labels[:, None] == candidates.labels] = NO_SCORE
        for offset in range(heaps_per_anchor):
            in_window = (scores >= lower[rows, offset, None]) & (
                scores <= upper[rows, offset, None]
            )
            masked_scores = np.where(in_window, scores, NO_SCORE)
            heaps.offer_tile(
                rows * heaps_per_anchor + offset, masked_scores, candidates.ids
            )
    return heaps
