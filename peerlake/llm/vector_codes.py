"""Compress embeddings to a few bytes each using product quantization.

Vectors are split into equal-length subvectors. Each subspace has a codebook trained by k-means on
all rows, and a vector's code holds the index of the nearest centroid for each subvector.

Each iteration is a single pass that doesn't shuffle the rows. It checkpoints every subvector with
its nearest centroids and their distance bounds, so the next iteration computes only distances that
the bounds can't prune, and lost tasks can resume from the checkpoint. Spark aggregates the per-task
totals. Only the codebooks, whose size is independent of the row count, reach the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.frames import column, limit_arrow_batches, num_partitions_for, unwrap
from peerlake.llm.nearest_entries import Bounds, search_exhaustive, search_near
from peerlake.llm.parcels import pack, unpack
from peerlake.llm.vectors import integer_matrix, is_valid_vector, squared_norms
from peerlake.sources.scratch import IterationCheckpointer

# Initial and minimum number of centroids tracked per subvector, in addition to the nearest.
FIRST_CLOSEST = 32
FEWEST_CLOSEST = 4
# Track enough centroids to cover this fraction of the subvectors that benefited from pruning.
COVERED_SHARE = 0.95
BLOCK_ROWS = 2048

_MAX_ENTRIES = 256


class QuantizationResult(NamedTuple):
    """The `codebooks`, indexed by (subspace, centroid, component), and the encoded `rows`.

    `closest` records the number of centroids tracked per subvector after each pass.
    """

    codebooks: np.ndarray
    rows: DataFrame
    closest: list[int]

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the integer vector for a code."""
        return self.codebooks[np.arange(len(code)), list(code)].ravel()


def compress_vectors(
    rows: DataFrame,
    *,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> QuantizationResult:
    """Replace each `embedding` with a `code` of one byte per subvector and its squared `error`.

    Components are converted to `floor(scale * x)`. Codebooks are initialized from the rows with the
    smallest `vec_id`s. Each round assigns every subvector to its nearest centroid, breaking ties by
    lowest index, and updates each non-empty cluster's centroid to the floor of its mean. A final
    assignment pass produces the codes.

    Rows with a null vector, or a null or non-finite component, are dropped. Short and empty vectors
    are zero-padded to a common length divisible by `parts`. Rows are not deduplicated. Null ids
    sort last, and duplicate ids are ordered by vector. With fewer rows than `entries`, there is one
    centroid per row. Empty input returns an empty result. Other columns are preserved, except that
    `code` and `error` are overwritten. Vectors whose distances could overflow raise an error.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= _MAX_ENTRIES:
        raise ValueError(
            f"need a part, 1 to {_MAX_ENTRIES} entries and no negative rounds"
        )
    limit_arrow_batches(rows.sparkSession)
    passthrough = F.struct(
        *[column(name) for name in rows.columns if name != "embedding"]
    )
    rows = rows.select(passthrough.alias("row"), column("embedding").alias("vector"))
    rows = rows.where(is_valid_vector(F.col("vector")))
    codebooks = _init_codebooks(rows, parts, entries, scale)

    bound_counts = [min(FIRST_CLOSEST, max(codebooks.shape[1] - 1, 0))]
    checkpointer = IterationCheckpointer(rows.sparkSession)
    prev_codebooks = None
    for _ in range(rounds):
        rows = checkpointer.write(
            _AssignmentPass(prev_codebooks, codebooks, bound_counts[-1], scale).train(
                rows
            )
        )
        sums, counts, failure_histogram = _aggregate_totals(
            rows, codebooks.shape, bound_counts[-1]
        )
        means = sums // np.maximum(counts, 1)
        bound_counts.append(
            bound_counts[-1]
            if prev_codebooks is None
            else _adapt_bound_count(bound_counts[-1], failure_histogram)
        )
        prev_codebooks = codebooks
        codebooks = np.where(counts > 0, means, codebooks)
    encoded_df = checkpointer.write(
        _AssignmentPass(prev_codebooks, codebooks, bound_counts[-1], scale).encode(rows)
    )
    encoded_df = unwrap(encoded_df, "row", code=F.col("code"), error=F.col("error"))
    return QuantizationResult(codebooks, encoded_df, bound_counts)


def _init_codebooks(
    rows: DataFrame, parts: int, entries: int, scale: int
) -> np.ndarray:
    subvector_dim = num_partitions_for(
        rows.agg(F.max(F.size("vector"))).first()[0], parts
    )
    initial_df = (
        rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(entries)
        .select("vector")
    )
    vectors = pa.array(
        [row.vector for row in initial_df.collect()], pa.list_(pa.float64())
    )
    return _split_subvectors(
        integer_matrix(vectors, scale, parts * subvector_dim), parts
    )


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    return np.stack(np.hsplit(vectors, parts))


def _aggregate_totals(
    state: DataFrame, shape: tuple[int, ...], num_bounds: int
) -> tuple[np.ndarray, ...]:
    """Return per-centroid sums and counts, and a histogram of failed bounds per subvector."""
    cells = state.selectExpr("posexplode(totals) AS (cell, total)").where("total != 0")
    cell_totals = cells.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals, centroid_totals, failure_histogram = _zero_totals(shape, num_bounds)
    totals[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return centroid_totals[..., :-1], centroid_totals[..., -1:], failure_histogram


def _zero_totals(shape: tuple[int, ...], num_bounds: int) -> tuple[np.ndarray, ...]:
    """Return a flat zeroed buffer with views of its centroid totals and failure histogram."""
    parts, entries, subvector_dim = shape
    size = parts * entries * (subvector_dim + 1)
    totals = np.zeros(size + num_bounds + 2, np.int64)
    return (
        totals,
        totals[:size].reshape(parts, entries, subvector_dim + 1),
        totals[size:],
    )


def _adapt_bound_count(num_bounds: int, failure_histogram: np.ndarray) -> int:
    """Choose how many bounds to keep. Rarely used bounds cost more to maintain than they save."""
    cumulative_pruned = np.cumsum(failure_histogram[:-1])
    if cumulative_pruned[-1] < failure_histogram[-1]:
        return num_bounds
    num_required = int(
        np.searchsorted(cumulative_pruned, COVERED_SHARE * cumulative_pruned[-1])
    )
    return min(num_bounds, max(num_required, FEWEST_CLOSEST))


class _Block(NamedTuple):
    """A block of `rows` with their `points`, `bounds` and `failed` bound counts per subspace."""

    rows: pa.Array
    packed_points: bytes
    points: np.ndarray
    bounds: tuple[Bounds, ...]
    failed: tuple[np.ndarray, ...]


class _AssignmentPass(NamedTuple):
    """One k-means assignment step. The first reads vectors; later ones read the previous state."""

    before: np.ndarray | None
    codebooks: np.ndarray
    closest: int
    scale: int

    def train(self, source: DataFrame) -> DataFrame:
        """Compute the next state: one row per block, plus one row of `totals` per task."""
        row = F.array("row") if self.before is None else F.col("rows")
        schema = source.select(row.alias("rows")).schema
        schema["rows"].nullable = True
        schema.add("points", "binary").add("bounds", "binary")
        schema.add(source.selectExpr("CAST(NULL AS array<bigint>) AS totals").schema[0])

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, centroid_totals, failure_histogram = _zero_totals(
                self.codebooks.shape, self.closest
            )
            state = None
            for block in self._blocks(batches):
                for subspace_totals, points, bounds in zip(
                    centroid_totals, block.points, block.bounds
                ):
                    np.add.at(
                        subspace_totals,
                        bounds.entries[:, 0],
                        np.insert(points, points.shape[1], 1, 1),
                    )
                for failed in block.failed:
                    failure_histogram += np.bincount(
                        failed, minlength=len(failure_histogram)
                    )
                state = {
                    "rows": pa.ListArray.from_arrays([0, len(block.rows)], block.rows),
                    "points": pa.array([block.packed_points]),
                    "bounds": pa.array(
                        [pack(np.hstack([*map(np.hstack, block.bounds)]).T)]
                    ),
                }
                yield pa.record_batch(
                    state | {"totals": pa.nulls(1, pa.list_(pa.int64()))}
                )
            if state:
                null_columns = {
                    name: pa.nulls(1, values.type) for name, values in state.items()
                }
                yield pa.record_batch(null_columns | {"totals": pa.array([totals])})

        return source.mapInArrow(assign, schema)

    def encode(self, source: DataFrame) -> DataFrame:
        """Return (row, code, error) for each vector."""
        row = F.col("row") if self.before is None else F.col("rows")[0]
        schema = (
            source.select(row.alias("row"))
            .schema.add("code", "binary")
            .add("error", "long")
        )

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in self._blocks(batches):
                nearest = np.array([bounds.entries[:, 0] for bounds in block.bounds])
                centroids = np.take_along_axis(
                    self.codebooks, nearest[..., None], axis=1
                )
                errors = squared_norms(block.points - centroids).sum(axis=0)
                buffers = [None, pa.py_buffer(nearest.T.astype(np.uint8).tobytes())]
                codes = pa.Array.from_buffers(
                    pa.binary(len(nearest)), len(errors), buffers
                )
                yield pa.record_batch(
                    {
                        "row": block.rows,
                        "code": codes.cast(pa.binary()),
                        "error": errors,
                    }
                )

        return source.mapInArrow(assign, schema)

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        for batch in batches:
            if self.before is None:
                starts = range(0, len(batch), BLOCK_ROWS)
                yield from (
                    self._started(batch.slice(start, BLOCK_ROWS)) for start in starts
                )
            else:
                batch = batch.filter(batch["points"].is_valid())
                yield from (
                    self._continued(batch.slice(index, 1))
                    for index in range(len(batch))
                )

    def _started(self, rows: pa.RecordBatch) -> _Block:
        parts, _, subvector_dim = self.codebooks.shape
        vectors = integer_matrix(rows["vector"], self.scale, parts * subvector_dim)
        # Store components as offsets from the minimum so that their high bytes take no space.
        min_values = np.full(len(vectors), vectors.min())
        packed = pack(np.vstack([min_values, vectors.T - min_values]))
        points = _split_subvectors(vectors, parts)
        bounds = tuple(
            search_exhaustive(*subspace, self.closest)
            for subspace in zip(points, self.codebooks)
        )
        return _Block(rows["row"], packed, points, bounds, ())

    def _continued(self, state: pa.RecordBatch) -> _Block:
        parts = len(self.codebooks)
        unpacked = unpack(state["points"])
        points = _split_subvectors((unpacked[1:] + unpacked[0]).T, parts)
        prev_bounds = [
            Bounds(*np.hsplit(subspace, 2))
            for subspace in _split_subvectors(unpack(state["bounds"]).T, parts)
        ]
        prev_bounds = [bounds.keeping(self.closest) for bounds in prev_bounds]
        bounds, failed = zip(
            *map(search_near, points, self.before, self.codebooks, prev_bounds)
        )
        return _Block(
            state["rows"].flatten(), state["points"][0].as_py(), points, bounds, failed
        )
