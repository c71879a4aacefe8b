"""Store a corpus as grammar-compressed token ids with random-access decoding.

A store is a folder of shards plus a manifest that defines their order. Each shard is a single-row
Arrow IPC file containing the `doc_ids` and the fields of their `Grammar`. Symbols are bit-packed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.frames import column, limit_arrow_batches
from peerlake.llm.grammar import Grammar, compress
from peerlake.llm.task_files import (
    create_file,
    folder_uri,
    new_file_name,
    open_file,
    read_manifest,
    distribute_files,
    write_manifest,
)
from peerlake.llm.tokens import shared_encoder
from peerlake.llm.words import SLICE_BYTES, text_slices
from peerlake.operators.timeline import fits_one_task, look_back, total
from peerlake.sources.scratch import materialize_counted

_RANGE_KEY_CHARS = 32
_SHARD_SCHEMA = (
    "part int, number int, file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids binary, uri string, position int"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int,
    *,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each document, append `end_id`, and write the results in ascending `doc_id` order.

    `folder` must not already contain a store. Each shard holds complete documents totaling about
    `shard_bytes` of text and has its own grammar. Null or empty text encodes to just `end_id`. Null
    ids sort first, and rows with duplicate ids are all written, ordered by text. Empty input
    produces an empty store. Other columns are ignored. Long texts are not split, so shard size and
    task memory grow with text length.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    get_encoder = shared_encoder(spark, tokenizer)
    output_uri = folder_uri(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], shard_bytes)
        )
        for shard_index, shard in enumerate(shards):
            ids, offsets = get_encoder().encode(shard["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            file_name = new_file_name(".repair")
            with create_file(output_uri, file_name) as file:
                _write_shard(file, shard["doc_id"], compress(ids, offsets))
                file_size = file.tell()
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "number": pa.array([shard_index], pa.int32()),
                    "file": [file_name],
                    "n_docs": [len(shard)],
                    "n_tokens": [len(ids)],
                    "n_bytes": [file_size],
                }
            )

    texts = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"), column(text).alias("text")
    )
    # Include a text prefix in the range key so that a skewed id can be split across partitions.
    text_prefix = F.substring("text", 1, _RANGE_KEY_CHARS)
    sorted_df = texts.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )
    shards, num_shards = materialize_counted(
        sorted_df.mapInArrow(write_shards, _SHARD_SCHEMA)
    )
    running_totals = {"start": total(F.col("n_tokens"))}
    write_manifest(
        look_back(
            shards,
            [],
            ["part", "number"],
            running_totals,
            not fits_one_task(spark, num_shards),
        ),
        folder,
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decompress a token store, returning one row per document.

    `ids` holds little-endian uint32 values, and `start` is the document's global token offset.
    Use `open_shard(uri).document(position, ...)` to decode any range of a single document.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, grammar = _read_shard(shard["uri"])
            ids, offsets = grammar.expand()
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            packed = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": packed.cast(pa.binary()),
                    "uri": pa.repeat(shard["uri"], len(doc_ids)),
                    "position": np.arange(len(doc_ids), dtype=np.int32),
                }
            )

    shards = read_manifest(spark, folder).select("uri", "start")
    return distribute_files(shards).mapInArrow(read_shards, _DOCUMENT_SCHEMA)


def open_shard(uri: str) -> Grammar:
    """Load the grammar of one shard. Intended for data loaders that run without Spark."""
    return _read_shard(uri)[1]


def _write_shard(file: pa.NativeFile, doc_ids: pa.Array, grammar: Grammar) -> None:
    arrays = {
        name: [_pack_bits(getattr(grammar, name))] for name in Grammar._fields[1:]
    }
    id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
    row = pa.record_batch(
        {"doc_ids": id_list, "terminals": [grammar.terminals], **arrays}
    )
    with pa.ipc.new_file(file, row.schema) as writer:
        writer.write_batch(row)


def _read_shard(uri: str) -> tuple[pa.Array, Grammar]:
    with open_file(uri) as file:
        row = pa.ipc.open_file(file).get_batch(0)
    arrays = [_unpack_bits(**row[name][0].as_py()) for name in Grammar._fields[1:]]
    return row["doc_ids"][0].values, Grammar(row["terminals"][0].as_py(), *arrays)


def _pack_bits(values: np.ndarray) -> dict[str, bytes]:
    """Pack values as their low 16 bits plus one bitmap for each higher bit in use."""
    bit_width = int(values.max(initial=0)).bit_length()
    high = [
        np.packbits(values & (1 << bit) != 0).tobytes() for bit in range(16, bit_width)
    ]
    return {"low": values.astype("<u2").tobytes(), "high": b"".join(high)}


def _unpack_bits(low: bytes, high: bytes) -> np.ndarray:
    values = np.frombuffer(low, "<u2").astype(np.int64)
    if high:
        bitmaps = np.frombuffer(high, np.uint8).reshape(-1, -(-len(values) // 8))
        for bit, bitmap in enumerate(bitmaps, start=16):
            values |= np.unpackbits(bitmap, count=len(values)).astype(np.int64) << bit
    return values
