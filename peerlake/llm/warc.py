"""Read and write WARC archives as chunked DataFrames, so no task must hold a whole record in memory.

The writer consumes, and the reader produces, payloads as (record_id, chunk_no, data) rows. Each
row read includes the cumulative size and SHA-1 of its payload.
"""

import io
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from peerlake.llm.frames import broadcast_if_small, column, limit_arrow_batches
from peerlake.llm.task_files import (
    create_file,
    folder_uri,
    new_file_name,
    open_file,
    read_manifest,
    distribute_files,
    write_manifest,
)
from peerlake.llm.warc_format import (
    Chunk,
    read_records,
    build_record_headers,
    write_record,
)
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, materialize_counted

CHUNK_BYTES = 64 << 10
FILE_BYTES = 1 << 30

_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD = 500
_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
_ID_PREFIX = "urn:x-page:"
_CHUNK_TYPES = {
    "chunk_no": "int64",
    "is_last": "bool",
    "head": "binary",
    "data": "binary",
    "bytes_so_far": "int64",
}
_CHUNK_SCHEMA = pa.schema(
    [(name, _CHUNK_TYPES.get(name, "string")) for name in Chunk._fields]
)


def write_archive(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from: int = 0,
    captured: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a record for each (page_id, url, html) row to gzipped WARC files in `output_dir`.

    Payloads of at least `revisit_from` bytes are deduplicated: the page with the lowest id becomes
    a response record and its duplicates become revisit records. `captured` sets the record
    timestamp and defaults to now.

    A null html is written as an empty payload, and a null url is omitted. Spaces and control
    characters in a url are percent-encoded. A page with a null id is always a response. Duplicate
    rows are all written and share a record id. Empty input produces an empty archive. Other columns
    are ignored.
    """
    warc_date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_headers(
        record_id: str, url: str, sha1: str, size: int, refers_to: str | None
    ) -> bytes:
        return build_record_headers(
            record_id, url, warc_date, bytes.fromhex(sha1), size, refers_to
        )

    chunks = _chunk_rows(_build_records(pages, revisit_from), chunk_bytes)
    _write_files(chunks, build_headers, output_dir, file_bytes)


def write_chunks(
    chunks: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write the complete records in `chunks` to a new archive, byte for byte.

    Use this to filter or merge records of any size into new files. Input rows may be in any order,
    and each record id is written once.
    """
    df = chunks.select("record_id", "head", "chunk_no", "data")
    sorted_df = df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    _write_files(sorted_df, bytes, output_dir, file_bytes)


def read_archive(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory written by `write_archive` as a DataFrame of chunks."""
    return read_chunks(read_manifest(spark, input_dir), chunk_bytes)


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the WARC file at each `uri`, returning one row per chunk with the fields of `Chunk`.

    Supports any plain or gzipped WARC file. A corrupt file fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri,) in _iter_rows(batches):
            with open_file(uri) as file:
                yield from _batch_chunks(
                    read_records(io.BufferedReader(file), chunk_bytes)
                )

    return distribute_files(archives.select("uri")).mapInArrow(
        read_files, from_arrow_schema(_CHUNK_SCHEMA)
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with `payload_bytes` and `payload_digest` computed from its data.

    A revisit takes these values from the record it refers to, or nulls if that isn't in `chunks`.
    """
    records = materialize(
        chunks.where("is_last").selectExpr(
            "record_id",
            "record_type",
            "url",
            "refers_to",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*payload_cols)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), *payload_cols
    ).distinct()
    return non_revisits.unionByName(lookup(revisits, originals, "refers_to"))


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archive`. Other ids yield null."""
    return F.regexp_extract(record_id, rf"^{_ID_PREFIX}(-?\d+):", 1).try_cast("bigint")


def _write_files(
    chunks: DataFrame, header_fn: Callable[..., bytes], output_dir: str, file_bytes: int
) -> None:
    """Stream ordered rows of (record key, *`header_fn` args, chunk_no, data) into WARC files."""
    limit_arrow_batches(chunks.sparkSession)
    output_uri = folder_uri(chunks.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unique_rows = (
            next(dupes)
            for _, dupes in groupby(_iter_rows(batches), key=itemgetter(0, -2))
        )
        records = groupby(unique_rows, key=itemgetter(0))
        for first_record in records:
            file_name = new_file_name(".warc.gz")
            with create_file(output_uri, file_name) as file:
                for count, (_, rows) in enumerate(
                    chain([first_record], records), start=1
                ):
                    _, *fields, _, data = next(rows)
                    write_record(
                        file,
                        header_fn(*fields),
                        chain([data], map(itemgetter(-1), rows)),
                    )
                    if file.tell() >= file_bytes:
                        break
                manifest_row = {
                    "file": [file_name],
                    "n_records": [count],
                    "n_bytes": [file.tell()],
                }
            yield pa.record_batch(manifest_row)

    write_manifest(chunks.mapInArrow(write_partition, _MANIFEST_SCHEMA), output_dir)


def _build_records(pages: DataFrame, revisit_from: int) -> DataFrame:
    payload = F.coalesce(column("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        column("page_id"),
        column("url"),
        payload.alias("payload"),
        F.length(payload).cast("bigint").alias("size"),
        F.sha1(payload).alias("sha1"),
        # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    duplicates, num_duplicates = materialize_counted(
        hashed_pages.where(F.col("size") >= revisit_from)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .where("original < latest")
        .drop("latest")
    )

    def build_record_id(page_id_col: str) -> Column:
        return F.format_string(f"{_ID_PREFIX}%s:%s", page_id_col, "sha1")

    is_revisit = F.col("page_id") > F.col("original")
    return lookup(
        hashed_pages, broadcast_if_small(duplicates, num_duplicates), "sha256"
    ).select(
        F.monotonically_increasing_id().alias("row_no"),
        build_record_id("page_id").alias("record_id"),
        "url",
        "sha1",
        "size",
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _chunk_rows(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each payload into chunks. There is no shuffle, so they stay contiguous and ordered."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    return records.select("*", F.posexplode(chunks).alias("chunk_no", "data")).drop(
        "payload"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = [
            values.to_numpy(zero_copy_only=False).tolist() for values in batch.columns
        ]
        yield from zip(*columns)


def _batch_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    for first_chunk in chunks:
        rows, batch_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append(chunk)
            batch_bytes += len(chunk.data) + _ROW_OVERHEAD
            if batch_bytes >= _BATCH_BYTES:
                break
        yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)
