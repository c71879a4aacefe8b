import base64
import gzip
import hashlib
import io
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from peerlake.llm import queries, warc
from peerlake.llm.warc_format import CorruptArchiveError, read_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, make_df


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string, html string")


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_index(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = min(
            {other_id for other_id, other in payloads if other == payload} - {None},
            default=None,
        )
        is_revisit = (
            page_id not in (None, original_id) and len(payload) >= min_revisit_bytes
        )
        record_type = "revisit" if is_revisit else "response"
        yield page_id, len(payload), digest(payload), record_type, (
            original_id if is_revisit else None
        )


@pytest.mark.parametrize("revisit_from", [0, 4])
def test_deduplicates_identical_payloads(
    spark, tmp_path, without_broadcasts, revisit_from
):
    texts = (
        EDGE_CASE_TEXTS * 2 + ["hot"] * 40 + ["WARC/1.1\r\nContent-Length: 3\r\n\r\n"]
    )
    pages = [(n - 5, f"http://x/{n}", text) for n, text in enumerate(texts)]
    pages += [
        pages[3],
        pages[12],
        (None, None, "hot"),
        (-5, "http://x/é b\r\nWARC-Type: no", "z"),
    ]
    docs = with_conflicting_columns(make_pages_df(spark, pages)).repartition(3)
    warc.write_archive(
        docs, str(tmp_path / "a b"), revisit_from=revisit_from, file_bytes=3000
    )
    records = warc.index_records(warc.read_archive(spark, str(tmp_path / "a b")))
    ids = [warc.extract_page_id(name) for name in ("record_id", "refers_to")]
    actual = records.select(
        ids[0], "payload_bytes", "payload_digest", "record_type", ids[1]
    )
    assert_rows(actual, reference_index(pages, revisit_from))
    assert {None, "http://x/é%20b%0D%0AWARC-Type:%20no"} < {
        row.url for row in records.collect()
    }
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 3


def test_reads_payloads_as_bounded_chunks_with_running_digests(spark, tmp_path):
    pages = [(n, "http://x/", text) for n, text in enumerate(EDGE_CASE_TEXTS[1:])]
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    warc.write_archive(
        make_pages_df(spark, pages),
        str(tmp_path),
        captured=captured_at,
        chunk_bytes=777,
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "abandoned.warc.gz").write_bytes(gzip.compress(b"half a record"))
    payloads = defaultdict(bytes)
    chunk_counts = Counter()
    for chunk in (
        warc.read_archive(spark, str(tmp_path), 5000).orderBy("chunk_no").collect()
    ):
        assert (
            len(chunk.data) <= 5000 and chunk.chunk_no == chunk_counts[chunk.record_id]
        )
        chunk_counts[chunk.record_id] += 1
        prefix = payloads[chunk.record_id] = payloads[chunk.record_id] + chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            digest(prefix),
        )
    assert sorted(payloads.values()) == sorted(text.encode() for *_, text in pages)
    archive_data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.gz")
    )
    assert archive_data.count(b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n") == len(pages)


# Synthetic uncompressed archive that mimics another tool's output.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\ncontent-length: 2\r\n\r\n"
    b"hi\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID:\r\n <urn:b>\r\n"
    b"WARC-Payload-Digest: sha1:" + digest(b"body").encode() + b"\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def test_reads_external_archive():
    chunks = read_records(io.BytesIO(EXTERNAL_WARC), 3)
    assert [(c.record_id, c.record_type, c.data, c.is_last) for c in chunks] == [
        ("urn:a", "warcinfo", b"hi", True),
        ("urn:b", "response", b"bod", False),
        ("urn:b", "response", b"y", True),
    ]


def test_chunk_table_round_trips_byte_for_byte(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(EXTERNAL_WARC)
    duplicate_uris = make_df(
        spark, [((tmp_path / "foreign.warc").as_uri(),)] * 2, "uri string"
    )
    responses = warc.read_chunks(duplicate_uris, chunk_bytes=1).where(
        "record_type = 'response'"
    )
    warc.write_chunks(responses, str(tmp_path / "copy"))
    (output_path,) = tmp_path.glob("copy/*.warc.gz")
    assert (
        gzip.decompress(output_path.read_bytes())
        == EXTERNAL_WARC[EXTERNAL_WARC.rindex(b"WARC/1.0") :]
    )


# Deliberately corrupt inputs: a truncated archive, a modified payload and non-WARC data.
@pytest.mark.parametrize(
    "damaged", [EXTERNAL_WARC[:-6], EXTERNAL_WARC.replace(b"body", b"b0dy"), b"text\n"]
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(damaged), 100))


def test_oversized_headers_are_rejected_instead_of_read_as_payload():
    http_response = (
        b"HTTP/1.1 200 OK\r\n"
        + (b"X-Filler: " + b"x" * 2**20 + b"\r\n") * 17
        + b"\r\nbody"
    )
    warc_header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % len(http_response)
    )
    with pytest.raises(CorruptArchiveError, match="headers go on"):
        list(read_records(io.BytesIO(warc_header + http_response), 1 << 20))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert warc.index_records(warc.read_archive(spark, str(tmp_path))).collect() == []


def test_query_matches_reference_on_sample(spark, corpus):
    pages = read_sample_rows(corpus, "pages", "page_id", "url", "html")
    assert_rows(queries.archived_pages(spark, corpus), reference_index(pages))
