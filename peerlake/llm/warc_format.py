"""Stream WARC 1.1 records (ISO 28500) to and from a file, one payload chunk at a time."""

import base64
import gzip
import hashlib
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = zlib.MAX_WBITS + 16
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative size and digest through this chunk.

    `head` holds the raw WARC and HTTP headers and is set only on a record's first chunk.
    """

    record_id: str
    record_type: str
    url: str | None
    refers_to: str | None
    chunk_no: int
    is_last: bool
    head: bytes | None
    data: bytes
    bytes_so_far: int
    digest_so_far: str


class CorruptArchiveError(ValueError):
    """Raised for a truncated or non-WARC file, oversized headers or a payload digest mismatch."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_record_headers(
    record_id: str,
    url: str | None,
    date: str,
    sha1: bytes,
    size: int,
    refers_to: str | None,
) -> bytes:
    """Build the WARC and HTTP headers for a response, or for a revisit (which has no payload)."""
    http_headers = _header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base32(sha1)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and IDENTICAL_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if refers_to else size),
    }
    return _header_block("WARC/1.1", fields) + http_headers


def write_record(file: BinaryIO, headers: bytes, payload: Iterable[bytes]) -> None:
    """Append a record as a separate gzip member, so readers can seek to any record."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    file.write(compressor.compress(headers))
    for data in payload:
        file.write(compressor.compress(data))
    file.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's chunks from a plain or gzipped file. An empty payload yields one chunk."""
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if version_line.startswith(b"WARC/"):
            headers = version_line + _read_headers(stream)
            yield from _iter_chunks(stream, headers, chunk_bytes)
        elif version_line.strip():
            raise CorruptArchiveError(f"a record starts with {version_line[:40]!r}")


def _header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _read_headers(stream: BinaryIO, block_bytes: int = sys.maxsize) -> bytes:
    """Read through the first blank line, or to the end of the block if there is none."""
    headers = bytearray()
    while line := stream.readline(
        min(block_bytes, _MAX_HEADER_BYTES + 1) - len(headers)
    ):
        headers += line
        if line in (b"\r\n", b"\n"):
            break
    if len(headers) > _MAX_HEADER_BYTES:
        raise CorruptArchiveError(f"headers go on for over {_MAX_HEADER_BYTES} bytes")
    return bytes(headers)


def _parse_header_fields(headers: bytes) -> dict[str, str]:
    text = headers.decode(errors="replace")
    lines = (
        line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", text).split("\n")
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in lines}


def _iter_chunks(stream: BinaryIO, headers: bytes, chunk_bytes: int) -> Iterator[Chunk]:
    fields = _parse_header_fields(headers)
    record_id = fields.get("warc-record-id", "").strip("<>")
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError(f"record {record_id} has no length")
    size = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        http_headers = _read_headers(stream, size)
        headers = headers + http_headers
        size = size - len(http_headers)
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, size)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise CorruptArchiveError(f"record {record_id} breaks off")
        hasher.update(data)
        digest = base32(hasher.digest())
        yield Chunk(
            record_id,
            record_type,
            url,
            refers_to,
            chunk_no,
            stop == size,
            headers,
            data,
            stop,
            digest,
        )
        headers = None
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    is_complete = record_type != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if (
        is_complete
        and algorithm == "SHA1"
        and expected not in (digest, hasher.hexdigest().upper())
    ):
        raise CorruptArchiveError(f"record {record_id} doesn't match its digest")
