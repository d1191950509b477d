"""Streaming serialization and parsing of WARC records. Runs on executors."""

import base64
import hashlib
import io
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from songpost.llm.task_files import BUFFER_BYTES

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24


def write_records(
    chunks: Iterator[dict], archive: BinaryIO, date: str, gzip_level: int
) -> int:
    """Write the chunks to `archive` as WARC records and return the record count."""
    count = 0
    for count, record in enumerate(chunks, 1):
        compressor = zlib.compressobj(gzip_level, wbits=31)
        digest = hashlib.sha1()
        archive.write(compressor.compress(_build_headers(record, date)))
        row = record
        remaining_bytes = 0 if record["refers_to"] else record["payload_bytes"]
        while row:
            digest.update(row["chunk"])
            archive.write(compressor.compress(row["chunk"]))
            remaining_bytes -= len(row["chunk"])
            row = next(chunks, None) if remaining_bytes > 0 else None
        if remaining_bytes or not (
            record["refers_to"] or digest.digest() == record["payload_sha1"]
        ):
            raise ValueError(
                f"the chunks of {record['record_id']} are incomplete or out of order"
            )
        archive.write(compressor.compress(_RECORD_END) + compressor.flush())
    return count


def parse_records(
    file: pa.NativeFile, archive_path: str, chunk_bytes: int
) -> Iterator[dict]:
    """Parse `file`, opened from `archive_path`, into rows of `CHUNK_SCHEMA`."""
    decompressed = (
        pa.CompressedInputStream(file, "gzip") if archive_path.endswith(".gz") else file
    )
    stream = io.BufferedReader(decompressed, BUFFER_BYTES)
    while stream.peek(1):
        version, *lines = (
            _read_header_block(stream, _MAX_HEADER_BYTES)
            .decode(errors="replace")
            .split("\r\n")
        )
        fields = _parse_header_fields(lines)
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{archive_path} has a malformed record header")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= len(_read_header_block(stream, min(size, _MAX_HEADER_BYTES)))
        record = {
            "archive": archive_path,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "stated_digest": fields.get("warc-payload-digest"),
        }
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            chunk = stream.read(end - start)
            if len(chunk) < end - start or (
                end == size and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(f"{archive_path} breaks off in {record['record_id']}")
            digest.update(chunk)
            progress = {
                "bytes_so_far": end,
                "digest_so_far": base64.b32encode(digest.digest()),
            }
            yield {
                **record,
                "chunk_no": chunk_no,
                "is_last": end == size,
                "chunk": chunk,
                **progress,
            }


def _build_headers(record: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers. A revisit keeps the HTTP header of its response and omits the body."""
    http_header = _HTTP_HEADER_TEMPLATE % record["payload_bytes"]
    is_revisit = record["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(record["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(record["payload_sha1"]).decode(),
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record["refers_to"]
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(record["refers_to_url"])
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http_header


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other bytes that would corrupt a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _read_header_block(stream: BinaryIO, limit: int) -> bytearray:
    """Read up to and including the first blank line, or at most `limit` bytes."""
    header = bytearray()
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            return header
    if len(header) == _MAX_HEADER_BYTES:
        raise ValueError(
            f"a malformed header does not end within {_MAX_HEADER_BYTES} bytes"
        )
    return header


def _parse_header_fields(lines: list[str]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name. Leading whitespace marks a continuation line."""
    fields, name = {}, ""
    for line in filter(None, lines):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
