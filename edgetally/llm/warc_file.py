"""Streaming reader and writer for a single WARC 1.1 archive. Payloads are processed one chunk at a time.

Each record is a separate gzip member. A response contains an HTTP header and the payload, while a
revisit contains only the header.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:page:unknown"
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS

# Headers are buffered in memory, so records whose headers reach this limit are rejected.
_MAX_HEADER_BYTES = 64 * 1024 * 1024


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, out of order, or does not match its digest."""


class Record(NamedTuple):
    """Record header metadata. Size and SHA-1 describe the full payload, even for a revisit, which omits it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int | None
    payload_digest: str | None
    refers_to_record: str | None
    refers_to: int | None


class Chunk(NamedTuple):
    """A slice of a record's stored payload. Every record has at least one chunk, which may be empty."""

    record: Record
    chunk_no: int
    is_last: bool
    data: bytes
    digest_so_far: str | None = None


def write_record(
    sink: BinaryIO,
    first_chunk: Chunk,
    chunk_iter: Iterator[Chunk],
    warc_date: str,
    level: int,
) -> None:
    """Write the record that starts with ``first_chunk``, consuming its remaining chunks from ``chunk_iter``."""
    record = first_chunk.record
    digest = hashlib.sha1()
    size = 0
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    sink.write(compressor.compress(_encode_record_headers(record, warc_date)))
    for chunk_no, chunk in enumerate(chain([first_chunk], chunk_iter)):
        if (chunk.record.record_id, chunk.chunk_no) != (record.record_id, chunk_no):
            raise CorruptRecordError(
                f"chunk {chunk_no} of {record.record_id} is missing or out of order"
            )
        digest.update(chunk.data)
        size += len(chunk.data)
        sink.write(compressor.compress(chunk.data))
        if chunk.is_last:
            break
    is_complete = (size, digest.hexdigest()) == (
        record.payload_bytes,
        record.payload_digest,
    )
    if not (size == 0 if record.record_type == "revisit" else is_complete):
        raise CorruptRecordError(
            f"the chunks of {record.record_id} do not add up to its payload"
        )
    sink.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of all records in a plain or gzipped archive, verifying the SHA-1 after each record."""
    is_gzipped = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    source.seek(0)
    try:
        yield from _read_records(
            gzip.GzipFile(fileobj=source, mode="rb") if is_gzipped else source,
            chunk_bytes,
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError(
            f"the archive cannot be decompressed: {error}"
        ) from error


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    while version := stream.readline(len(b"WARC/1.1\r\n")):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptRecordError(
                f"expected the start of a record, found {version!r}"
            )
        record, remaining_bytes = _read_headers(
            stream, is_old=version.strip() != b"WARC/1.1"
        )
        digest = hashlib.sha1()
        for chunk_no in count():
            data = stream.read(min(remaining_bytes, chunk_bytes))
            digest.update(data)
            remaining_bytes -= len(data)
            if not remaining_bytes or not data:
                break
            yield Chunk(record, chunk_no, False, data, digest.hexdigest())
        if remaining_bytes or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise CorruptRecordError(f"{record.record_id} is cut short")
        if record.record_type != "revisit" and record.payload_digest not in (
            None,
            digest.hexdigest(),
        ):
            raise CorruptRecordError(f"{record.record_id} does not match its digest")
        yield Chunk(record, chunk_no, True, data, digest.hexdigest())


def _encode_record_headers(record: Record, warc_date: str) -> bytes:
    is_revisit = record.record_type == "revisit"
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    http_header = _encode_header_block("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            record.url or _UNKNOWN_URL,
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.payload_digest)).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record.refers_to_record and f"<{record.refers_to_record}>",
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record.payload_bytes),
    }
    return _encode_header_block("WARC/1.1", fields) + http_header


def _encode_header_block(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_headers(stream: BinaryIO, is_old: bool) -> tuple[Record, int]:
    """Parse the WARC and HTTP headers, and return the record and its stored payload size in bytes."""
    fields, _ = _read_fields(stream, _MAX_HEADER_BYTES)
    if (
        not {"warc-record-id", "warc-type"} <= fields.keys()
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptRecordError("a record lacks its id, its type or its length")
    stored_bytes = int(fields["content-length"])
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, header_bytes = _read_fields(stream, stored_bytes)
        stored_bytes -= header_bytes
    url = fields.get("warc-target-uri", _UNKNOWN_URL)
    # WARC 1.0 wraps the URL in angle brackets.
    url = url[1:-1] if is_old and url.startswith("<") and url.endswith(">") else url
    # A truncated or segmented record stores only part of the payload, but its digest may cover all of it.
    is_partial = fields["warc-type"] != "revisit" and fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    record = Record(
        record_id=fields["warc-record-id"].strip("<>"),
        record_type=fields["warc-type"],
        page_id=_parse_int64(fields.get("page-id")),
        url=None if url == _UNKNOWN_URL else url,
        payload_bytes=(
            _parse_int64(http_fields.get("content-length"))
            if fields["warc-type"] == "revisit"
            else stored_bytes
        ),
        payload_digest=(
            None if is_partial else _parse_sha1(fields.get("warc-payload-digest", ""))
        ),
        refers_to_record=fields.get("warc-refers-to", "").strip("<>") or None,
        refers_to=_parse_int64(fields.get("refers-to-page-id")),
    )
    return record, stored_bytes


def _read_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line or ``limit`` bytes. Return the fields keyed by lowercase name, and the byte count.

    An indented line is a continuation of the previous field (header folding).
    """
    fields, parts, bytes_read = {}, [], 0
    while True:
        line = stream.readline(min(limit, _MAX_HEADER_BYTES) - bytes_read)
        bytes_read += len(line)
        if bytes_read >= _MAX_HEADER_BYTES:
            raise CorruptRecordError(
                f"the headers of a record do not end within {_MAX_HEADER_BYTES} bytes"
            )
        if not line.strip():
            return {
                name: b" ".join(lines).strip().decode(errors="replace")
                for name, lines in fields.items()
            }, bytes_read
        if not line.startswith((b" ", b"\t")):
            name, _, line = line.partition(b":")
            parts = fields[name.decode("latin-1").lower()] = []
        parts.append(line.strip())


def _parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer. Return None if it is missing, malformed or out of range."""
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_sha1(header_value: str) -> str | None:
    """Parse a base32 or hex SHA-1 digest into hex. Return None for other algorithms and malformed values."""
    match = re.fullmatch(
        r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", header_value.lower()
    )
    return match and (match[1] or base64.b32decode(match[2], casefold=True).hex())
