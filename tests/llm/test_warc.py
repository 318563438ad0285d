"""Tests for WARC archives: lossless round trips, format compliance and bounded memory usage."""

import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from edgetally.llm import warc_file
from edgetally.llm.warc import chunk_pages, list_archives, read_chunks, write_archives
from edgetally.llm.warc_file import (
    Chunk,
    CorruptRecordError,
    Record,
    read_records,
    write_record,
)
from edgetally.operators import materialize
from tests.comparison import assert_rows, physical_plan, rows
from tests.llm.corpus import table

SHARED_HTML = "<p>é</p>" * 300
PAGES = [
    (1, "http://a.example/1", SHARED_HTML),
    (7, "http://a.example/7", SHARED_HTML),
    (7, "http://a.example/7", SHARED_HTML),
    (None, "http://a.example/none", SHARED_HTML),
    (2, "http://a.example/short", "x" * 999),
    (3, "http://a.example/short", "x" * 999),
    (4, "http://a.example/at-limit", "é" * 500),
    (5, "http://a.example/at-limit", "é" * 500),
    (6, None, None),
    (8, "http://a.example/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (9, "http://a.example/long", "".join(map(str, range(60_000)))),
    (10, "http://a.example/even", "y" * 1400),
]
REVISITS = {1: 7, None: 7, 4: 5}


def make_pages_df(spark, pages=PAGES):
    return table(spark, pages, "page_id long, url string, html string")


def serialize_record(num_chunks: int, chunk_data: bytes) -> bytes:
    digest = hashlib.sha1()
    for _ in range(num_chunks):
        digest.update(chunk_data)
    record = Record(
        "urn:uuid:1",
        "response",
        1,
        None,
        num_chunks * len(chunk_data),
        digest.hexdigest(),
        None,
        None,
    )
    chunks = (
        Chunk(record, chunk_no, chunk_no == num_chunks - 1, chunk_data)
        for chunk_no in range(num_chunks)
    )
    write_record(
        sink := io.BytesIO(), next(chunks), chunks, "2024-06-01T00:00:00Z", level=6
    )
    return sink.getvalue()


@pytest.mark.parametrize("broadcast_limit", [2**25, 10])
def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    write_archives(
        chunk_pages(make_pages_df(spark), chunk_bytes=700),
        tmp_path.as_uri(),
        archive_bytes=1000,
    )
    chunks = read_chunks(list_archives(spark, tmp_path.as_uri()), chunk_bytes=501)

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    types = {
        page_id: "revisit" if page_id in REVISITS else "response"
        for page_id, _ in payloads
    }
    assert_rows(
        chunks.filter("is_last").select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                page,
                len(data),
                hashlib.sha1(data).hexdigest(),
                types[page],
                REVISITS.get(page),
            )
            for page, data in payloads
        ],
    )
    reassembled = {}
    for page_id, data, digest in rows(
        chunks.distinct().orderBy("chunk_no"), "page_id", "data", "digest_so_far"
    ):
        reassembled[page_id] = reassembled.get(page_id, b"") + data
        assert (
            len(data) <= 501
            and digest == hashlib.sha1(reassembled[page_id]).hexdigest()
        )
    assert reassembled == {
        page_id: b"" if page_id in REVISITS else data for page_id, data in payloads
    }

    headers = {
        row[0]: row[1:]
        for row in rows(chunks, "page_id", "record_id", "refers_to_record", "url")
    }
    assert all(
        headers[page_id][1] == headers[original_id][0]
        for page_id, original_id in REVISITS.items()
    )
    assert (headers[6][2], headers[8][2]) == (
        None,
        "http://a.example/a%20b%0D%0AWARC-Type:%20x",
    )


def test_read_chunks_can_be_rewritten_and_orphan_files_are_ignored(spark, tmp_path):
    source_path = str(tmp_path / "first")
    copy_path = str(tmp_path / "second")
    write_archives(chunk_pages(make_pages_df(spark)), source_path)
    Path(source_path, "part-00000000-000000-lost.warc.gz").write_bytes(
        b"what a lost executor left"
    )
    write_archives(
        read_chunks(list_archives(spark, source_path), chunk_bytes=333), copy_path
    )
    assert_rows(
        read_chunks(list_archives(spark, copy_path)),
        rows(read_chunks(list_archives(spark, source_path))),
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(chunk_pages(make_pages_df(spark)), source_path)


def test_write_fails_on_missing_chunk(spark, tmp_path):
    with pytest.raises(PythonException, match="missing or out of order"):
        write_archives(
            chunk_pages(make_pages_df(spark), chunk_bytes=100).filter(
                F.col("chunk_no") != 3
            ),
            str(tmp_path),
        )


def test_empty_input_produces_no_archives_or_chunks(spark, tmp_path):
    write_archives(chunk_pages(make_pages_df(spark, [])), str(tmp_path))
    assert not list(tmp_path.glob("*.gz"))
    assert read_chunks(list_archives(spark, str(tmp_path))).isEmpty()


def test_payloads_are_not_shuffled(spark, small_warehouse):
    chunks = chunk_pages(spark.read.parquet(f"{small_warehouse}/pages.parquet"))
    assert "Exchange hashpartitioning" not in physical_plan(chunks)


def test_record_layout_matches_warc_spec():
    header, _, body = gzip.decompress(serialize_record(1, b"hello")).partition(
        b"\r\n\r\n"
    )
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert header.startswith(b"WARC/1.1\r\n") and body.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert (
        body.endswith(b"\r\n\r\nhello\r\n\r\n")
        and len(body) == int(fields["Content-Length"]) + 4
    )
    assert fields["WARC-Payload-Digest"] == "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"


def test_large_record_round_trip_uses_bounded_memory():
    tracemalloc.start()
    try:
        size = sum(
            len(chunk.data)
            for chunk in read_records(
                io.BytesIO(serialize_record(1024, b"z" * 65536)), 65536
            )
        )
        peak_memory = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert size == 2**26 and peak_memory < 2**21


def test_reads_records_from_external_writers():
    archive = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nwarc-record-id: <urn:x>\r\nContent-Length: 5\r\n\r\na: bc\r\n\r\n"
    assert [
        (chunk.record.record_type, chunk.data)
        for chunk in read_records(io.BytesIO(archive), 3)
    ] == [
        ("warcinfo", b"a: "),
        ("warcinfo", b"bc"),
    ]


def make_external_record(more_fields: bytes) -> bytes:
    fields = b"WARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 2\r\n"
    return b"WARC/1.0\r\n" + fields + more_fields + b"\r\n\r\nab\r\n\r\n"


def test_parses_folded_headers_bracketed_urls_and_extra_blank_lines():
    archive = (
        make_external_record(b"WARC-Target-URI:\r\n\t<http://a.example/>") + b"\r\n"
    ) * 2
    assert [chunk.record.url for chunk in read_records(io.BytesIO(archive), 9)] == [
        "http://a.example/"
    ] * 2


@pytest.mark.parametrize(
    "more_fields",
    [
        b"WARC-Payload-Digest: sha1:!!",
        b"WARC-Payload-Digest: sha256:" + b"0" * 64,
        b"WARC-Truncated: length\r\nWARC-Payload-Digest: sha1:" + b"A" * 32,
        b"WARC-Segment-Number: 1\r\nWARC-Payload-Digest: sha1:" + b"A" * 32,
        b"Page-ID: " + b"9" * 19,
    ],
)
def test_unusable_digests_and_page_ids_parse_as_none(more_fields):
    [chunk] = read_records(io.BytesIO(make_external_record(more_fields)), 9)
    assert (chunk.record.payload_digest, chunk.record.page_id) == (None, None)
    assert chunk.digest_so_far == hashlib.sha1(b"ab").hexdigest()


def test_oversized_header_fails_fast(monkeypatch):
    monkeypatch.setattr(warc_file, "_MAX_HEADER_BYTES", 1000)
    archive = io.BytesIO(make_external_record(b"Note: " + b"x" * 10_000))
    with pytest.raises(CorruptRecordError, match="do not end"):
        list(read_records(archive, 9))
    assert archive.tell() < 1100


def test_rejects_gzip_archive_truncated_at_any_offset():
    archive = serialize_record(1, b"hello")
    for offset in range(1, len(archive)):
        with pytest.raises(CorruptRecordError):
            list(read_records(io.BytesIO(archive[:offset]), 2))


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "before, after", [(b"hello", b"jello"), (b"llo\r\n\r\n", b""), (b"WARC/", b"CRAW/")]
)
def test_rejects_corrupt_record(before, after):
    with pytest.raises(CorruptRecordError):
        list(
            read_records(
                io.BytesIO(
                    gzip.decompress(serialize_record(1, b"hello")).replace(
                        before, after
                    )
                ),
                2,
            )
        )
