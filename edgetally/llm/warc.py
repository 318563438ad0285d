"""Read and write WARC archives as a DataFrame with one row per record payload chunk.

Each row has the fields of ``warc_file.Record``, followed by ``chunk_no``, ``is_last`` and the chunk's
``data``. Payloads are always streamed in chunks, so memory use is bounded by one batch regardless of
record size. Filtering on ``is_last`` gives one row per record without an aggregation.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgetally.llm.files import (
    create_file,
    open_file,
    read_manifest,
    repartition_by_file,
    write_files_with_manifest,
)
from edgetally.llm.tasks import Batches, sanitize_text
from edgetally.llm.warc_file import Chunk, Record, read_records, write_record
from edgetally.operators.lookups import join_lookup

CHUNK_BYTES = 64 * 1024

_CHUNK_SCHEMA = """
    record_id string, record_type string, page_id long, url string, payload_bytes long, payload_digest string,
    refers_to_record string, refers_to long, chunk_no int, is_last boolean, data binary, digest_so_far string
"""
_MANIFEST_SCHEMA = "file string, records long, bytes long"
_BYTES_PER_BATCH = 4 * 1024 * 1024
_BYTES_PER_ROW = 1024


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to record chunks, with the UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID
    is a ``response`` and the others are ``revisit`` records of it. Only digests are shuffled to find them.

    Null HTML becomes an empty payload. Rows that tie for the highest ID are all responses, and null IDs
    sort lowest. Duplicate rows produce duplicate records with the same ``record_id``.
    """
    payload = sanitize_text("html").cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    payloads = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    # SHA-1 collisions can be forged, so the deduplication key includes a second hash.
    keys = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    keys["second_hash"] = F.xxhash64("payload")
    payloads = payloads.withColumns(keys).withColumn("record_id", _record_id())

    originals = (
        payloads.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*keys)
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("latest"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select(
            *keys,
            F.col("latest.page_id").alias("refers_to"),
            F.col("latest.record_id").alias("refers_to_record"),
        )
    )
    is_revisit = F.col("refers_to").isNotNull() & ~F.col("refers_to").eqNullSafe(
        F.col("page_id")
    )
    last_chunk = F.greatest(
        F.ceil(F.col("payload_bytes") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    records = join_lookup(payloads, originals, list(keys), "left").withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "refers_to": F.when(is_revisit, F.col("refers_to")),
            "refers_to_record": F.when(is_revisit, F.col("refers_to_record")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            "last_chunk": F.when(is_revisit, 0).otherwise(last_chunk),
        }
    )
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk"))
    ).select(
        *Record._fields,
        "chunk_no",
        (F.col("chunk_no") == F.col("last_chunk")).alias("is_last"),
        F.substring(
            "payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)
        ).alias("data"),
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
    level: int = 3,
) -> None:
    """Stream response and revisit chunks to archives, rolling over to a new file after ``archive_bytes``.

    There is no shuffle, so a record's chunks must be contiguous and in order, as returned by ``chunk_pages``
    and ``read_chunks``. For other inputs, repartition by ``record_id`` and sort first.
    The digest is computed incrementally, and an incomplete record fails the write.

    ``folder`` must be new and accessible from all executors. Spaces and control characters in URLs
    are percent-encoded, and an empty URL reads back as null. Empty input produces no archives.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        chunk_iter = _from_batches(batches)
        for file_index, first_in_file in enumerate(chunk_iter):
            file_name, sink = create_file(folder, file_index, ".warc.gz")
            with sink:
                for record_count, first_chunk in enumerate(
                    chain([first_in_file], chunk_iter), 1
                ):
                    write_record(sink, first_chunk, chunk_iter, warc_date, level)
                    if (file_bytes := sink.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [file_name], "records": [record_count], "bytes": [file_bytes]}
            )

    write_files_with_manifest(
        chunks.select(*Record._fields, "chunk_no", "is_last", "data"),
        write_partition,
        _MANIFEST_SCHEMA,
        folder,
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each archive that ``write_archives`` committed."""
    return read_manifest(spark, folder, _MANIFEST_SCHEMA).select(
        "path", "records", "bytes"
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archive at each ``path`` as chunks. Third-party archives are supported.

    ``digest_so_far`` is the running SHA-1 of the stored payload through the current chunk, so consumers
    can verify any prefix. An incomplete record or a digest mismatch fails the read. ``payload_digest``
    is null for records that are marked as truncated or segmented, or that declare no valid SHA-1.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as source:
                yield from _to_batches(read_records(source, chunk_bytes), arrow_schema)

    return repartition_by_file(archives.select("path").dropna()).mapInArrow(
        read_partition, schema
    )


def _record_id() -> Column:
    """Return a name-based UUID that is deterministic across task retries."""
    digest = F.md5(
        F.concat_ws(
            " ",
            "payload_digest",
            F.coalesce(F.col("page_id").cast("string"), F.lit("-")),
            "url",
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _from_batches(batches: Batches) -> Iterator[Chunk]:
    for batch in batches:
        headers = zip(*[column.to_pylist() for column in batch.columns[:-1]])
        for (*record_fields, chunk_no, is_last), data in zip(headers, batch["data"]):
            yield Chunk(Record(*record_fields), chunk_no, is_last, data.as_py() or b"")


def _to_batches(chunks: Iterator[Chunk], schema: pa.Schema) -> Batches:
    for first_chunk in chunks:
        rows, batch_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append((*chunk.record, *chunk[1:]))
            batch_bytes += len(chunk.data) + _BYTES_PER_ROW
            if batch_bytes >= _BYTES_PER_BATCH:
                break
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
