"""Store a tokenized corpus as a folder of compressed files with random access to individual documents.

See ``frame_file`` for the file format. Documents are sorted by ascending id across files, in file name order.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    iter_bounded_slices,
)
from edgetally.llm.files import (
    create_file,
    open_file,
    read_manifest,
    repartition_by_file,
    write_files_with_manifest,
)
from edgetally.llm.frame_file import FrameReader, FrameWriter
from edgetally.llm.samples import bounded_sample
from edgetally.llm.tasks import (
    Batches,
    WorkerSingleton,
    split_batches_by_key,
    create_small_dataframe,
    iter_text_batches,
    sanitize_text,
)
from edgetally.llm.tokenizing import WordwiseEncoder
from edgetally.operators.lookups import join_materialized_lookup
from edgetally.operators.materialize import materialize_to_parquet

_STAT_COLUMNS = ("first_id", "last_id", "documents", "tokens")
_MANIFEST_SCHEMA = "file string, " + ", ".join(f"{name} long" for name in _STAT_COLUMNS)
_TOKENS_PER_BATCH = 1024 * 1024

# Maximum number of id ranges used as join keys when matching requested ids to files.
_MOST_RANGES = 2**16


def write_token_frames(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    file_bytes: int = 256 * 1024 * 1024,
    level: int = 3,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the token ids indexed by ``doc_id``.

    ``tokenizer`` is a tokenizer's JSON definition. It adds no special tokens, but any that appear
    literally in a text are encoded as their special ids, which is the library's default.

    The texts are range-partitioned by id in a single shuffle. A task rolls over to a new file once
    the current one reaches ``file_bytes``. ``folder`` must be new and accessible from all executors.

    A null text is treated as empty and produces only the end id. Null ids sort last. Rows with
    duplicate ids are all stored, ordered by text hash. An empty DataFrame produces no token files.
    """
    if end_id < 0:
        raise ValueError("token ids are unsigned, so the end id must not be negative")
    id_bytes = (
        2
        if max(end_id, *WordwiseEncoder(tokenizer).tokenizer.get_vocab().values())
        < 2**16
        else 4
    )
    encoder = WorkerSingleton(docs.sparkSession, lambda: WordwiseEncoder(tokenizer))

    def encode_documents(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in iter_text_batches(batches):
            token_ids, offsets = encoder().encode(batch["text"])
            terminated_ids = np.insert(token_ids.view(np.uint32), offsets[1:], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(batch))),
            )

    def write_partition(batches: Batches) -> Batches:
        documents = encode_documents(batches)
        for file_index, first_document in enumerate(documents):
            file_name, sink = create_file(folder, file_index, ".ids.zst")
            with sink:
                writer = FrameWriter(sink, id_bytes, level)
                for doc_id, token_ids in chain([first_document], documents):
                    writer.add(doc_id, token_ids)
                    if writer.size >= file_bytes:
                        break
                writer.finish()
            stats = {
                column: pa.array([getattr(writer, column)], pa.int64())
                for column in _STAT_COLUMNS
            }
            yield pa.record_batch({"file": [file_name], **stats})

    # The last two keys let rows with the same id, even identical rows, be split across partitions.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    sanitized_docs = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    keyed_docs = sanitized_docs.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_files_with_manifest(
        sorted_docs.select("doc_id", "text"), write_partition, _MANIFEST_SCHEMA, folder
    )


def read_token_frames(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of all stored documents, or those in ``doc_ids``.

    ``doc_ids`` is a list, or a DataFrame of any size with a ``doc_id`` column. Requested ids are deduplicated,
    and null or unmatched ids are ignored. Files and frames that contain no requested document are skipped.

    ``start`` is the document's token offset in the whole corpus. ``ids`` is an array or, if ``packed``,
    little-endian 32-bit integers in one binary value. A corrupt frame fails the read.
    """

    def read_all(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(file["path"]) as source:
                reader = FrameReader(source)
                yield from _read_documents(
                    reader, np.arange(len(reader)), file["start"], packed
                )

    def read_requested(batches: Batches) -> Batches:
        for path, file_batches in groupby(
            split_batches_by_key(batches, "start"),
            lambda batch: batch["path"][0].as_py(),
        ):
            with open_file(path, read_ahead=False) as source:
                reader = FrameReader(source)
                for batch in file_batches:
                    positions = reader.positions_of(batch["doc_id"].to_numpy())
                    yield from _read_documents(
                        reader, positions, batch["start"][0].as_py(), packed
                    )

    preceding_files_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.zeroifnull(F.sum("tokens").over(preceding_files_window))
    files = read_manifest(spark, folder, _MANIFEST_SCHEMA).withColumn("start", start)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    if doc_ids is None:
        return repartition_by_file(files).mapInArrow(read_all, schema)
    requested_ids = (
        doc_ids
        if isinstance(doc_ids, DataFrame)
        else create_small_dataframe(spark, list(zip(doc_ids)), "doc_id long")
    )
    return _match_ids_to_files(requested_ids, files).mapInArrow(read_requested, schema)


def _match_ids_to_files(requested_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Join each distinct ``doc_id`` to every file that may contain it, in sorted partitions of about one file each.

    The join key is an id range, with boundaries taken from the files' first ids, which avoids a cross join.
    """
    files = materialize_to_parquet(files.dropna(subset="first_id"))
    file_count = files.count()
    sampled_files = bounded_sample(
        files.select("file", "first_id"), file_count, _MOST_RANGES, F.xxhash64("file")
    )
    boundaries = np.unique(sampled_files.toArrow()["first_id"].to_numpy())

    @F.arrow_udf("long")
    def get_range_index(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, ids.fill_null(0).to_numpy(), "right")
        )

    overlapping_ranges = F.explode(
        F.sequence(get_range_index("first_id"), get_range_index("last_id"))
    )
    file_ranges = materialize_to_parquet(
        files.select("start", "first_id", "last_id", overlapping_ranges.alias("range"))
    )
    ids = (
        requested_ids.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .withColumn("range", get_range_index("doc_id"))
    )
    matched_ids = join_materialized_lookup(ids, file_ranges, ["range"]).filter(
        F.col("doc_id").between(F.col("first_id"), F.col("last_id"))
    )
    matched_ids = materialize_to_parquet(matched_ids.select("start", "doc_id"))
    ids_by_file = matched_ids.repartition(
        max(1, matched_ids.select("start").distinct().count()), "start"
    )
    return ids_by_file.join(
        files.select("start", "path"), "start"
    ).sortWithinPartitions("start", "doc_id")


def _read_documents(
    reader: FrameReader, positions: np.ndarray, start: int, packed: bool
) -> Batches:
    doc_ids = pa.concat_arrays(
        [
            pa.array(reader.doc_ids),
            pa.nulls(len(reader) - len(reader.doc_ids), pa.int64()),
        ]
    )
    lengths = np.diff(reader.token_bounds)[positions]
    for batch_slice in iter_bounded_slices(
        lengths_to_offsets(lengths), _TOKENS_PER_BATCH
    ):
        token_ids = np.concatenate(
            [reader.ids_at(position) for position in positions[batch_slice]]
        ).astype("<i4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(positions[batch_slice]),
                "start": start + reader.token_bounds[positions[batch_slice]],
                "n_tokens": lengths[batch_slice],
                "ids": (binary_array if packed else list_array)(
                    token_ids, lengths_to_offsets(lengths[batch_slice])
                ),
            }
        )
