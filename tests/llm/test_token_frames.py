"""Test token files against full-text tokenization and a standard Zstandard decoder."""

import io
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from edgetally.llm import token_frames, tokenizing
from edgetally.llm.frame_file import CorruptFileError, FrameReader, FrameWriter
from edgetally.llm.token_frames import read_token_frames, write_token_frames
from edgetally.llm.tokenizing import WordwiseEncoder, resolve_tokenizer_path
from tests.comparison import assert_rows, rows
from tests.llm.corpus import make_edge_case_rows, documents, table

EDGE_CASE_CHARS = " \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301'sStaé1.Σ中😀"


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request) -> WordwiseEncoder:
    return WordwiseEncoder(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


def serialize_sample_documents() -> bytearray:
    writer = FrameWriter(sink := io.BytesIO(), id_bytes=2, level=3)
    for doc_id in (10, 20, 30):
        writer.add(doc_id, np.arange(doc_id))
    writer.finish()
    return bytearray(sink.getvalue())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(EDGE_CASE_CHARS, max_size=12) | st.text(max_size=12), max_size=5)
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 0)
    texts = ["", *[f"{i} w{i}é\n\n x{i}" * (i % 3) for i in range(2000)], " "]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [encoder.tokenizer.encode(text).ids for text in texts]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_rejects_tokenizer_that_cannot_encode_words_independently():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="independently"):
        WordwiseEncoder(tokenizer.to_str())


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_in_doc_id_order(
    spark, tmp_path, definition, end_id, id_type
):
    data = [
        *[(doc_id * 37 % 300 - 5, f"Text number {doc_id}.") for doc_id in range(300)],
        *make_edge_case_rows(),
    ]
    write_token_frames(
        documents(spark, data), str(tmp_path), definition, end_id, file_bytes=3000
    )
    stored = rows(read_token_frames(spark, str(tmp_path)).orderBy("start"))

    encode = Tokenizer.from_str(definition).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in data
    ]
    assert_rows([(doc_id, ids) for doc_id, _, _, ids in stored], expected)
    assert [row[0] for row in stored] == sorted(
        (row[0] for row in data), key=lambda key: (key is None, key or 0)
    )
    assert [row[1] + row[2] for row in stored] == list(
        accumulate(len(row[3]) for row in stored)
    )

    files = sorted(tmp_path.glob("*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(map(Path.read_bytes, files)), read_across_frames=True
    )
    assert len(files) > 3
    assert np.frombuffer(stream.read(), id_type).tolist() == [
        token for row in stored for token in row[3]
    ]

    selected_df = read_token_frames(spark, str(tmp_path), [1004, -5, 555], packed=True)
    assert_rows(
        selected_df,
        [
            (*row[:3], np.array(row[3], "<u4").tobytes())
            for row in stored
            if row[0] in (1004, -5)
        ],
    )


@pytest.mark.parametrize("most_ranges", [2, 1000])
def test_lookup_by_id_dataframe_reads_only_requested_documents(
    spark, tmp_path, definition, monkeypatch, most_ranges
):
    monkeypatch.setattr(token_frames, "_MOST_RANGES", most_ranges)
    stored_ids = [*range(0, 1200, 2), *[100] * 150, -(2**63), 2**63 - 1, None]
    data = [(doc_id, f"Text number {i}.") for i, doc_id in enumerate(stored_ids)]
    write_token_frames(
        documents(spark, data), str(tmp_path), definition, end_id=1, file_bytes=2000
    )
    stored = rows(read_token_frames(spark, str(tmp_path)))
    lookup_ids = [*range(300), 100, 100, 1198, -(2**63), 2**63 - 1]

    # To verify file pruning, truncate the files with no requested documents so that reading one would fail.
    ids_by_file = {
        file: FrameReader(io.BytesIO(file.read_bytes())).doc_ids.tolist()
        for file in tmp_path.glob("*.zst")
    }
    pruned_files = [
        file
        for file, doc_ids in ids_by_file.items()
        if set(lookup_ids).isdisjoint(doc_ids)
    ]
    for file in pruned_files:
        file.write_bytes(b"")
    lookup_df = table(
        spark,
        [(doc_id, 0) for doc_id in [*lookup_ids, None]],
        "doc_id long, range long",
    )
    assert_rows(
        read_token_frames(spark, str(tmp_path), lookup_df),
        [row for row in stored if row[0] in lookup_ids],
    )
    assert (
        len(pruned_files) > 3 and read_token_frames(spark, str(tmp_path), []).isEmpty()
    )


def test_empty_input_writes_no_files_and_reads_no_rows(spark, tmp_path, definition):
    write_token_frames(documents(spark, []), str(tmp_path), definition, end_id=1)
    assert not list(tmp_path.glob("*.zst"))
    assert (
        read_token_frames(spark, str(tmp_path)).isEmpty()
        and read_token_frames(spark, str(tmp_path), [1]).isEmpty()
    )


def test_corrupt_frame_raises_without_affecting_other_frames():
    buffer = serialize_sample_documents()
    buffer[15] ^= 1
    reader = FrameReader(io.BytesIO(buffer))
    [position] = reader.positions_of(np.array([25, 30]))
    assert reader.ids_at(position).tolist() == list(range(30))
    with pytest.raises(CorruptFileError):
        reader.ids_at(0)


def test_detects_seek_table_checksum_mismatch():
    buffer = serialize_sample_documents()
    buffer[-9 - 12 - 1] ^= 1
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(io.BytesIO(buffer)).ids_at(2)


@pytest.mark.parametrize("kept", [slice(0, -1), slice(1, None), slice(0, 3)])
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(serialize_sample_documents()[kept]))
