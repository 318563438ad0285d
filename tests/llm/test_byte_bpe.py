"""Tests for byte-level BPE: ids match tiktoken, offsets match tokenizers, and round trips are lossless."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from edgetally.llm import byte_bpe
from edgetally.llm.tokenizing import WordwiseEncoder, resolve_tokenizer_path
from tests.comparison import assert_rows, rows
from tests.llm.corpus import make_edge_case_rows, documents, table


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return byte_bpe.tokenizer_from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def both_encoders(request) -> tuple[WordwiseEncoder, tiktoken.Encoding]:
    return WordwiseEncoder(
        byte_bpe.tokenizer_from_ranks(resolve_tokenizer_path(request.param))
    ), build_tiktoken_encoding(request.param)


def test_byte_alphabet_matches_tokenizers_library():
    alphabet = byte_bpe.build_byte_alphabet()
    [(pretokenized, _)] = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(" \n\xadé😀~")
    assert sorted(alphabet) == sorted(pre_tokenizers.ByteLevel.alphabet())
    assert pretokenized == "".join(alphabet[byte] for byte in " \n\xadé😀~".encode())


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t\xa0\u3000'stlaeo0.=-!", max_size=60))
def test_merges_derived_from_ranks_match_tiktoken_ids(both_encoders, text):
    encoder, tiktoken_encoding = both_encoders
    assert encoder.encode(pa.array([text]))[
        0
    ].tolist() == tiktoken_encoding.encode_ordinary(text)


def test_edge_case_rows_round_trip_with_offsets(spark, tokenizer):
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    tiktoken_encoding = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in (
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    ):
        starts, ends = (
            np.array(hf_tokenizer.encode(text).offsets).reshape(-1, 2).T.tolist()
        )
        expected.append(
            (
                doc_id,
                tiktoken_encoding.encode_ordinary(text),
                starts,
                ends,
                text.encode(),
            )
        )
    docs_df = documents(spark, make_edge_case_rows())
    assert_rows(byte_bpe.round_trip(docs_df, tokenizer), expected)

    encoded_df = byte_bpe.encode(
        docs_df, tokenizer, offsets=False, keep=["doc_id", "ids", "size"]
    )
    assert encoded_df.columns == ["doc_id", "size", "ids"]
    decoded_df = byte_bpe.decode(encoded_df, tokenizer).select("doc_id", "text")
    assert_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    )


def test_multi_token_character_keeps_full_offsets_and_is_replaced_only_if_truncated(
    spark, tokenizer
):
    [(ids, starts, ends)] = rows(
        byte_bpe.encode(documents(spark, [(1, "a😀b")]), tokenizer, keep=[])
    )
    assert list(zip(starts, ends)) == [(0, 1), (1, 2), (1, 2), (2, 3)]
    ids_df = table(
        spark,
        enumerate([ids, ids[:2], None, [], [ids[0], None, -1, 10**6]]),
        "id long, ids array<int>",
    )
    assert rows(
        byte_bpe.decode(ids_df, tokenizer).orderBy("id"), "decoded", "text"
    ) == [
        ("a😀b".encode(), "a😀b"),
        ("a😀".encode()[:-1], "a\ufffd"),
        (b"", ""),
        (b"", ""),
        ("a\ufffd\ufffd\ufffd".encode(), "a\ufffd\ufffd\ufffd"),
    ]


@pytest.mark.parametrize("content", [[], [(1, None)]])
def test_round_trip_handles_empty_input_and_null_text(spark, tokenizer, content):
    assert rows(byte_bpe.round_trip(documents(spark, content), tokenizer)) == [
        (1, [], [], [], b"")
    ] * len(content)
