"""Byte-level BPE: encode text to token ids and offsets, and decode ids back to text.

The tokenizers library operates on characters, so each byte is mapped to one printable character.
Decoding reverses the mapping and concatenates a text's bytes before interpreting them as UTF-8, because
a token may contain only part of a character.
"""

import base64
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from edgetally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_byte_buffers,
    list_array,
)
from edgetally.llm.tasks import Columns, WorkerSingleton, map_texts
from edgetally.llm.tokenizing import WordwiseEncoder
from edgetally.llm.words import byte_to_char_offsets

# Standard pre-tokenization into contractions, letters, digits, symbols and whitespace. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_SCHEMA = "ids array<int>"
_OFFSETS_SCHEMA = "starts array<int>, ends array<int>"


def build_byte_alphabet() -> str:
    """Return the byte-to-character table. Visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> str:
    """Build a JSON tokenizer definition from a file with one base64 token and its rank per line.

    The file has no merge list: any two tokens merge if the result is in the vocabulary, lowest rank first.
    """
    alphabet = build_byte_alphabet()
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
        for token, rank in lines
    }
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def encode(
    df: DataFrame,
    tokenizer_json: str,
    offsets: bool = True,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the token ``ids`` of its full ``text``, without a shuffle.

    If ``offsets`` is set, ``starts`` and ``ends`` give each token's span in code points. A character split
    across tokens is included in each of their spans. Null text is treated as empty. Duplicate rows are preserved.
    """
    get_codec = _broadcast_codec(df, tokenizer_json)
    schema = f"{_IDS_SCHEMA}, {_OFFSETS_SCHEMA}" if offsets else _IDS_SCHEMA
    return map_texts(df, lambda texts: get_codec().encode(texts, offsets), schema, keep)


def decode(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode ``ids``, adding or replacing the ``decoded`` (raw bytes) and ``text`` (UTF-8 string) columns.

    A null ``ids`` array decodes to empty bytes. A null or unknown id decodes to U+FFFD. Incomplete
    characters, such as those at the edge of a token window, also become U+FFFD, but only in ``text``.
    """
    get_codec = _broadcast_codec(encoded_df, tokenizer_json)

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    decoded_df = encoded_df.withColumn("decoded", to_bytes("ids"))
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def round_trip(
    df: DataFrame, tokenizer_json: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single pass, returning the output of ``encode`` plus the ``decoded`` bytes."""
    get_codec = _broadcast_codec(df, tokenizer_json)

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = get_codec().encode(texts, offsets=True)
        return {**encoded, "decoded": get_codec().decode(encoded["ids"])}

    return map_texts(
        df, encode_and_decode, f"{_IDS_SCHEMA}, {_OFFSETS_SCHEMA}, decoded binary", keep
    )


def _broadcast_codec(df: DataFrame, tokenizer_json: str) -> Callable[[], "_Codec"]:
    return WorkerSingleton(df.sparkSession, lambda: _Codec(tokenizer_json))


class _Codec:
    """A tokenizer with an id-to-bytes lookup table. The last entry is the fallback for unknown ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoder = WordwiseEncoder(tokenizer_json)
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        vocabulary = self._encoder.tokenizer.get_vocab()
        id_to_bytes = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        self._bytes = pa.array(id_to_bytes, pa.large_binary())

        data, bounds = get_byte_buffers(self._bytes)
        char_offsets = byte_to_char_offsets(data, bounds)
        self._characters_begun = np.diff(char_offsets).astype(np.int32)
        is_continuation = (
            byte_to_char_offsets(data, bounds[:-1] + 1) == char_offsets[:-1]
        )
        self._characters_touched = self._characters_begun + is_continuation

    def encode(self, texts: pa.Array, offsets: bool) -> Columns:
        ids, bounds = self._encoder.encode(texts)
        columns = {"ids": ids}
        if offsets:
            char_offsets = lengths_to_offsets(self._characters_begun[ids])
            ends = (
                char_offsets[1:] - np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
            ).astype(np.int32)
            columns |= {"starts": ends - self._characters_touched[ids], "ends": ends}
        return {name: list_array(values, bounds) for name, values in columns.items()}

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unk_id = len(self._bytes) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, token_bounds = get_byte_buffers(
            self._bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        bounds = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return binary_array(data, token_bounds[bounds]).cast(pa.binary())
