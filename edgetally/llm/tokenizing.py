"""Encode batches of texts with the tokenizers library, caching the token ids of each distinct word."""

import os
import re
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from edgetally.llm.arrays import binary_array, get_byte_buffers
from edgetally.llm.words import IS_WHITE_SPACE, byte_to_char_offsets

# Leading UTF-8 bytes of characters that count as whitespace under at least one definition.
_MAY_BEGIN_WHITE_SPACE = IS_WHITE_SPACE | np.isin(
    np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]
)

_MEMORY_BYTES = 80 * 1024 * 1024
_BYTES_PER_CALL = 4096

# Detects tokenizers that merge whitespace with the preceding text or add anything to each input.
_PROBE_TEXT = "It's 12 345.\nA  b,\n\n\tc \r\nd e\u0301 \u0301f \u00a0g of the  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """A caching encoder that produces the same ids as tokenizing full texts, several times faster.

    Texts are split into pieces before the last character of each whitespace run, and the token ids of
    recent pieces are cached. This is exact for tokenizers that drop whitespace or attach its last
    character to the next word. A tokenizer that fails a check for this behavior raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = None
        self._forget()
        probes = [_PROBE_TEXT, *re.split(r"(?=\s\S)", _PROBE_TEXT)]
        full_text_ids, *piece_ids = (
            self.tokenizer.encode(probe, add_special_tokens=False).ids
            for probe in probes
        )
        if full_text_ids != list(chain.from_iterable(piece_ids)):
            raise ValueError(
                "this tokenizer does not encode the words of a text independently of each other"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text. No special tokens are added."""
        data, text_offsets = get_byte_buffers(texts)
        is_split_point = _mark_split_points(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)

        pieces = binary_array(data, split_points).dictionary_encode()
        id_bytes, piece_offsets = get_byte_buffers(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        token_ids = id_bytes.view(np.int32)
        return (
            token_ids,
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // token_ids.itemsize,
        )

    def _forget(self) -> None:
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct pieces, tokenizing and storing any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Build the hash table on the requested pieces rather than the much larger cache, to keep it small.
        request_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))

        uncached_pieces = pieces.take(miss_indices)
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_pieces)])
        return self._ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in concatenated chunks for speed, then map the tokens back to their pieces by offset."""
        data, byte_offsets = get_byte_buffers(pieces)
        char_offsets = byte_to_char_offsets(data, byte_offsets)
        # Pieces can only be concatenated at a valid split point. A text's first piece might not start at one.
        continues_chunk = _mark_split_points(data, byte_offsets)[byte_offsets] & (
            np.diff(byte_offsets // _BYTES_PER_CALL, prepend=-1) == 0
        )
        token_ids = []
        token_offsets = []
        token_counts = []
        chunk_bounds = np.flatnonzero(~continues_chunk)
        for start, stop in pairwise(byte_offsets[chunk_bounds]):
            encoding = self.tokenizer.encode(
                data[start:stop].tobytes().decode(), add_special_tokens=False
            )
            token_ids += encoding.ids
            token_offsets += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        token_starts = np.array(token_offsets, np.int64) + np.repeat(
            char_offsets[chunk_bounds[:-1]], np.array(token_counts, np.int64)
        )
        return binary_array(
            np.array(token_ids, np.int32), np.searchsorted(token_starts, char_offsets)
        )


def _mark_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that are followed by non-whitespace in the same row."""
    is_split_point = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= ord(" "))
    is_split_point[candidates] = (
        IS_WHITE_SPACE[data[candidates]] & ~_MAY_BEGIN_WHITE_SPACE[data[candidates + 1]]
    )
    is_split_point[offsets - 1] = False
    return is_split_point
