"""Vectorized word tokenization for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edgetally.llm.arrays import binary_array, lengths_to_offsets, get_byte_buffers

# A word is a run of characters other than ASCII whitespace. The lookup table applies the same rule per byte.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Words(NamedTuple):
    """Flattened words, each text's offsets into them, and each word's byte span in the concatenated texts."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, is_separator: np.ndarray = IS_WHITE_SPACE) -> Words:
    """Split texts into non-empty words on the ASCII bytes flagged in ``is_separator``."""
    data, text_offsets = get_byte_buffers(texts)
    in_word = ~is_separator[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = (
        binary_array(data[in_word], lengths_to_offsets(ends - starts))
        .cast(pa.binary())
        .view(pa.string())
    )
    return Words(values, np.searchsorted(starts, text_offsets), starts, ends)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in a UTF-8 buffer to character offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )
