"""Read and write token id files in the Zstandard seekable format. All integers are little-endian.

1. One independent frame per document, containing its token ids as 2- or 4-byte unsigned integers.
2. A skippable frame with the token id width (1 byte), followed by the document ids (8 bytes each) in
   ascending order. Documents past the end of this list have null ids.
3. The seek table: a skippable frame with each preceding frame's compressed size, decompressed size and checksum.

``zstd -d`` therefore produces a flat array of token ids, while ``FrameReader`` gives random access to documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from edgetally.llm.arrays import lengths_to_offsets, concat_ranges

# Magic numbers, checksum flag and struct layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or does not match its seek table."""


class FrameWriter:
    """Writes one frame per document. Documents must be sorted by id, with nulls last."""

    def __init__(self, sink: BinaryIO, id_bytes: int, level: int) -> None:
        self._sink = sink
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = bytearray()
        self._doc_ids = bytearray()
        self.documents = self.tokens = 0
        self.first_id = self.last_id = None

    @property
    def size(self) -> int:
        """Approximate size of the file in bytes if it were finalized now."""
        return self._sink.tell() + len(self._entries) + len(self._doc_ids)

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document's frame."""
        content = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.documents, self.tokens = self.documents + 1, self.tokens + len(token_ids)
        if doc_id is not None:
            self.first_id, self.last_id = (
                self.first_id if self._doc_ids else doc_id
            ), doc_id
            self._doc_ids += struct.pack("<q", doc_id)

    def finish(self) -> None:
        """Write the document id index and the seek table."""
        self._write_frame(
            _pack_skippable_frame(
                _SKIPPABLE_MAGIC, bytes([self._id_type.itemsize]) + self._doc_ids
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, self.documents + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads the seek table and document id index from the end of a file, then reads frames on demand."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("the file does not end in a seek table")

        table_bytes = num_frames * struct.calcsize(_ENTRY)
        header_bytes = struct.calcsize(_SKIPPABLE_HEADER)
        entries = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), "<u4"
        ).reshape(num_frames, 3)
        self._frame_bounds = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._frame_bounds[-1] + header_bytes + table_bytes != footer_offset:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )

        index = self._frame(num_frames - 1)[header_bytes:]
        self._id_type = np.dtype(f"<u{index[0]}")
        self.doc_ids = np.frombuffer(index[1:], "<i8")
        self.token_bounds = lengths_to_offsets(
            entries[:-1, 1] // self._id_type.itemsize
        )

    def __len__(self) -> int:
        return len(self.token_bounds) - 1

    def positions_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the frame positions of the documents with the given ids."""
        starts = np.searchsorted(self.doc_ids, doc_ids, "left")
        return concat_ranges(
            starts, np.searchsorted(self.doc_ids, doc_ids, "right") - starts
        )

    def ids_at(self, position: int) -> np.ndarray:
        """Decompress one document's token ids and validate them against the seek table."""
        try:
            content = self._decompressor.decompress(self._frame(position))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {position} is damaged: {error}") from error
        num_tokens = self.token_bounds[position + 1] - self.token_bounds[position]
        if (len(content), _checksum(content)) != (
            num_tokens * self._id_type.itemsize,
            self._checksums[position],
        ):
            raise CorruptFileError(f"frame {position} does not match the seek table")
        return np.frombuffer(content, self._id_type)

    def _frame(self, position: int) -> bytes:
        start, stop = self._frame_bounds[position : position + 2].tolist()
        return self._read(start, stop - start)

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._source.seek(start)
        return self._source.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
