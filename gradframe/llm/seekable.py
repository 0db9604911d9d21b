"""Reader and writer for shards of token ids in the Zstandard seekable format.

Each document is stored as a separate frame of little-endian unsigned token ids. These are followed
by a skippable frame of document ids, then the seek table with each frame's sizes and checksum. Any
Zstandard decoder can decompress the whole file to raw token ids; the seek table allows random
access to individual documents.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, checksum flag and binary layouts from the seekable format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = "<II"
ENTRY_DTYPE = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"

# Header before the document ids: shard index, bytes per token id, and count of null document ids.
CATALOGUE_HEADER = "<qII"


def _compute_checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(payload)) + payload


class ShardWriter:
    """Builds one shard in memory. Documents with a null id must be added first."""

    def __init__(self, shard_idx: int, id_bytes: int, level: int):
        self.n_tokens = 0
        self._number, self._id_bytes = shard_idx, id_bytes
        self._compress = zstandard.ZstdCompressor(level).compress
        self._doc_ids = []
        self._frames = []
        self._entries = []

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        """Append a document."""
        self._doc_ids.append(doc_id)
        self._frames.append(self._compress(token_ids))
        self._entries.append(
            (len(self._frames[-1]), len(token_ids), _compute_checksum(token_ids))
        )
        self.n_tokens += len(token_ids) // self._id_bytes

    def content(self) -> bytes:
        """Serialize the complete shard to bytes."""
        non_null_ids = np.array(
            [doc_id for doc_id in self._doc_ids if doc_id is not None], "<i8"
        )
        header = self._number, self._id_bytes, len(self._doc_ids) - len(non_null_ids)
        metadata = struct.pack(CATALOGUE_HEADER, *header) + non_null_ids.tobytes()
        metadata = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        catalogue = _build_skippable_frame(SKIPPABLE_MAGIC, metadata)
        entries = np.array(
            [*self._entries, (len(catalogue), 0, _compute_checksum(b""))], ENTRY_DTYPE
        )
        seek_table = entries.tobytes() + struct.pack(
            FOOTER, len(entries), HAS_CHECKSUMS, FOOTER_MAGIC
        )
        return b"".join(
            [
                *self._frames,
                catalogue,
                _build_skippable_frame(SEEK_TABLE_MAGIC, seek_table),
            ]
        )


class ShardReader:
    """Reads a shard's trailing metadata, then documents on demand. Raises ``ValueError`` if corrupt.

    ``doc_ids``, ``n_tokens`` and ``offsets`` (starting token offsets) have one entry per document.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._seek_table()
        self._ends = np.cumsum(self._entries["packed"], dtype=np.int64)
        metadata = self._unpack(
            len(self._entries) - 1, struct.calcsize(SKIPPABLE_HEADER)
        )
        self.number, id_bytes, null_count = struct.unpack_from(
            CATALOGUE_HEADER, metadata
        )
        non_null_ids = np.frombuffer(
            metadata, "<i8", offset=struct.calcsize(CATALOGUE_HEADER)
        )
        self.doc_ids = [None] * null_count + non_null_ids.tolist()
        self._id_type = f"<u{id_bytes}"
        self.n_tokens = self._entries["unpacked"][:-1].astype(np.int64) // id_bytes
        self.offsets = np.cumsum(self.n_tokens) - self.n_tokens

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(end - start)

    def _seek_table(self) -> np.ndarray:
        size = self._file.seek(0, io.SEEK_END)
        table_end = size - struct.calcsize(FOOTER)
        n_frames, flags, magic = struct.unpack(FOOTER, self._read(table_end, size))
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise ValueError("the file doesn't end in a seek table")
        table_start = table_end - n_frames * ENTRY_DTYPE.itemsize
        entries = np.frombuffer(self._read(table_start, table_end), ENTRY_DTYPE)
        if entries["packed"].sum() + struct.calcsize(SKIPPABLE_HEADER) != table_start:
            raise ValueError("the frames don't add up to the seek table")
        return entries

    def _unpack(self, frame: int, skip_bytes: int = 0) -> bytes:
        end = int(self._ends[frame])
        compressed = self._read(
            end - int(self._entries["packed"][frame]) + skip_bytes, end
        )
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame} is damaged: {error}") from None

    def token_ids(self, frame: int) -> np.ndarray:
        """Return the token ids of the document at index ``frame``, verifying their checksum."""
        content = self._unpack(frame)
        if (len(content), _compute_checksum(content)) != self._entries[frame].item()[
            1:
        ]:
            raise ValueError(f"frame {frame} is damaged: its checksum differs")
        return np.frombuffer(content, self._id_type)
