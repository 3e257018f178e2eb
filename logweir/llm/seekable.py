"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from logweir.llm.batches import lengths_to_offsets

# The format's magic numbers, and the flag indicating that the seek table includes checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, frame_bytes: int, level: int):
        self.compressed_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._open_frame = bytearray()
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._frames), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(
            _FOOTER, len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        return b"".join(
            [
                *self._frames,
                struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        content, self._open_frame = self._open_frame, bytearray()
        frame = self._compressor.compress(content)
        self._frames.append(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        self.compressed_bytes += len(frame)


class BundleReader:
    """Provides random access to a file's frames, with one seek per frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = file.read_at(
            n_frames * _ENTRY_BYTES, footer_offset - n_frames * _ENTRY_BYTES
        )
        self._entries = np.frombuffer(seek_table, "<u4").reshape(n_frames, 3)
        self._starts = lengths_to_offsets(self._entries[:, 0])

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, raw_size, checksum = self._entries[index].tolist()
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._starts[index]), raw_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} fails its checksum")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
