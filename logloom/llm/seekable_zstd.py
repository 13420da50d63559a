"""Read and write the seekable Zstandard format.

A file consists of independent frames followed by a skippable frame holding the seek table. Any
Zstandard decoder can read it sequentially; the seek table adds random access.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from logloom.llm.arrays import counts_to_offsets

# Defined by the format spec: the skippable frame header, one entry per frame, and the footer.
_SKIPPABLE_MAGIC, _HEADER = 0x184D2A5E, "<II"
_SEEK_ENTRY_DTYPE = np.dtype([("compressed", "<u4"), ("plain", "<u4")])
_SEEKABLE_MAGIC, _FOOTER = 0x8F92EAB1, "<IBI"


class FrameWriter:
    """Writes records in frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, target: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._target = target
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        position = len(self._sizes), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._open_frame:
            self._end_frame()
        seek_table = np.array(self._sizes, _SEEK_ENTRY_DTYPE).tobytes()
        seek_table += struct.pack(_FOOTER, len(self._sizes), 0, _SEEKABLE_MAGIC)
        self._target.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._target.write(frame)
        self._sizes.append((len(frame), len(self._open_frame)))
        self._open_frame.clear()


class FrameReader:
    """Reads decompressed frames from an open file by index. A corrupt file raises an error."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        footer = file.read_at(struct.calcsize(_FOOTER), footer_offset)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "The file doesn't end in a seek table that can be read here"
            )
        table_bytes = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        sizes = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._offsets = counts_to_offsets(sizes["compressed"]).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, number: int) -> bytes:
        start = self._offsets[number]
        stop = self._offsets[number + 1]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
