"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame that lists the frame sizes. Any Zstandard decoder can read the
file as a single stream, and the table allows random access to individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from supplyloom.llm.arrays import lengths_to_offsets

# Seek table layout and magic numbers, as defined in the format specification.
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Writes records into frames of about ``frame_bytes``, never splitting a record across frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if self._pending and len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        self._pending += record
        return len(self._entries), len(self._pending) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed_size = self._sink.write(self._compressor.compress(self._pending))
        self._entries.append(_ENTRY.pack(compressed_size, len(self._pending)))
        self._pending.clear()


class FrameReader:
    """Reads and decompresses individual frames of a seekable file by index."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = max(source.size() - _FOOTER.size, 0)
        num_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_start).rjust(_FOOTER.size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        num_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table_size = 4 * num_fields * num_frames
        self._offsets = lengths_to_offsets(
            np.frombuffer(source.read_at(table_size, footer_start - table_size), "<u4")[
                ::num_fields
            ]
        )

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, number: int) -> bytes:
        start = self._offsets[number]
        end = self._offsets[number + 1]
        return zstandard.decompress(self._source.read_at(end - start, start))
