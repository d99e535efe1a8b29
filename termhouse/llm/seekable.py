"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any zstd tool decompresses such a file to the concatenated contents of its frames. JSON metadata is
stored in a skippable frame just before the seek table.
"""

import json
import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from termhouse.llm.arrays import lengths_to_offsets

# The format's magic numbers, flag and record layouts.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or does not match its seek table."""


class FrameWriter:
    """Appends frames to a stream. The file is readable only after ``finish``."""

    def __init__(self, stream: pa.NativeFile, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Write one frame that can be decompressed independently."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: dict) -> None:
        """Write the metadata frame and the seek table."""
        self._write(
            _pack_skippable_frame(_METADATA_MAGIC, json.dumps(metadata).encode()), b""
        )
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Reads frames by index. ``content_bounds`` holds their offsets in the decompressed data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, content_sizes, self._checksums = self._seek_table().T
        self._bounds = lengths_to_offsets(compressed_sizes)
        self.content_bounds = lengths_to_offsets(content_sizes)
        self.note = json.loads(
            self._stored(len(compressed_sizes) - 1)[_SKIPPABLE_HEADER.size :]
        )

    def read(self, frame: int) -> bytes:
        """Return the decompressed content of a frame after verifying its checksum."""
        try:
            content = self._decompressor.decompress(self._stored(frame))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if _checksum(content) != self._checksums[frame]:
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return content

    def _stored(self, frame: int) -> bytes:
        start, end = self._bounds[frame : frame + 2].tolist()
        return self._file.read_at(end - start, start)

    def _seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        footer = (
            self._file.read_at(_FOOTER.size, end) if end > 0 else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        length = num_frames * _ENTRY.size
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not 0 < length <= end:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        return np.frombuffer(self._file.read_at(length, end - length), "<u4").reshape(
            num_frames, -1
        )


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
