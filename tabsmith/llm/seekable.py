"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

Any Zstandard tool can decompress these files sequentially, since it skips the seek table.
"""

import struct
from array import array
from typing import BinaryIO, NamedTuple

import numpy as np
import xxhash
import zstandard

from tabsmith.llm.words import counts_to_offsets

# The format's magic numbers, and the descriptor flag indicating that entries have checksums.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY_BYTES = 12


class CorruptFileError(ValueError):
    """Raised when a file fails format or checksum validation."""


class Frame(NamedTuple):
    """A compressed ``frame`` with the ``size`` and ``checksum`` of its uncompressed content."""

    frame: bytes
    size: int
    checksum: int

    @classmethod
    def of(cls, content: bytes, compressor: zstandard.ZstdCompressor) -> "Frame":
        """Compress content into an independently decompressible frame."""
        return cls(compressor.compress(content), len(content), checksum(content))

    @classmethod
    def skippable(cls, payload: bytes) -> "Frame":
        """Build a skippable frame, which has no content and a payload only this library reads."""
        payload += struct.pack("<I", checksum(payload))
        return cls(
            _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(payload)) + payload,
            0,
            checksum(b""),
        )


def checksum(content: bytes) -> int:
    """Return the low 32 bits of the XXH64 digest, as the format specifies."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Streams frames to a file, keeping only their seek table entries in memory."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._entries = array("L")

    def add(self, frame: Frame) -> None:
        """Append a frame."""
        self._file.write(frame.frame)
        self._entries.extend((len(frame.frame), frame.size, frame.checksum))

    def finish(self) -> None:
        """Append the seek table."""
        footer = _FOOTER.pack(len(self._entries) // 3, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        table = np.array(self._entries, "<u4").tobytes() + footer
        self._file.write(_FRAME_HEADER.pack(_SEEK_TABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames from an open file. ``sizes`` holds their uncompressed sizes."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(0, 2)
        footer_offset = file.tell() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_offset = footer_offset - _ENTRY_BYTES * n_frames
        entries = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), "<u4"
        ).reshape(-1, 3)
        compressed_sizes, self.sizes, self._checksums = entries.T
        self._offsets = counts_to_offsets(compressed_sizes)
        if self._offsets[-1] != table_offset - _FRAME_HEADER.size:
            raise CorruptFileError("the seek table does not match the file's length")

    def content(self, index: int) -> bytes:
        """Decompress one frame and verify its size and checksum."""
        try:
            content = zstandard.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (
            len(content) != self.sizes[index]
            or checksum(content) != self._checksums[index]
        ):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def payload(self, index: int) -> bytes:
        """Read and verify the payload of a frame built by ``Frame.skippable``."""
        frame = self._frame(index)
        payload = frame[_FRAME_HEADER.size : -4]
        if Frame.skippable(payload).frame != frame:
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return payload

    def _frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2].tolist()
        return self._read(start, end - start)

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(start)
        return self._file.read(length)
