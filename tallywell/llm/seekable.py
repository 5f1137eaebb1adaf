"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

import struct
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs

# Magic numbers and layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


@dataclass(frozen=True)
class Frame:
    """Byte offset and compressed size of a frame within its file."""

    start: int
    size: int


class SeekableWriter:
    """Context manager that writes records to a new file without splitting a record across frames."""

    def __init__(self, path: str, frame_bytes: int, level: int):
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        self._stream = filesystem.open_output_stream(fs_path, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame_bytes = frame_bytes
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.written = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def __enter__(self) -> "SeekableWriter":
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._stream:
            if exc_type is None:
                self._end_frame()
                seek_table = b"".join(self._entries) + _FOOTER.pack(
                    len(self._entries), 0, SEEKABLE_MAGIC
                )
                self._stream.write(
                    _TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
                )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self.written += len(frame)
            self._pending.clear()


def open_seekable(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_seek_table(file: pa.NativeFile) -> list[Frame]:
    """Read frame locations from the seek table. Raises ``ValueError`` if the file is truncated or in another format."""
    file_size = file.size()
    footer = file.read_at(_FOOTER.size, max(file_size - _FOOTER.size, 0))
    num_frames, descriptor, magic = _FOOTER.unpack(footer.rjust(_FOOTER.size))
    entry_size = _ENTRY.size + (4 if descriptor & CHECKSUM_FLAG else 0)
    table_start = file_size - _FOOTER.size - num_frames * entry_size
    if magic != SEEKABLE_MAGIC or table_start < _TABLE_HEADER.size:
        raise ValueError("The file doesn't end with a seek table.")
    seek_table = file.read_at(num_frames * entry_size, table_start)
    frame_sizes = [
        _ENTRY.unpack_from(seek_table, i * entry_size)[0] for i in range(num_frames)
    ]
    if sum(frame_sizes) != table_start - _TABLE_HEADER.size:
        raise ValueError("The seek table doesn't match the size of the file.")
    return [
        Frame(start, length)
        for start, length in zip(accumulate(frame_sizes, initial=0), frame_sizes)
    ]


def read_frame(file: pa.NativeFile, frame: Frame) -> bytes:
    """Read and decompress one frame, verifying its checksum."""
    return zstandard.decompress(file.read_at(frame.size, frame.start))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        local_path = path.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
