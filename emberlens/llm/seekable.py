"""Reader and writer for token id files in the Zstandard seekable format.

    frame of document 1 | ... | frame of document n | directory | seek table

Each document is stored in its own Zstandard frame. The directory holds the token id width in bytes and the document
ids. The seek table holds each frame's compressed size, decompressed size and checksum (the low 32 bits of XXH64),
followed by the frame count. Both are skippable frames, so ``zstd -d`` outputs exactly the token ids of all documents.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from emberlens.llm.ragged import lengths_to_offsets, run_offsets

# Magic numbers and struct layouts of the seekable format; the directory uses a different skippable-frame magic number.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9

_BYTES_PER_READ = 4 << 20


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated, corrupt or in an unexpected format."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to ``sink``. The file is only valid after ``finish`` has been called."""

    def __init__(self, sink: pa.NativeFile, id_bytes: int, compression_level: int):
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.tokens = 0
        self.size = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        directory = bytes([self._id_bytes]) + np.asarray(self.doc_ids, "<i8").tobytes()
        directory += _checksum(directory).to_bytes(4, "little")
        self._write_frame(
            struct.pack(_HEADER, _DIRECTORY_MAGIC, len(directory)) + directory, b""
        )
        seek_table = self._entries + struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )
        self.size += len(frame)


class FrameReader:
    """Reads the seek table and directory of ``source`` eagerly, and document frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        file_size = source.size()
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(file_size - _FOOTER_BYTES, file_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not num_frames:
            raise CorruptTokenFile("The file does not end with a seek table.")
        table_start = file_size - _FOOTER_BYTES - num_frames * _ENTRY_BYTES
        entries = np.frombuffer(
            self._read(table_start, file_size - _FOOTER_BYTES), "<u4"
        ).reshape(num_frames, 3)
        self._bounds = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._bounds[-1] + _HEADER_BYTES != table_start:
            raise CorruptTokenFile(
                "The seek table does not add up to the size of the file."
            )
        directory = self._read(self._bounds[-2] + _HEADER_BYTES, self._bounds[-1])
        if _checksum(directory[:-4]) != int.from_bytes(directory[-4:], "little"):
            raise CorruptTokenFile("The directory fails its checksum.")
        self._id_type = f"<u{directory[0]}"
        self.doc_ids = np.frombuffer(directory[1:-4], "<i8")
        self.token_bounds = lengths_to_offsets(entries[:-1, 1] // directory[0])

    def read(
        self, frame_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield runs of the ascending ``frame_indices`` with their token ids, coalescing reads of adjacent frames."""
        decompressor = zstandard.ZstdDecompressor()
        run_boundaries = run_offsets(
            frame_indices - np.arange(len(frame_indices)),
            4 * self.token_bounds[frame_indices] // _BYTES_PER_READ,
        )
        for run in np.split(frame_indices, run_boundaries[1:])[:-1]:
            offsets = self._bounds[run[0] : run[-1] + 2]
            compressed, offsets = (
                self._read(offsets[0], offsets[-1]),
                (offsets - offsets[0]).tolist(),
            )
            contents = [
                self._open(
                    compressed[offsets[i] : offsets[i + 1]], frame_index, decompressor
                )
                for i, frame_index in enumerate(run)
            ]
            token_ids = np.frombuffer(b"".join(contents), self._id_type)
            if (
                len(token_ids)
                != self.token_bounds[run[-1] + 1] - self.token_bounds[run[0]]
            ):
                raise CorruptTokenFile("The seek table misstates the size of a frame.")
            yield run, token_ids

    def _open(
        self,
        compressed: bytes,
        frame_index: int,
        decompressor: zstandard.ZstdDecompressor,
    ) -> bytes:
        try:
            content = decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"The frame of document {self.doc_ids[frame_index]} is damaged."
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptTokenFile(
                f"The frame of document {self.doc_ids[frame_index]} fails its checksum."
            )
        return content

    def _read(self, start: int, stop: int) -> bytes:
        if not 0 <= start <= stop:
            raise CorruptTokenFile("The file is too short for its seek table.")
        return self._source.read_at(int(stop - start), int(start))
