"""Token files in the Zstandard seekable format, with one frame per document.

    frame of document 0 | frame of document 1 | ... | directory | seek table

The seek table stores each frame's compressed size, uncompressed size and checksum (low 32 bits of
the XXH64). The directory stores the bytes per token id and the document ids. Both are skippable
frames, so ``zstd -d`` decompresses a file to its raw little-endian token ids.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers for the two Zstandard skippable frames and the seek table footer.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_FRAME_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
READ_BYTES = 2 << 20


class CorruptTokenFile(ValueError):
    """A token file is cut off or does not match its checksums."""


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(payload)) + payload


def write_frames(
    stream: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    width: int,
    level: int,
) -> tuple[list[int | None], int]:
    """Write (doc_id, token ids) pairs and return the document ids and total token count.

    Documents without an id must come last.
    """
    compress = zstandard.ZstdCompressor(level).compress
    doc_ids, entries, n_tokens = [], bytearray(), 0
    for doc_id, token_ids in documents:
        raw_bytes = token_ids.astype(f"<u{width}").tobytes()
        frame = compress(raw_bytes)
        stream.write(frame)
        entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(raw_bytes), checksum(raw_bytes)
        )
        doc_ids.append(doc_id)
        n_tokens += len(token_ids)
    non_null_ids = np.array([doc_id for doc_id in doc_ids if doc_id is not None], "<i8")
    directory = _build_skippable_frame(
        DIRECTORY_MAGIC, bytes([width]) + non_null_ids.tobytes()
    )
    entries += struct.pack(_ENTRY_FORMAT, len(directory), 0, checksum(b""))
    footer = struct.pack(_FOOTER_FORMAT, len(doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
    stream.write(directory + _build_skippable_frame(SEEK_TABLE_MAGIC, entries + footer))
    return doc_ids, n_tokens


class FrameReader:
    """Reads the metadata at the end of a token file and decompresses documents on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        footer = self._fetch(
            footer_offset, footer_offset + struct.calcsize(_FOOTER_FORMAT)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        entries = self._fetch(
            footer_offset - n_frames * struct.calcsize(_ENTRY_FORMAT), footer_offset
        )
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(-1, 3).T
        )
        self._offsets = np.append(0, np.cumsum(compressed_sizes, dtype=np.int64))
        directory = self._fetch(*self._offsets[-2:])
        magic, _, self._width = struct.unpack_from(
            f"{_FRAME_HEADER_FORMAT}B", directory
        )
        if magic != DIRECTORY_MAGIC:
            raise CorruptTokenFile("the seek table does not lead to the directory")
        non_null_ids = np.frombuffer(
            directory, "<i8", offset=struct.calcsize(_FRAME_HEADER_FORMAT) + 1
        ).tolist()
        self.doc_ids: list[int | None] = non_null_ids + [None] * (
            n_frames - 1 - len(non_null_ids)
        )
        self.token_starts = (
            np.append(0, np.cumsum(raw_sizes, dtype=np.int64)) // self._width
        )

    def read(self, frames: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (frame index, token ids) for ``frames``, which must be in ascending order.

        Reads of adjacent frames are coalesced.
        """
        decompress = zstandard.ZstdDecompressor().decompress
        is_boundary = (np.diff(frames) != 1) | (
            np.diff(self._offsets[frames] // READ_BYTES) != 0
        )
        for batch in filter(len, np.split(frames, np.flatnonzero(is_boundary) + 1)):
            offsets = self._offsets[batch[0] : batch[-1] + 2]
            data = memoryview(self._fetch(offsets[0], offsets[-1]))
            bounds = (offsets - offsets[0]).tolist()
            for frame, start, end in zip(batch.tolist(), bounds, bounds[1:]):
                try:
                    raw_bytes = decompress(data[start:end])
                except zstandard.ZstdError as error:
                    raise CorruptTokenFile(
                        f"frame {frame} cannot be decompressed"
                    ) from error
                if checksum(raw_bytes) != self._checksums[frame]:
                    raise CorruptTokenFile(f"frame {frame} does not match its checksum")
                yield frame, np.frombuffer(raw_bytes, f"<u{self._width}")

    def _fetch(self, start: int, end: int) -> bytes:
        if start >= 0:
            self._stream.seek(int(start))
            if len(data := self._stream.read(int(end - start))) == end - start:
                return data
        raise CorruptTokenFile("the file is cut off")
