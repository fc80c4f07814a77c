"""A token id file format with random access and a checksum for each document.

It follows the Zstandard seekable format, so ``zstd -d`` yields all ids in order. Integers are little-endian::

    one Zstandard frame per document   token ids, 2 or 4 bytes each
    skippable frame: document index    checksum, bytes per token id, then each document's id and null flag
    skippable frame: seek table        compressed size, uncompressed size and checksum per frame, then the footer

Checksums are the low 32 bits of the XXH64 hash of the uncompressed bytes.
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from mapweave.llm.vocabularies import TOKEN_ID

# Magic numbers for the two skippable frames and the footer, and the footer's checksum flag.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER = np.dtype([("magic", "<u4"), ("size", "<u4")])
_FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
_FRAME = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Writes documents to a stream. Call :meth:`finish` to complete the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames = []
        self.doc_ids = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document as a separate frame."""
        data = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(data), data)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Append the document index and the seek table."""
        documents = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT
        )
        index = bytes([self._id_bytes]) + documents.tobytes()
        self._write(
            _build_skippable_frame(
                _INDEX_MAGIC, _checksum(index).to_bytes(4, "little") + index
            ),
            b"",
        )
        footer = np.array(
            (len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC), _FOOTER
        ).tobytes()
        self._stream.write(
            _build_skippable_frame(
                _TABLE_MAGIC, np.array(self._frames, _FRAME).tobytes() + footer
            )
        )

    def _write(self, frame: bytes, data: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(data), _checksum(data)))


class FrameReader:
    """Reads file metadata eagerly and documents on demand. ``starts`` holds each document's token offset."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        num_frames, _, magic = np.frombuffer(
            self._from_end(_FOOTER.itemsize), _FOOTER
        ).item()
        if magic != _FOOTER_MAGIC or not num_frames:
            raise CorruptTokenFile("the file does not end in a seek table")
        self._frames = np.frombuffer(
            self._from_end(num_frames * _FRAME.itemsize + _FOOTER.itemsize),
            _FRAME,
            num_frames,
        )
        self._offsets = np.cumulative_sum(
            self._frames["stored"], dtype=np.int64, include_initial=True
        )
        if (
            self._offsets[-1]
            + _HEADER.itemsize
            + self._frames.nbytes
            + _FOOTER.itemsize
            != file.size()
        ):
            raise CorruptTokenFile("the seek table does not add up to the file's size")
        index = self._stored(num_frames - 1)[_HEADER.itemsize :]
        if int.from_bytes(index[:4], "little") != _checksum(index[4:]):
            raise CorruptTokenFile("the document ids do not match their checksum")
        self._id_bytes = index[4]
        self.doc_ids = [
            None if is_null else doc_id
            for doc_id, is_null in np.frombuffer(index[5:], _DOCUMENT).tolist()
        ]
        self.starts = (
            np.cumulative_sum(
                self._frames["size"], dtype=np.int64, include_initial=True
            )
            // self._id_bytes
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Read and validate the token ids of the document at ``frame_index``."""
        try:
            data = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(data), _checksum(data)) != self._frames[frame_index].tolist()[1:]:
            raise CorruptTokenFile(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(data, f"<u{self._id_bytes}").astype(TOKEN_ID)

    def _stored(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._frames["stored"][frame_index]), int(self._offsets[frame_index])
        )

    def _from_end(self, size: int) -> bytes:
        if size > self._file.size():
            raise CorruptTokenFile("the file is too short for its seek table")
        return self._file.read_at(size, self._file.size() - size)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return np.array((magic, len(payload)), _HEADER).tobytes() + payload
