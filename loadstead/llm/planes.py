"""Token shard file format: blocks of token ids, transposed into bit or byte planes that are compressed separately.

The high bits of token ids are mostly zero and the low bits nearly random, so separating them improves compression.
Shard layout (all integers little-endian):

    chunks        one zstandard frame per block and plane, lowest plane first; all-zero planes are omitted
    chunk index   uint64 end offset of each chunk
    documents     int64 id of each document, then int64 cumulative token count at the end of each document
    footer        uint64 document count, uint64 token count, uint32 tokens per block, uint32 bits per plane (1 or 8),
                  "TOKPLN01"
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from loadstead.llm.tokenizer import ID_TYPE

MAGIC = b"TOKPLN01"
_FOOTER = "<QQII8s"
_ID_BITS = 8 * ID_TYPE.itemsize
_ENTRY = np.dtype("<i8")


@dataclass(frozen=True)
class ShardLayout:
    """The number of token ids per block (the unit of reading) and the plane width (one bit or one byte)."""

    block_ids: int = 2**16
    plane_bits: int = 8

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "a block holds at least one id, and a plane has 1 or 8 bits"
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each plane within a token id."""
        return range(0, _ID_BITS, self.plane_bits)

    def plane(self, token_ids: np.ndarray, shift: int) -> np.ndarray:
        """Extract one plane of a block as bytes."""
        low_bytes = (token_ids >> shift).astype(np.uint8)
        return low_bytes if self.plane_bits == 8 else np.packbits(low_bytes & 1)

    def id_bits(self, plane: np.ndarray, shift: int, count: int) -> np.ndarray:
        """Unpack one plane of a block of `count` token ids and shift its bits back into position."""
        return (
            plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
        ).astype(ID_TYPE) << shift


class ShardWriter:
    """Writes tokenized documents to a stream, buffering at most one partial block of token ids."""

    def __init__(self, stream: pa.NativeFile, layout: ShardLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._unfinished = np.empty(0, ID_TYPE)
        self._chunk_ends: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._doc_ends: list[np.ndarray] = []
        self.n_docs = self.n_ids = 0

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._doc_ids.append(np.array(doc_ids))
        self._doc_ends.append(self.n_ids + np.cumsum(token_counts))
        self.n_docs += len(doc_ids)
        self.n_ids += len(token_ids)
        buffer = np.concatenate([self._unfinished, token_ids])
        flush_length = len(buffer) - len(buffer) % self._layout.block_ids
        for block in buffer[:flush_length].reshape(-1, self._layout.block_ids):
            self._write_block(block)
        self._unfinished = buffer[flush_length:]

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and the footer."""
        if len(self._unfinished):
            self._write_block(self._unfinished)
        for entries in (self._chunk_ends, *self._doc_ids, *self._doc_ends):
            self._stream.write(np.asarray(entries, _ENTRY).tobytes())
        layout = self._layout
        self._stream.write(
            struct.pack(
                _FOOTER,
                self.n_docs,
                self.n_ids,
                layout.block_ids,
                layout.plane_bits,
                MAGIC,
            )
        )

    def _write_block(self, block: np.ndarray) -> None:
        for shift in self._layout.shifts:
            plane = self._layout.plane(block, shift)
            if plane.any():
                self._stream.write(self._compressor.compress(plane))
            self._chunk_ends.append(self._stream.tell())


class ShardReader:
    """Random-access reader for one shard. Document `n` has the id `doc_ids[n]` and starts at `doc_offsets[n]`."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        footer = (
            file.read_at(footer_bytes, file.size() - footer_bytes)
            if file.size() >= footer_bytes
            else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("not a token shard, or one that was cut off")
        n_docs, self.n_ids, block_size, plane_bits, _ = struct.unpack(_FOOTER, footer)
        self._file = file
        self._layout = ShardLayout(block_size, plane_bits)
        self._decompressor = zstandard.ZstdDecompressor()

        n_chunks = -(-self.n_ids // block_size) * len(self._layout.shifts)
        index_bytes = (n_chunks + 2 * n_docs) * _ENTRY.itemsize
        entries = np.frombuffer(
            file.read_at(index_bytes, file.size() - footer_bytes - index_bytes), _ENTRY
        )
        chunk_ends, self.doc_ids, doc_ends = np.split(
            entries, [n_chunks, n_chunks + n_docs]
        )
        self._chunk_offsets = np.append(0, chunk_ends).tolist()
        self.doc_offsets = np.append(0, doc_ends)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, fetching only the blocks that contain them."""
        size = self._layout.block_ids
        blocks = [
            self._read_block(index)
            for index in range(start // size, -(-min(stop, self.n_ids) // size))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[start % size :][
            : stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        layout = self._layout
        n_planes = len(layout.shifts)
        offsets = self._chunk_offsets[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        chunks = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        token_ids = np.zeros(
            min(layout.block_ids, self.n_ids - block_index * layout.block_ids), ID_TYPE
        )
        for shift, start, end in zip(layout.shifts, offsets, offsets[1:]):
            if end > start:
                plane = self._decompressor.decompress(
                    chunks[start - offsets[0] : end - offsets[0]]
                )
                token_ids |= layout.id_bits(
                    np.frombuffer(plane, np.uint8), shift, len(token_ids)
                )
        return token_ids
