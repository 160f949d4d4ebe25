"""A file format for token ids: fixed-size blocks, split into planes, each compressed.

Ids of a block are transposed so that all lowest bytes (or bits) stand
together, then the next, and so on; high planes are nearly constant and
compress to almost nothing.  Layout of a file::

    magic | compressed planes of all blocks | index | length of the index (8 bytes) | magic

The index is compressed JSON: the plane width, and for each block its number of
values, its position and its planes' lengths.  Blocks of 32-bit ids come with
blocks of 64-bit document rows (id, whether it is null, number of ids).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"PLANES01"
BLOCK_IDS = 1 << 18
BLOCK_DOCS = 1 << 14


def to_planes(values: np.ndarray, bits: bool) -> list[bytes]:
    """Planes of a block, lowest first: one for each byte of a value, or for each bit."""
    rows = values.astype(values.dtype.newbyteorder("<")).view(np.uint8).reshape(len(values), -1)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int, dtype: str, bits: bool) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes], axis=1)
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view(dtype).reshape(n)


class PlaneWriter:
    """Writes documents one after another; holds no more than a block and one document."""

    def __init__(self, out: BinaryIO, bits: bool = False):
        self.out, self.bits, self.position = out, bits, len(MAGIC)
        self.index: dict[str, list] = {"ids": [], "docs": []}
        self.pending: list[bytes] = []
        self.pending_bytes = 0
        self.docs: list[tuple[int, int, int]] = []
        self.n_ids = self.n_docs = 0
        self.compressor = zstandard.ZstdCompressor(level=3)
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """``ids`` are little-endian unsigned 32-bit integers."""
        self.docs.append((doc_id or 0, doc_id is None, len(ids) // 4))
        self.n_ids += len(ids) // 4
        self.n_docs += 1
        self.pending.append(ids)
        self.pending_bytes += len(ids)
        if self.pending_bytes >= 4 * BLOCK_IDS:
            self._flush_ids(BLOCK_IDS)
        if len(self.docs) == BLOCK_DOCS:
            self._flush_docs()

    def close(self) -> None:
        self._flush_ids(1)
        self._flush_docs()
        index = self.compressor.compress(json.dumps({"bits": self.bits, **self.index}).encode())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)

    def _flush_ids(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.pending), dtype="<u4")
        start = 0
        while len(ids) - start >= least:
            self._block("ids", ids[start : start + BLOCK_IDS])
            start = min(start + BLOCK_IDS, len(ids))
        self.pending = [ids[start:].tobytes()]
        self.pending_bytes = len(self.pending[0])

    def _flush_docs(self) -> None:
        if self.docs:
            self._block("docs", np.array(self.docs, dtype="<i8").T.reshape(-1))
            self.docs = []

    def _block(self, kind: str, values: np.ndarray) -> None:
        planes = [self.compressor.compress(p) for p in to_planes(values, self.bits)]
        self.index[kind].append([len(values), self.position, [len(p) for p in planes]])
        for plane in planes:
            self.out.write(plane)
            self.position += len(plane)


class PlaneReader:
    """Reads the documents of a seekable file in order, block by block."""

    def __init__(self, file: BinaryIO):
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a complete plane file")
        length = int.from_bytes(tail[:8], "little")
        file.seek(size - 16 - length)
        self.index = json.loads(zstandard.decompress(file.read(length)))

    def _blocks(self, kind: str, dtype: str) -> Iterator[np.ndarray]:
        for n, position, lengths in self.index[kind]:
            self.file.seek(position)
            planes = [zstandard.decompress(self.file.read(length)) for length in lengths]
            yield from_planes(planes, n, dtype, self.index["bits"])

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        blocks = self._blocks("ids", "<u4")
        data, at = b"", 0
        for table in self._blocks("docs", "<i8"):
            for doc_id, missing, n in table.reshape(3, -1).T.tolist():
                parts = []
                need = 4 * n
                while need > len(data) - at:
                    parts.append(data[at:])
                    need -= len(data) - at
                    data, at = next(blocks).tobytes(), 0
                parts.append(data[at : at + need])
                at += need
                yield None if missing else doc_id, b"".join(parts)
