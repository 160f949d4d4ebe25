"""Word shingles of whole Arrow batches, hashed with numpy.

A word's 64-bit hash is the difference of two prefix sums over its bytes, so a
batch of texts takes a fixed number of array operations whatever the number of
words.  Words end at ASCII white space; only A-Z are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
# Meanwhile a block takes some forty times its size.
BLOCK_BYTES = 1_000_000


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, upper-case letters like lower-case ones."""
    values = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums and remainders of them are even."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows; a null text has no bytes."""
    # A worker lives long: what earlier batches left unused in Arrow's pool goes back to the system.
    pa.default_memory_pool().release_unused()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and for each text the position of its first word."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = IS_SPACE[data]
    inner = ~space[1:-1]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets] = True
    starts = np.flatnonzero(inner & (space[:-2] | starts_text[:-1]))
    ends = np.flatnonzero(inner & (space[2:] | starts_text[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data) + 1)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``words``-word shingles of each text, as 64-bit hashes.

    A text of fewer words has one shingle, its whole sequence; a text without
    words, or null, has none.
    """
    for first, end, data, offsets in text_blocks(texts):
        hashes, at = word_hashes(data, offsets)
        grams = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(words):
            grams[: len(hashes) - k] = grams[: len(hashes) - k] * np.uint64(BASE) + hashes[k:]
        grams = mix(grams)
        for i in range(end - first):
            a, b = at[i], at[i + 1]
            if b - a >= words:
                own = np.sort(grams[a : b - words + 1])
                yield own[np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))]
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = mix(np.array([whole ^ h]))[0]
                yield np.array([whole], dtype=np.uint64)
            else:
                yield np.empty(0, dtype=np.uint64)
