"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Words are
known by 64-bit hashes, so counting and comparing them needs no Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spread(n: int, salt: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) * _GOLDEN)


IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

# One random value per byte; white space counts nothing, capitals count as small letters.
_BYTE_VALUE = _spread(256, 1)
_BYTE_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]
_BYTE_VALUE[~IS_WORD] = 0
_PLACE_VALUE = _spread(4096, 2) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset at which each text begins, plus the end. Nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has. Words never run across texts."""
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    per_text = np.diff(np.searchsorted(starts, offsets))
    hashes = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
        end = starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - starts[first]
        block = data[starts[first] : end]
        place = np.arange(len(block)) - np.repeat(own, np.diff(np.append(own, len(block))))
        hashes[first:last] = np.add.reduceat(_BYTE_VALUE[block] * _PLACE_VALUE[place & 4095], own)
        first = last
    return mix(hashes), per_text


def row_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> list[pa.Array]:
    """Cuts a string column into runs of rows of about ``max_bytes`` each; a longer text is a run of its own."""
    _, offsets = text_bytes(column)
    blocks, first = [], 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        blocks.append(column.slice(first, last - first))
        first = last
    return blocks
