"""Vectorised word tables over Arrow text columns.

Finding and hashing the words of a text one Python string at a time costs far
more than reading it.  ``word_tables`` works on the UTF-8 bytes of many texts
at once: words are found with byte masks, and every word's 64-bit hash comes
from one running sum of ``code[byte] * P**position``, from which any word's own
polynomial value is a difference of two entries.  Work goes in chunks of about
``CHUNK_BYTES``, so memory does not follow the Arrow batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Space and the control characters 0x09 to 0x0D separate words.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits separates plain terms.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE_CODES = np.random.RandomState(20240229).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]

BYTE_BASE = 0x9E3779B97F4A7C15 | 3
WORD_BASE = 0xC2B2AE3D27D4EB4F | 3


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = Powers(BYTE_BASE)
_WORD_POWERS = Powers(WORD_BASE)


class WordTable(NamedTuple):
    """Words of rows ``first_row`` .. ``first_row + len(word_from) - 2``."""

    first_row: int
    data: np.ndarray        # bytes of the chunk
    starts: np.ndarray      # first byte of each word
    ends: np.ndarray        # byte after each word
    hashes: np.ndarray      # 64-bit hash of each word
    word_from: np.ndarray   # words of row i: word_from[i] .. word_from[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null text has no bytes."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_tables(column: pa.Array, fold_case: bool = False,
                separators: np.ndarray = WHITE_SPACE) -> Iterator[WordTable]:
    """Word tables of consecutive rows of ``column``; a long text is a chunk of its own."""
    at, data = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, side="right")) - 1)
        yield _chunk(row, data[at[row]:at[end]], at[row:end + 1] - at[row], fold_case, separators)
        row = end


def _chunk(first_row, data, at, fold_case, separators) -> WordTable:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[at] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    up, down = _BYTE_POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return WordTable(first_row, data, starts, ends, hashes, np.searchsorted(starts, at))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; entry i starts at word i."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:n - size + 1])
