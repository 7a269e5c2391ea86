"""Texts as NumPy arrays: the bytes of an Arrow column, cut into words that are known by a 64-bit code."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xBF58476D1CE4E5B9)
BLOCK_BYTES = 1 << 18


def _table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


# Words are runs of anything but ASCII blanks.
UNBROKEN = _table([0x20, *range(0x09, 0x0E)])
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
# Where a letter or digit of ASCII is followed by one of these, `split_marks` starts a new word.
MARKS = ~_table([ord(c) for c in ",.;:!?"])
ASCII_ALPHANUMERIC = ~_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
ALPHANUMERIC = _table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.where((SAME_CASE >= 65) & (SAME_CASE <= 90), SAME_CASE + 32, SAME_CASE).astype(np.uint8)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, so that low and high bits are equally good."""
    values = values ^ (values >> np.uint64(31))
    values = values * _ODD
    return values ^ (values >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_STEP, -1, 1 << 64)
    up, down = np.full(n + 1, _STEP, np.uint64), np.full(n + 1, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows, without a copy; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), ends


@dataclass
class WordBlock:
    """Words of the rows `first` to `last` (exclusive) of a column; starts and ends count from `base`."""

    first: int
    last: int
    base: int
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    row_words: np.ndarray  # where each row's words begin in the arrays above, and the total at the end


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose bytes fit the limit together; a longer row is a block of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


class WordReader:
    """Cuts columns into words. Equal words get equal codes in every task and run."""

    def __init__(self, letters: np.ndarray = UNBROKEN, fold: np.ndarray = SAME_CASE, split_marks: bool = False):
        self.letters = letters[fold]
        self.split_marks = split_marks
        base = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
        self.values = base[fold]
        self.up, self.down = _powers(BLOCK_BYTES)

    def blocks(self, column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[WordBlock]:
        data, offsets = text_bytes(column)
        for first, last in row_blocks(offsets, limit):
            yield self._block(data, offsets, first, last)

    def _block(self, data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> WordBlock:
        base, end = int(offsets[first]), int(offsets[last])
        part = data[base:end]
        n = len(part)
        if n + 1 > len(self.up):
            self.up, self.down = _powers(n + n // 4)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = self.letters[part]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = np.unique(offsets[first:last + 1] - base)
        heads, tails = edges[edges < n], edges[edges > 0] - 1
        opens[heads] = inside[1:-1][heads]
        closes[tails] = inside[1:-1][tails]
        if self.split_marks:
            cut = MARKS[part[1:]] & ASCII_ALPHANUMERIC[part[:-1]]
            opens[1:] |= cut
            closes[:-1] |= cut
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[part] * self.up[:n], out=sums[1:])
        codes = scrambled((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        return WordBlock(first, last, base, starts, ends, codes,
                         np.searchsorted(starts, offsets[first:last + 1] - base))
