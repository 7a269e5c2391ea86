"""A compressed full-text index over word codes: wavelet-tree ranks on a Burrows-Wheeler transform.

With a `depth`, rows are sorted by their first `depth` symbols only, and rows
that agree that far stay in text order. Backward search for patterns of at most
`depth` symbols then works as in a full index, and the first row of such a
pattern is its earliest occurrence. Locating other rows needs a full order.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def row_order(symbols: np.ndarray, depth: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Text positions in row order, and whether a row differs from the one above in its first `depth` symbols.

    Ranks of short prefixes are paired to ranks of prefixes up to twice as long.
    """
    n = len(symbols)
    depth = depth or n
    rank, reach = symbols.astype(np.int64) + 1, 1
    while True:
        step = min(reach, depth - reach)
        pair = rank * (int(rank.max(initial=0)) + 1)
        if step:
            pair[:n - step] += rank[step:]
        order = np.argsort(pair)
        new = np.ones(n, dtype=bool)
        new[1:] = pair[order[1:]] != pair[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        reach += step
        if reach >= depth or new.all():
            break
    return np.argsort(rank * n + np.arange(n)), new


class WaveletTree:
    """Counts of a symbol before a position, one bit of the symbols per level, zeros before ones."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        rest = symbols
        for level in reversed(range(self.bits)):
            bit = (rest >> level) & 1
            ones = np.zeros(len(rest) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(rest) - int(ones[-1]))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low = np.zeros_like(position)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (symbol >> level) & 1 == 1
            before_low, before = ones[low], ones[position]
            low = np.where(one, zeros + before_low, low - before_low)
            position = np.where(one, zeros + before, position - before)
        return position - low


class WordIndex:
    """Backward search over `symbols` (small positive integers; 0 separates texts and is never searched)."""

    def __init__(self, symbols: np.ndarray, depth: int | None = None):
        self.text = np.append(symbols, 0).astype(np.int64)
        positions, new = row_order(self.text, depth)
        self.last = self.text[positions - 1]
        self.tree = WaveletTree(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        # Block b holds the rows that agree in their first `depth` symbols.
        self.block_starts = np.append(np.flatnonzero(new), len(positions))
        self.earliest = positions[self.block_starts[:-1]]
        # Suffix positions are kept for every SAMPLE_STEP-th text position only.
        self.sampled = positions % SAMPLE_STEP == 0
        self.samples = positions[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def extend(self, first: np.ndarray, end: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each pattern with one symbol put in front, from the rows of the pattern."""
        start = self.smaller[symbol]
        return start + self.tree.rank(symbol, first), start + self.tree.rank(symbol, end)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (first, end) of each pattern; shorter patterns are padded with zeros on the left."""
        first = np.zeros(len(patterns), np.int64)
        end = np.full(len(patterns), len(self.text))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[:, column]
            active = np.flatnonzero((symbol > 0) & (end > first))
            first[active], end[active] = self.extend(first[active], end[active], symbol[active])
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row of a full order: step back through the text to a sampled position."""
        rows, found = rows.copy(), np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            hit = self.sampled[rows[open_]]
            done = open_[hit]
            found[done] = self.samples[self.sample_rank[rows[done]]] + steps
            open_ = open_[~hit]
            symbol = self.last[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.tree.rank(symbol, rows[open_])
            steps += 1
        return found % len(self.text)
