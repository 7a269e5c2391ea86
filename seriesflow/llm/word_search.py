"""Search a list of words for all that differ from a query by one character, with an index over their suffixes.

The index sorts the suffixes of all words, each closed by a delimiter that is
less than any character. The suffixes that begin with one string are then an
interval of ranks, and a character before them leads to another interval.
"""

from __future__ import annotations

import numpy as np

# Queries searched together, which bounds the intervals held at once.
QUERIES = 20_000


def _ranges(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each low to each high (exclusive), and the range that each belongs to."""
    sizes = highs - lows
    owner = np.repeat(np.arange(len(lows)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - lows, sizes), owner


class SuffixRanks:
    """Suffix ranks of `words`, which are distinct and in order."""

    def __init__(self, words: list[str]):
        sizes = np.array([len(w) for w in words], np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        alphabet, symbols = np.unique(points, return_inverse=True)
        self.n_symbols = len(alphabet)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        n = int(sizes.sum()) + len(words)
        text = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[self.ends] = False
        text[inside] = symbols + 1
        self.text = text
        # Rank suffixes by ever longer beginnings; beyond a delimiter there is nothing to compare.
        end_of = np.repeat(self.ends, sizes + 1)
        rank, reach, longest = text, 1, int(sizes.max(initial=0)) + 1
        while reach < longest:
            ahead = np.arange(n) + reach
            later = np.where(ahead <= end_of, rank[np.minimum(ahead, n - 1)] + 1, 0)
            rank = np.unique(rank * (n + 2) + later, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        before = np.where(np.isin(order, self.starts, assume_unique=True), 0, text[order - 1])
        by_symbol = np.argsort(before, kind="stable")
        self.size, self.n_words, self.before = n, len(words), before
        self.keys = before[by_symbol] * (n + 1) + by_symbol
        # The nearest smaller rank with the same character before it.
        self.previous = np.full(n, -1)
        same = before[by_symbol[1:]] == before[by_symbol[:-1]]
        self.previous[by_symbol[1:][same]] = by_symbol[:-1][same]

    def lead(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Ends of the intervals reached by putting a character before those that end at `ranks`."""
        return np.searchsorted(self.keys, symbols * (self.size + 1) + ranks)

    def _extended(self, query, left, low, high, symbols=None):
        """States moved on by the query's next character to the left, or by `symbols`; without those that match nothing."""
        if symbols is None:
            left = left - 1
            symbols = self.text[self.starts[query] + left]
        low, high = self.lead(symbols, low), self.lead(symbols, high)
        found = low < high
        return query[found], left[found], low[found], high[found]

    def _leading(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct character that stands before an interval, and the interval's number."""
        wide = high - low > self.n_symbols
        ranks, owner = _ranges(low, np.where(wide, low, high))
        first = (self.previous[ranks] < low[owner]) & (self.before[ranks] > 0)
        wide = np.flatnonzero(wide)
        return (np.concatenate([self.before[ranks[first]], np.tile(np.arange(1, self.n_symbols + 1), len(wide))]),
                np.concatenate([owner[first], np.repeat(wide, self.n_symbols)]))

    def _near(self, query: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = self.ends[query] - self.starts[query]
        stop = left - exact
        state = query, left, np.zeros(len(query), np.int64), np.full(len(query), self.n_words)
        ready, changed = [], []
        # The exact part: every query is found there at least once, as a word of the index.
        while len(state[0]):
            done = state[1] == stop
            ready.append([part[done] for part in state])
            stop = stop[~done]
            state = self._extended(*[part[~done] for part in state])
        state = tuple(np.concatenate(parts) for parts in zip(*ready)) if ready else state
        # The other part: at each character, go on without change, or change here and match the rest exactly.
        while len(state[0]):
            query, left, low, high = state
            symbols, owner = self._leading(low, high)
            inserted = query[owner], left[owner], low[owner], high[owner]
            changed.append(self._extended(*inserted, symbols))
            more = left > 0
            query, left, low, high = (part[more] for part in state)
            changed.append((query, left - 1, low, high))
            use = (inserted[1] > 0) & (symbols != self.text[self.starts[inserted[0]] + np.maximum(inserted[1] - 1, 0)])
            changed.append(self._extended(inserted[0][use], inserted[1][use] - 1, inserted[2][use], inserted[3][use], symbols[use]))
            state = self._extended(query, left, low, high)
        state = tuple(np.concatenate(parts) for parts in zip(*changed)) if changed else state
        pairs = []
        while len(state[0]):
            whole = state[1] == 0
            query, _, low, high = (part[whole] for part in state)
            # A delimiter before a match leads to the places of the words that begin there.
            words, owner = _ranges(self.lead(np.zeros_like(low), low), self.lead(np.zeros_like(high), high))
            pairs.append(query[owner] * self.n_words + words)
            state = self._extended(*[part[~whole] for part in state])
        return np.divmod(np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64), max(self.n_words, 1))

    def near_words(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that becomes it by inserting, deleting or replacing one character.

        Both are places in `words`. The last `exact` characters of a query are
        matched as they are; the change lies before them.
        """
        found = [self._near(queries[i:i + QUERIES], exact[i:i + QUERIES]) for i in range(0, len(queries), QUERIES)]
        return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (queries, queries)
