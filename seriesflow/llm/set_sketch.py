"""Set sketches: truncated minima on an exponential scale, one small integer per register.

A register holds how far the smallest of many exponential draws lies below 1,
counted in powers of a base close to 1. Sketches of two sets merge into that of
their union by taking the greater value of each register. Equal registers
become likelier with the overlap of the sets, so bands of them find similar
sets, and the numbers of equal, greater and smaller registers give an estimate
of the Jaccard similarity by maximum likelihood.
"""

from __future__ import annotations

import numpy as np

from seriesflow.llm.word_arrays import scrambled

REGISTERS = 128
BASE = 1.001
RATE = 20.0
LARGEST = (1 << 16) - 2


def register_seeds(registers: int = REGISTERS) -> np.ndarray:
    return scrambled(np.arange(1, registers + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def sketch_sets(elements: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Registers of each set: `elements` are 64-bit hashes, set i begins at starts[i]; no set is empty.

    The smallest draw of a register belongs to the smallest hash, so only that one is put on the scale.
    """
    out = np.empty((len(starts), len(seeds)), np.uint16)
    for column, seed in enumerate(seeds):
        mixed = (elements ^ seed) * np.uint64(0x9FB21C651E98DF25)
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum.reduceat(mixed, starts)
        draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        out[:, column] = np.clip(1 - np.ceil(np.log(draw) / np.log(BASE)) + 0, 0, LARGEST + 1)
    return out


def estimated_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketched sets of known size, by maximum likelihood over a grid.

    With shares u and v of the two sizes, a register is greater on the left
    with probability p(u - v J), on the right with p(v - u J), else equal.
    """
    above = (left > right).sum(axis=1)[:, None]
    below = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    share = (left_size / (left_size + right_size))[:, None]
    grid = np.linspace(0.0, 1.0, 201)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    likelihood = (above * np.log(np.maximum(more, 1e-12)) + below * np.log(np.maximum(less, 1e-12))
                  + equal * np.log(np.maximum(1 - more - less, 1e-12)))
    possible = grid <= np.minimum(share, 1 - share) / np.maximum(share, 1 - share) + 1e-9
    return grid[0][np.argmax(np.where(possible, likelihood, -np.inf), axis=1)]
