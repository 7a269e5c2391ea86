"""A run-length compressed Burrows-Wheeler index over the byte windows of repetitive texts.

Rows are sorted by the window that starts at each text position; positions with
the same window form a block. The order within a block is free, so its rows are
grouped by the byte before them, which leaves one run per block and byte. Only
runs are stored: their byte, where stepping back leads, and, sampled at the end
of each block's runs, the earliest text position of the window.
"""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    value = np.zeros(len(at), np.uint64)
    for step in range(8):
        value = (value << np.uint64(8)) | text[at + step]
    return value


def text_order(text: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Rank of each position by the bytes of its window, for windows that all differ.

    Eight bytes are compared at a time, and only among positions that still tie.
    """
    rank = np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for offset in [*range(0, window - 8, 8), window - 8]:
        key = _eight_bytes(text, at[tied] + offset)
        order = np.lexsort((key, rank[tied])) if offset else np.argsort(key)
        tied, key = tied[order], key[order]
        group = rank[tied]
        head = np.ones(len(tied), dtype=bool)
        head[1:] = group[1:] != group[:-1]
        new = head.copy()
        new[1:] |= key[1:] != key[:-1]
        index = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(head, index, 0))
        rank[tied] = group + np.maximum.accumulate(np.where(new, index, 0)) - group_start
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    return rank


class RunLengthIndex:
    """Index of all windows of some passages; `windows` has where they start, `hashes` tells equal ones.

    `followed` marks windows that have a next one in their passage, and
    `before` is the byte in front of each window, or 256 at a passage's start.
    """

    def __init__(self, text: np.ndarray, windows: np.ndarray, hashes: np.ndarray, before: np.ndarray,
                 followed: np.ndarray, window: int):
        order = np.argsort(hashes)
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        earliest = np.minimum.reduceat(windows[order], np.flatnonzero(new))
        rank = text_order(text, earliest, window)
        self.block_of = np.empty(len(order), np.int64)
        self.block_of[order] = rank[np.cumsum(new) - 1]
        self.earliest = np.empty(len(rank), np.int64)
        self.earliest[rank] = earliest
        # Runs by byte, then block: each leads to the rows that start with its byte, in the same order.
        stepping = before < 256
        self.blocks = len(rank)
        self.runs, sizes = np.unique(before[stepping] * self.blocks + self.block_of[stepping], return_counts=True)
        ends = np.cumsum(np.bincount(self.block_of[followed], minlength=self.blocks))
        self.back = np.searchsorted(ends, np.cumsum(sizes) - sizes, "right")

    def step_back(self, block: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The block of the window that starts one byte earlier, for windows that follow `byte` somewhere."""
        return self.back[np.searchsorted(self.runs, byte * self.blocks + block)]
