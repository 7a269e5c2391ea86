"""Remove byte passages that already occurred earlier in the corpus.

Each shard of candidate passages gets a run-length compressed index (see
run_length_index). The passages are streamed through it backwards, from their
last window to their first; matches are kept at the window's length, and the
sampled earliest position tells whether a match repeats something before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seriesflow.llm.inputs import read_table
from seriesflow.llm.run_length_index import RunLengthIndex
from seriesflow.llm.shared_windows import (
    CHUNK_CHARS, FREQUENT, SymbolBlock, chunk_count, covered_symbols, joined_hash, ordered_chunk, repeated_windows)
from seriesflow.llm.word_arrays import row_blocks, scrambled, text_bytes

WINDOW_BYTES = 100
ANCHOR_BYTES = 24
BLOCK = 1 << 16
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def byte_codes() -> np.ndarray:
    return scrambled(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def byte_blocks(text: pa.Array) -> Iterator[SymbolBlock]:
    data, offsets = text_bytes(text)
    values = byte_codes()
    for first, last in row_blocks(offsets, BLOCK):
        part = data[offsets[first]:offsets[last]]
        yield SymbolBlock(first, last, values[part], part, offsets[first:last + 1] - offsets[first])


def earlier_bytes(text: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """For the window at each byte of some passages, whether it also starts earlier in them."""
    count = np.diff(bounds) - window + 1
    ends = np.cumsum(count)
    windows = np.arange(int(ends[-1])) - np.repeat(ends - count - bounds[:-1], count)
    values = byte_codes()
    hashes = np.empty(len(text), np.uint64)
    for start in range(0, len(text), BLOCK):
        part = joined_hash(values[text[start:start + BLOCK + window - 1]], window)
        hashes[start:start + len(part)] = part
    before = text[windows - 1].astype(np.int64)
    before[ends - count] = 256
    followed = np.ones(len(windows), dtype=bool)
    followed[ends - 1] = False
    index = RunLengthIndex(text, windows, hashes[windows], before, followed, window)
    repeated = np.zeros(len(text), dtype=bool)
    at, left, block = bounds[1:] - window, count - 1, index.block_of[ends - 1]
    while True:
        repeated[at] = index.earliest[block] < at
        more = left > 0
        if not more.any():
            return repeated
        at, left = at[more] - 1, left[more] - 1
        block = index.step_back(block[more], text[at].astype(np.int64))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, with_bytes: bool = True,
                          chunk_chars: int = CHUNK_CHARS, often: int = FREQUENT) -> DataFrame:
    """Documents without the bytes of any window that also starts earlier.

    Earlier means a smaller doc_id, or an earlier byte of the same document;
    rows with one doc_id count in order of their text, null ids last. Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept
    (null without `with_bytes`). A null text is empty. `chunk_chars` and `often`
    bound what one task holds and do not change the result.
    """
    dealt, repeats = repeated_windows(docs, lambda: byte_blocks, earlier_bytes, window, ANCHOR_BYTES,
                                      chunk_count(docs, chunk_chars), often)

    def remove(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        _, text, table = ordered_chunk(table)
        mark = covered_symbols(found, table.num_rows)
        rows = []
        for block in byte_blocks(text):
            gone = mark(block.first, block.last, block.row_starts)
            for a, b in zip(block.row_starts[:-1].tolist(), block.row_starts[1:].tolist()):
                own, part = gone[a:b], block.symbols[a:b]
                removed = int(np.count_nonzero(own))
                rest = part[~own].tobytes() if removed else part.tobytes()
                spans = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if removed else 0
                rows.append((b - a, removed, spans, hashlib.sha256(rest).hexdigest(), rest if with_bytes else None))
        sizes, removed, spans, digests, kept = zip(*rows) if rows else [()] * 5
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept_sha256": pa.array(digests, pa.string()), "kept": pa.array(kept, pa.binary())})

    return dealt.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(remove, KEPT)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each row of `documents` without strings of 100 or more bytes seen before."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), with_bytes=False).drop("kept")
