"""Remove passages of words that already occurred earlier in the corpus.

Each shard of candidate passages gets a compressed index (see word_index).
All passages of the shard are streamed through it from their ends: a backward
search finds the last window, each further word in front extends the match,
and the match is cut back to the window's length. The earliest occurrence of
every match tells whether the window repeats something before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seriesflow.llm.inputs import read_table
from seriesflow.llm.shared_windows import (
    CHUNK_CHARS, FREQUENT, SymbolBlock, chunk_count, covered_symbols, ordered_chunk, repeated_windows)
from seriesflow.llm.word_arrays import UNBROKEN, WordReader, text_bytes
from seriesflow.llm.word_index import WordIndex

WINDOW_WORDS = 20
ANCHOR_WORDS = 4
KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def word_blocks(text: pa.Array) -> Iterator[SymbolBlock]:
    for block in WordReader(UNBROKEN).blocks(text):
        yield SymbolBlock(block.first, block.last, block.codes, block.codes, block.row_words)


def earlier_words(codes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """For the window at each word of some passages, whether it also starts earlier in them."""
    names, symbols = np.unique(codes, return_inverse=True)
    sizes, passages = np.diff(bounds), len(bounds) - 1
    place = np.arange(len(codes)) + np.repeat(np.arange(passages), sizes)
    text = np.zeros(len(codes) + passages, np.int64)
    text[place] = symbols + 1
    index = WordIndex(text, window)
    at = bounds[1:] + np.arange(passages) - window
    first, end = index.find(text[at[:, None] + np.arange(window)])
    repeated = np.zeros(len(codes), dtype=bool)
    passage, left = np.arange(passages), sizes - window
    while True:
        block = np.searchsorted(index.block_starts, first, "right") - 1
        repeated[at - passage] = index.earliest[block] < at
        more = np.flatnonzero(left > 0)
        if not len(more):
            return repeated
        passage, at, left, block = passage[more], at[more] - 1, left[more] - 1, block[more]
        first, end = index.extend(index.block_starts[block], index.block_starts[block + 1], text[at])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, with_text: bool = True,
                             chunk_chars: int = CHUNK_CHARS, often: int = FREQUENT) -> DataFrame:
    """Documents without the words of any window that also starts earlier.

    Earlier means a smaller doc_id, or an earlier word of the same document;
    rows with one doc_id count in order of their text, null ids last. Returns
    doc_id, n_words, n_removed, kept_sha256 and kept: the remaining words with
    single spaces (null without `with_text`). Null texts have no words.
    `chunk_chars` and `often` bound what one task holds and do not change the result.
    """
    dealt, repeats = repeated_windows(docs, lambda: word_blocks, earlier_words, window, ANCHOR_WORDS,
                                      chunk_count(docs, chunk_chars), often)

    def remove(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        _, text, table = ordered_chunk(table)
        mark = covered_symbols(found, table.num_rows)
        data, _ = text_bytes(text)
        out = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept": []}
        for block in WordReader(UNBROKEN).blocks(text):
            gone = mark(block.first, block.last, block.row_words)
            starts, ends = block.starts[~gone], block.ends[~gone]
            kept_before = np.concatenate([[0], np.cumsum(~gone)])[block.row_words]
            # Each kept word with one byte behind it, which becomes the space; a text's last space is cut off.
            size = ends - starts + 1
            stop = np.cumsum(size)
            place = np.arange(int(stop[-1]) if len(stop) else 0) - np.repeat(stop - size - starts, size) + block.base
            joined = data[np.minimum(place, len(data) - 1)]
            joined[stop - 1] = 32
            edge = np.concatenate([[0], stop])[kept_before]
            for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                rest = joined[a:max(a, b - 1)].tobytes()
                out["kept_sha256"].append(hashlib.sha256(rest).hexdigest())
                out["kept"].append(rest.decode("utf-8") if with_text else None)
            words, kept = np.diff(block.row_words), np.diff(kept_before)
            out["n_words"] += words.tolist()
            out["n_removed"] += (words - kept).tolist()
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(out["n_words"], pa.int64()),
                         "n_removed": pa.array(out["n_removed"], pa.int64()),
                         "kept_sha256": pa.array(out["kept_sha256"], pa.string()), "kept": pa.array(out["kept"], pa.string())})

    return dealt.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(remove, KEPT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each row of `documents` without passages of 20 or more words seen before."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False).drop("kept")
