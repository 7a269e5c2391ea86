"""Find and remove passages of benchmark items in training documents.

Each batch of documents is a shard with its own compressed index; the word
windows of the benchmark are searched in it backwards, occurrences are located
from sampled positions, and overlapping ones merge into spans to remove. Words
that no window can cover are left out of the index beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import hex_sha256, keyed_text, read_table
from seriesflow.llm.word_arrays import ALPHANUMERIC, LOWER_CASE, WordReader, text_bytes
from seriesflow.llm.word_index import WordIndex

WINDOW_WORDS = 10
# Benchmark text that is searched in one pass over the documents; more text takes more passes.
PASS_CHARS = 32_000_000


@dataclass
class Windows:
    """Distinct word windows of some benchmark items, as rows of vocabulary numbers padded with 0 on the left."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    names: list[str]
    pairs: np.ndarray
    singles: np.ndarray


def benchmark_windows(names: list[str], texts: list[str], window: int = WINDOW_WORDS) -> Windows:
    """All windows of `window` consecutive words; an item with fewer words is one window, without words none."""
    rows, owners = [], []
    for block in WordReader(ALPHANUMERIC, LOWER_CASE).blocks(pa.array(texts, pa.string())):
        for row in range(block.last - block.first):
            words = block.codes[block.row_words[row]:block.row_words[row + 1]]
            for start in range(max(len(words) - window + 1, min(len(words), 1))):
                rows.append(words[start:start + window])
                owners.append(block.first + row)
    vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
    table = np.zeros((len(rows), window), np.int64)
    for i, words in enumerate(rows):
        table[i, window - len(words):] = np.searchsorted(vocabulary, words) + 1
    patterns, which = np.unique(table, axis=0, return_inverse=True)
    links = np.unique(np.stack([which.ravel(), np.array(owners, np.int64)], axis=1), axis=0) if rows else np.zeros((0, 2), np.int64)
    lengths = (patterns > 0).sum(axis=1)
    size = len(vocabulary) + 1
    both = (patterns[:, :-1] > 0) & (patterns[:, 1:] > 0)
    return Windows(vocabulary, patterns, lengths, np.searchsorted(links[:, 0], np.arange(len(patterns) + 1)), links[:, 1],
                   names, np.unique((patterns[:, :-1] * size + patterns[:, 1:])[both]), np.unique(patterns[lengths == 1, -1]))


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(among, values)
    at[at == len(among)] = 0
    return among[at] == values


def possible_words(symbols: np.ndarray, first_words: np.ndarray, windows: Windows) -> np.ndarray:
    """Words that some window could cover: in a long enough run of known word pairs, or an item of one word."""
    linked = np.zeros(len(symbols) + 1, dtype=bool)
    pair = symbols[:-1] * (len(windows.vocabulary) + 1) + symbols[1:]
    known = np.flatnonzero((symbols[:-1] > 0) & (symbols[1:] > 0))
    linked[known + 1] = member(pair[known], windows.pairs)
    linked[first_words] = False
    starts = np.flatnonzero(~linked)
    sizes = np.diff(starts)
    longer = windows.lengths[windows.lengths > 1]
    return np.repeat(sizes >= (longer.min() if len(longer) else np.inf), sizes) | member(symbols, windows.singles)


def occurrences(symbols: np.ndarray, first_words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Word position and window number of every occurrence in a shard of documents."""
    kept = np.flatnonzero(possible_words(symbols, first_words, windows))
    if not len(kept):
        return kept, kept
    # A separator goes wherever words were left out or a document begins.
    gap = np.ones(len(kept), dtype=bool)
    gap[1:] = (kept[1:] != kept[:-1] + 1) | np.isin(kept[1:], first_words)
    place = np.arange(len(kept)) + np.cumsum(gap)
    text = np.zeros(place[-1] + 1, np.int64)
    text[place] = symbols[kept]
    word_at = np.zeros(len(text) + 1, np.int64)
    word_at[place] = kept
    index = WordIndex(text)
    present = np.flatnonzero((windows.patterns <= text.max()).all(axis=1))
    first, end = index.find(windows.patterns[present])
    count = np.maximum(end - first, 0)
    ends = np.cumsum(count)
    rows = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - count - first, count)
    return word_at[index.locate(rows)], np.repeat(present, count)


def _lists(values: np.ndarray | list, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append([0], np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def _search_pass(docs: DataFrame, windows: Windows, cleaned: bool) -> DataFrame:
    """Add the occurrences of some windows to those that earlier passes have found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC, LOWER_CASE)
        for batch in batches:
            if not batch.num_rows:
                continue
            text = batch.column("text")
            symbols, starts, ends, counts = [], [], [], []
            for block in reader.blocks(text):
                found = np.searchsorted(windows.vocabulary, block.codes)
                symbols.append(np.where(member(block.codes, windows.vocabulary), found + 1, 0))
                if cleaned:
                    starts.append(block.starts + block.base)
                    ends.append(block.ends + block.base)
                counts.append(np.diff(block.row_words))
            symbols, counts = np.concatenate(symbols), np.concatenate(counts)
            firsts = np.append([0], np.cumsum(counts))
            words, which = occurrences(symbols, np.unique(firsts), windows)
            cover = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(cover, words, 1)
            np.add.at(cover, words + windows.lengths[which], -1)
            earlier = batch.column("spans")
            pairs = earlier.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
            row = np.repeat(np.arange(batch.num_rows), np.diff(earlier.offsets.to_numpy()) // 2)
            np.add.at(cover, pairs[:, 0] + firsts[row], 1)
            np.add.at(cover, pairs[:, 1] + firsts[row], -1)
            hit = np.cumsum(cover)[:-1] > 0
            # Runs of hit words, cut where documents meet.
            opens, closes = hit.copy(), hit.copy()
            opens[1:] &= ~hit[:-1]
            closes[:-1] &= ~hit[1:]
            edge = firsts[(firsts > 0) & (firsts < len(hit))]
            opens[edge], closes[edge - 1] = hit[edge], hit[edge - 1]
            begin, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            owner = np.searchsorted(firsts, begin, "right") - 1
            spans = np.stack([begin - firsts[owner], stop - firsts[owner]], axis=1).ravel()
            # Items of each document, from the windows that occur in it.
            doc = np.searchsorted(firsts, words, "right") - 1
            seen = np.unique(np.stack([doc, which], axis=1), axis=0)
            size = np.diff(windows.item_starts)[seen[:, 1]]
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - windows.item_starts[seen[:, 1]], size)
            owned = np.unique(np.stack([np.repeat(seen[:, 0], size), windows.items[at]], axis=1), axis=0)
            items = batch.column("items").to_pylist()
            for d, i in owned.tolist():
                items[d] = items[d] + [windows.names[i]]
            if cleaned and len(begin):
                text = _without(text, np.concatenate(starts)[begin], np.concatenate(ends)[stop - 1], owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), text, pa.array(counts, pa.int64()),
                 _lists(spans, 2 * np.bincount(owner, minlength=batch.num_rows), pa.int32()),
                 pa.array(items, pa.list_(pa.string()))], names=["doc_id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(search, docs.schema)


def _without(text: pa.Array, begins: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The texts without some byte ranges; each range begins and ends at a word."""
    data, offsets = text_bytes(text)
    out = text.to_pylist()
    for row in np.unique(rows).tolist():
        mine = rows == row
        edges = [offsets[row], *np.stack([begins[mine], ends[mine]], axis=1).ravel(), offsets[row + 1]]
        out[row] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode("utf-8")
    return pa.array(out, pa.string())


def search_benchmark(docs: DataFrame, benchmark: DataFrame, cleaned: bool = False, key: str = "doc_id") -> DataFrame:
    """Benchmark passages in each document: doc_id, text, n_words, spans and items.

    `spans` lists first and last (exclusive) word of each passage in turn, and
    `items` the benchmark items it comes from. With `cleaned`, `text` comes
    back without the passages, otherwise empty. Null texts have no words; null
    or wordless items match nothing. `key` may be any column, also a struct.
    """
    asked = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.col("text").isNotNull() & F.col("item_id").isNotNull()).distinct()
    chars = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + int(chars) // PASS_CHARS
    found = keyed_text(docs, key).select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr(
        "cast(array() as array<int>) spans"), F.expr("cast(array() as array<string>) items"))
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        windows = benchmark_windows([r["item_id"] for r in rows], [r["text"] for r in rows])
        found = _search_pass(found, windows, cleaned and part == passes - 1)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row of `documents`, how much of it is benchmark text and which items it holds."""
    found = search_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    hit = F.aggregate("spans", F.lit(0), lambda total, edge: edge - total)
    return found.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        hex_sha256(F.array_join(items, ",")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
