"""Pack tokenised documents into training sequences of equal length with little padding.

Documents longer than a sequence are first cut into full windows. What
remains is placed by best fit, longest pieces first: a segment tree over the
remaining capacities finds the open sequence that a piece fills most tightly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import keyed_text, read_table, stored
from seriesflow.llm.word_arrays import UNBROKEN, WordReader, text_bytes

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Pieces and tokens placed by one task; each group leaves at most a few sequences part-filled.
GROUP_PIECES = 100_000
GROUP_TOKENS = 32_000_000
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


class WordTokenizer:
    """Token ids of whole texts, tokenising each distinct word once.

    This is exact for tokenizers that drop white space and join no tokens
    across it, nor across the end of a word before a punctuation mark.
    `tokenizer_json` is the tokenizer file's content. New words are tokenised
    together, with the special token `divider` between them.
    """

    divider = "<|startoftext|>"

    def __init__(self, tokenizer_json: str, most_kept: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.reader = WordReader(UNBROKEN, split_marks=True)
        self.divider_id = self.tokenizer.token_to_id(self.divider)
        self.most_kept = most_kept
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        plain = [w if self.divider not in w else "" for w in words]
        found = np.concatenate([self._ids(self.divider.join(["", *plain[i:i + 1000]])) for i in range(0, len(plain), 1000)])
        divides = found == self.divider_id
        count = np.diff(np.flatnonzero(np.append(divides, True))) - 1
        flat = found[~divides]
        if any(a != b for a, b in zip(plain, words)):
            whole = [self._ids(w) for w in words]
            count, flat = np.array([len(ids) for ids in whole]), np.concatenate(whole)
        first = len(self.ids) + np.cumsum(count) - count
        order = np.argsort(np.concatenate([self.codes, codes]))
        self.codes = np.concatenate([self.codes, codes])[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.ids = np.concatenate([self.ids, flat])

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each row, in order."""
        data, _ = text_bytes(column)
        for block in self.reader.blocks(column, 1 << 20):
            codes, index, inverse = np.unique(block.codes, return_index=True, return_inverse=True)
            if len(self.codes) > self.most_kept:
                self._forget()
            new = index[~np.isin(codes, self.codes, assume_unique=True)]
            if len(new):
                self._learn(block.codes[new], [
                    data[block.base + a: block.base + b].tobytes().decode("utf-8", "replace")
                    for a, b in zip(block.starts[new].tolist(), block.ends[new].tolist())])
            at = np.searchsorted(self.codes, codes)
            first, count = self.first[at][inverse], self.count[at][inverse]
            ends = np.cumsum(count)
            flat = self.ids[np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - count - first, count)]
            bounds = np.concatenate([[0], ends])[block.row_words]
            for row in range(block.last - block.first):
                yield flat[bounds[row]:bounds[row + 1]]


def cut_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS,
                  end: int = END_OF_DOCUMENT, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most `length` tokens of every document, each document closed by the id `end`.

    A null or empty text is one piece that holds only the end. `ids` is null
    unless `keep_ids` is set; `ids_crc32` is the checksum of the ids as
    little-endian 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        closing = np.array([end], np.int32)
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), tokenizer.texts(batch.column(1))):
                ids = np.concatenate([ids, closing]).astype("<i4")
                for start in range(0, len(ids), length):
                    part = ids[start:start + length]
                    rows.append((key, start, len(part), zlib.crc32(part.tobytes()), len(ids), part if keep_ids else None))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.list_(pa.int32()))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return keyed_text(docs).mapInArrow(pieces, PIECE_SCHEMA)


class TightestFit:
    """Open sequences by remaining capacity; a segment tree over the capacities finds the tightest one."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        if room:
            self.stacks[room].append(sequence)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The sequence with the least room that is at least `need`, and that room."""
        node = need + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.stacks[room].pop()


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, by best fit from the longest piece to the shortest."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, used = TightestFit(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = rooms.take(need)
        if found is None:
            found = capacity, used
            used += 1
        room, target = found
        sequence[i], offset[i] = target, capacity - room
        rooms.put(room - need, target)
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: each sequence is filled without gaps from offset 0.

    Pieces are dealt at random to groups that are packed apart, so no task
    grows with the table; sequence ids are unique but not consecutive.
    """
    # Stored with their numbers, so that these stay the same when a task is repeated.
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()))
    size = pieces.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    groups = 1 + max(size["pieces"] // GROUP_PIECES, size["tokens"] // GROUP_TOKENS)

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece", ignore_index=True)
        sequence, offset = place_pieces(rows["length"].to_numpy(), length)
        return pd.DataFrame({"piece": rows["piece"], "sequence_id": sequence + (int(group[0]) << 32), "offset": offset})

    # Only lengths are grouped; the tokens join their places afterwards.
    dealt = pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("dealt"))
    places = dealt.groupBy("dealt").applyInPandas(pack, "piece long, sequence_id long, offset long")
    return pieces.join(places, "piece").drop("piece")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per training sequence with its ids in order, from packed pieces that kept theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return pack_pieces(cut_documents(docs, tokenizer_json, keep_ids=False).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of `documents` with the word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
