"""Encode and decode texts with a SentencePiece model, segmenting each distinct chunk once.

A chunk is a run of blanks with the characters up to the next blank. Where no
piece of the model goes on past the start of a chunk, a text's ids are its
chunks' ids in a row. So each task keeps a table of the chunks it has met: it
segments new ones, and puts the ids of all chunks in place by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import hex_sha256, keyed_text, read_table
from seriesflow.llm.word_arrays import row_blocks, text_bytes

MARK = "▁"
BLOCK_BYTES = 1 << 23
# Chunks that a task remembers from one block to the next; beyond that it starts a new table.
KNOWN_CHUNKS = 200_000
# Texts decoded before they are passed on.
DECODED_ROWS = 500


def load_model(content: bytes):
    """The processor of a model file's content; refuses models whose pieces may reach into the next chunk."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(MARK in piece.lstrip(MARK) for piece in pieces) or model.encode(" a  b ") != model.encode(f"{MARK}a{MARK} b "):
        raise ValueError("pieces of this model cross the start of a word, or it changes blanks")
    return model


def _chunk_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where chunks begin in the bytes of some texts, whose own starts are `edges`."""
    blank = data == 0x20
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[edges] = True
    return np.flatnonzero(opens)


class ChunkTable:
    """The ids of every chunk met so far."""

    def __init__(self, content: bytes, most_known: int = KNOWN_CHUNKS):
        self.model = load_model(content)
        self.most_known = most_known
        self.ids: dict[str, bytes] = {}

    def of(self, chunks: list[str]) -> pa.Array:
        """For each chunk its ids, as little-endian 32-bit integers. Every chunk begins with a blank."""
        if len(self.ids) > self.most_known:
            self.ids = {}
        new = [chunk for chunk in chunks if chunk not in self.ids]
        # The model puts a blank before every text, so a chunk is given to it without its first one.
        for chunk, found in zip(new, self.model.encode([chunk[1:] for chunk in new], num_threads=1)):
            self.ids[chunk] = np.array(found or [self.model.piece_to_id(MARK)], "<i4").tobytes()
        return pa.array([self.ids[chunk] for chunk in chunks], pa.large_binary())


def encode_texts(docs: DataFrame, content: bytes, block_bytes: int = BLOCK_BYTES, most_known: int = KNOWN_CHUNKS) -> DataFrame:
    """doc_id and `ids`, the ids that the model (a file's `content`) gives the whole text, without begin or end ids.

    Null and empty texts have no ids. Each row is encoded, repeated ones and
    those with a null or repeated doc_id too. A text longer than a block is a
    block of its own, and a text without blanks is one chunk.
    """
    load_model(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(content, most_known)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in row_blocks(offsets, block_bytes):
                part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                starts = _chunk_starts(part, bounds[:-1][bounds[:-1] < bounds[1:]])
                chunks = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.append(starts, len(part))), pa.py_buffer(part)).dictionary_encode()
                found = table.of(chunks.dictionary.to_pylist()).take(chunks.indices)
                ends = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] // 4 if len(found) else np.zeros(1, np.int64)
                ids = np.frombuffer(found.buffers()[2], "<i4", int(ends[-1])) if len(found) else np.zeros(0, np.int32)
                rows = pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, bounds)], pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), rows], names=["doc_id", "ids"])

    # Every text that is not empty is encoded with a blank before it, and the mark itself as a blank.
    marked = F.when(F.col("text") != "", F.concat(F.lit(" "), F.replace("text", F.lit(MARK), F.lit(" ")))).otherwise("")
    return keyed_text(docs).withColumn("text", marked).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, content: bytes) -> DataFrame:
    """`encoded` (doc_id, ids) with the text that the model makes of the ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = part.column("ids").flatten().to_numpy()
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part.column("ids")), 0)).tolist()
                texts = [model.decode(ids[a:b].tolist()) if a < b else "" for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all `documents` with the piece model in the folder that TOKENIZER_DIR names; digests of both."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), content), content)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        hex_sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_sha256(F.col("text")).alias("decoded_sha256"))
