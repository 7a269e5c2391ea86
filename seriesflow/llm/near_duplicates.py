"""Group documents whose word shingles overlap, from set sketches that are compared in bands.

1. Each document becomes a set of shingles and a sketch of it. Documents with
   one set are one class, known by its smallest id.
2. Classes that agree in any band of registers are candidates. Bands are
   aggregated, not expanded to pairs: each class is tied to the smallest one in
   its bands, and the ties' connected components are families.
3. Within a family, similarities are first estimated from the sketches and then
   confirmed on the full sets. Large families are dealt out as pairs of blocks.
4. The confirmed links' connected components are the groups.

A pair at the threshold shares some band with probability 1 - 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.components import connected_components
from seriesflow.llm.inputs import keyed_text, read_table, stored
from seriesflow.llm.set_sketch import REGISTERS, estimated_similarity, register_seeds, sketch_sets
from seriesflow.llm.shared_windows import joined_hash
from seriesflow.llm.word_arrays import LOWER_CASE, UNBROKEN, WordReader, scrambled

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BAND_REGISTERS = 4
FAMILY_BLOCK = 4000
# An estimate from 128 registers is off by less than this in all but one of ten million cases.
ESTIMATE_MARGIN = 0.2
SKETCH_ROWS = "doc_id long, n_shingles long, content binary, registers binary, bands array<long>"


def shingle_sets(text: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row, A to Z in lower case; all words as one shingle if there are fewer."""
    for block in WordReader(UNBROKEN, LOWER_CASE).blocks(text):
        hashes = joined_hash(block.codes, words)
        for a, b in zip(block.row_words[:-1].tolist(), block.row_words[1:].tolist()):
            if b - a >= words:
                yield np.unique(hashes[a:b - words + 1])
            else:
                yield joined_hash(block.codes[a:b], b - a) if b > a else block.codes[:0]


def sketch_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Size, content hash, sketch registers and band codes of each document's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = register_seeds()
        weights = scrambled(np.arange(1, BAND_REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
        names = scrambled(np.arange(REGISTERS // BAND_REGISTERS, dtype=np.uint64) + np.uint64(77))

        def rows(sets: list[np.ndarray]) -> Iterator[tuple]:
            full = [s for s in sets if len(s)]
            if full:
                starts = np.cumsum([0] + [len(s) for s in full[:-1]])
                registers = sketch_sets(np.concatenate(full), starts, seeds)
                parts = registers.reshape(len(full), -1, BAND_REGISTERS).astype(np.uint64) * weights
                bands = scrambled(parts.sum(axis=2, dtype=np.uint64) + names).view(np.int64)
            at = 0
            for s in sets:
                if len(s):
                    content = np.array([scrambled(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(s)]).tobytes()
                    yield len(s), content, registers[at].tobytes(), bands[at]
                    at += 1
                else:
                    yield 0, None, None, None

        for batch in batches:
            found, waiting, held = [], [], 0
            for s in shingle_sets(batch.column("text"), words):
                waiting.append(s)
                held += len(s)
                if held > 20_000:
                    found += rows(waiting)
                    waiting, held = [], 0
            found += rows(waiting)
            sizes, contents, registers, bands = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "registers", "bands"])

    return keyed_text(docs).mapInArrow(sketch, SKETCH_ROWS)


def family_links(ids: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, percent: int) -> np.ndarray:
    """The first member of the group of each member, where links join sets that are similar enough.

    From each member in turn, all members not yet reached are estimated, and
    likely ones confirmed by counting common shingles.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.full(len(ids), -1)
    for root in range(len(ids)):
        if group[root] >= 0:
            continue
        group[root], queue = root, [root]
        while queue:
            one = queue.pop()
            rest = np.flatnonzero(group < 0)
            small, large = np.minimum(sizes[rest], sizes[one]), np.maximum(sizes[rest], sizes[one])
            rest = rest[100 * small >= percent * large]
            # Most pairs are far apart; equal registers tell that before the likelihood does.
            rest = rest[(registers[rest] == registers[one]).mean(axis=1) >= percent / 100 - 1.5 * ESTIMATE_MARGIN]
            if len(rest):
                estimate = estimated_similarity(registers[rest], np.broadcast_to(registers[one], (len(rest), REGISTERS)),
                                                sizes[rest], np.full(len(rest), sizes[one]))
                rest = rest[estimate >= percent / 100 - ESTIMATE_MARGIN]
            if not len(rest):
                continue
            flat = np.concatenate([sets[i] for i in rest])
            at = np.searchsorted(sets[one], flat)
            at[at == sizes[one]] = 0
            common = np.add.reduceat((sets[one][at] == flat).astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
            linked = rest[100 * common >= percent * (sizes[rest] + sizes[one] - common)]
            group[linked] = root
            queue += linked.tolist()
    return group


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    `component_id` is the smallest id among all documents reachable over links
    of at least `percent` common shingles, and `kept` marks that document.
    Null, empty and blank texts have no shingles and link with nothing. Rows
    with one id belong to one group. A row without an id is kept unless it
    repeats the content of a row that has one.
    """
    sketches = stored(sketch_documents(docs, words))
    classes = stored(sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("class_id")))
    members = sketches.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
    heads = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("other")).where("centre < other")
    ties = banded.join(centres.select("band", "centre"), "band").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    families = stored(connected_components(ties).toDF("doc_id", "family"))

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # A family of several blocks is compared in every pair of them.
    dealt = placed.select("doc_id", "family", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "doc_id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    full = keyed_text(docs).join(dealt, "doc_id").join(heads.select("doc_id", "registers"), "doc_id")

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        ids = rows["doc_id"].to_numpy()
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), words))
        registers = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(ids), -1)
        group = family_links(ids, sets, registers, percent)
        return pd.DataFrame({"a": ids, "b": ids[group]})

    links = full.groupBy("family", "low", "high").applyInPandas(confirm, "a long, b long")
    groups = connected_components(links).toDF("class_id", "found")
    component = F.coalesce("found", "class_id", "doc_id")
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all of `documents`, by shingles of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4)
