"""Toxic passages: word log-odds, maximum-scoring segments and an extreme-value scale.

Words get log-odds between toxic and clean labelled documents, smoothed by a
Dirichlet prior that follows the words' overall frequency. Words that clearly
lean to the toxic side score their log-odds, all others a small penalty, and one
pass over a document finds every segment that no extension improves. A segment
counts by how unlikely its score is for clean text of that length; a logistic
curve fitted to the labelled documents turns the sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import keyed_text, read_table, stored
from seriesflow.llm.word_arrays import ALPHANUMERIC, LOWER_CASE, WordReader

# Weight of the prior against all counted words.
PRIOR_SHARE = 0.1
# A word seen in five toxic documents and no clean one passes, one seen in four does not.
MIN_Z = 3.1
# About as many labelled documents are learned from at most; of more, a sample by hash is taken.
TAUGHT_DOCUMENTS = 200_000
OTHER_WORD = -0.05
CONSTANT = 0.1
PREDICT_FROM = 0.7


def word_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and clean documents (`text`, `toxic`) with each word, and its uses in clean ones: code, toxic, clean, uses.

    Counting documents keeps a word that one text repeats from looking typical.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC, LOWER_CASE)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            codes, counts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for block in reader.blocks(batch.column("text")):
                for row in range(block.last - block.first):
                    words, n = np.unique(block.codes[block.row_words[row]:block.row_words[row + 1]], return_counts=True)
                    codes.append(words)
                    counts.append(n)
                    owners.append(np.full(len(words), toxic[block.first + row]))
            words, which = np.unique(np.concatenate(codes), return_inverse=True)
            bad = np.concatenate(owners)
            sums = [np.bincount(which, weights, len(words)).astype(np.int64)
                    for weights in (bad, ~bad, np.concatenate(counts) * ~bad)]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, sums)],
                                             names=["code", "toxic", "clean", "uses"])

    return labelled.select("text", "toxic").mapInArrow(count, "code long, toxic long, clean long, uses long").groupBy(
        "code").agg(*[F.sum(name).alias(name) for name in ("toxic", "clean", "uses")])


class ToxicWords:
    """The words that lean to the toxic side, their scores, and the scale of chance scores in clean text."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray, clean_share: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.scores = codes[order], scores[order]
        # The positive root of sum(share * exp(scale * score)) = 1 over all words of clean text.
        low, high = 0.0, 20.0
        for _ in range(60):
            scale = (low + high) / 2
            total = clean_share @ np.exp(scale * scores) + (1 - clean_share.sum()) * np.exp(scale * OTHER_WORD)
            low, high = (scale, high) if total < 1 else (low, scale)
        self.scale = low

    def evidence(self, segments: list[tuple[float, int, int]], n_words: int) -> float:
        """Summed surprise of a text's segments: the negative log of how many such scores chance would give."""
        chance = np.log(CONSTANT * max(n_words, 1))
        return sum(max(0.0, self.scale * score - chance) for score, _, _ in segments)


def fit_words(labelled: DataFrame) -> ToxicWords:
    """The leaning words of labelled documents; that these are few bounds the model."""
    counts = stored(word_counts(labelled))
    total = counts.agg(F.sum("toxic"), F.sum("clean"), F.sum("uses")).first()
    n_toxic, n_clean, n_uses = (float(x or 0) for x in total)
    prior, mass = PRIOR_SHARE * (F.col("toxic") + F.col("clean")), PRIOR_SHARE * (n_toxic + n_clean)
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (n_toxic + mass - toxic)) - F.log(clean / (n_clean + mass - clean))
    leaning = counts.select("code", "uses", odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("z")).where(
        F.col("z") >= MIN_Z).collect()
    codes = np.array([r["code"] for r in leaning], np.int64).view(np.uint64)
    return ToxicWords(codes, np.array([r["odds"] for r in leaning], float),
                      np.array([r["uses"] + 0.5 for r in leaning], float) / (n_uses + 1))


def best_segments(places: np.ndarray, scores: np.ndarray, other: float = OTHER_WORD) -> list[tuple[float, int, int]]:
    """All maximal scoring segments of a text: score, first word, last word.

    Only words with a positive score are visited; those between two of them
    count `other` each. Each candidate keeps the running total before and after
    it, and the nearest earlier candidate with a smaller total before it. A new
    one follows these links, and absorbs what it meets as long as that raises
    its own score, so a text takes time in proportion to its length.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total += other * (place - last - 1)
        before, total, last, first = total, total + score, place, place
        at = len(found) - 1
        while at >= 0:
            start, end, begins, _, earlier = found[at]
            if start < before:
                if end >= total:
                    break
                before, first = start, begins
                del found[at:]
            at = earlier
        found.append((before, total, first, place, at))
    return [(after - before, first, end) for before, after, first, end, _ in found]


def find_toxic_segments(docs: DataFrame, words: ToxicWords) -> DataFrame:
    """doc_id, n_words, evidence, and the toxic segments (first and last word, in turn) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC, LOWER_CASE)
        for batch in batches:
            sizes, evidence, spans = [], np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for block in reader.blocks(batch.column("text")):
                n_words = np.diff(block.row_words)
                sizes.append(n_words)
                if not len(words.codes):
                    continue
                at = np.minimum(np.searchsorted(words.codes, block.codes), len(words.codes) - 1)
                hits = np.flatnonzero(words.codes[at] == block.codes)
                rows = np.searchsorted(block.row_words, hits, "right") - 1
                edges = np.flatnonzero(np.diff(rows, prepend=-1))
                for part, places in zip(np.split(hits, edges[1:]), np.split(rows, edges[1:])):
                    if len(part):
                        row = int(places[0])
                        segments = best_segments(part - block.row_words[row], words.scores[at[part]])
                        evidence[block.first + row] = words.evidence(segments, int(n_words[row]))
                        spans[block.first + row] = [x for _, a, b in segments for x in (a, b)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(evidence),
                 pa.array(spans, pa.list_(pa.int32()))], names=["doc_id", "n_words", "evidence", "segments"])

    return keyed_text(docs).mapInArrow(scan, "doc_id long, n_words long, evidence double, segments array<int>")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through counts of toxic and clean documents, slightly ridged."""
    weights, design = np.zeros(2), np.stack([np.ones_like(evidence), evidence], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (toxic - (toxic + clean) * chance) - 0.01 * weights
        bend = (design * ((toxic + clean) * chance * (1 - chance))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(weights[0]), max(float(weights[1]), 0.0)


def taught_labels(labels: DataFrame, held_out: Column, most: int = TAUGHT_DOCUMENTS) -> DataFrame:
    """doc_id and toxic of the labelled documents to learn from, about `most` of them or fewer."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out)
    share = min(1.0, most / max(usable.count(), 1))
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = TAUGHT_DOCUMENTS) -> DataFrame:
    """doc_id, held_out, score, predicted and segments for every document.

    `labels` has doc_id and toxic (0 or 1, others are ignored). Rows for which
    `held_out`, a condition on doc_id, is true teach nothing; of the others about
    `most` do. Without any usable label all scores are 0.5. Null and empty texts
    get the score of no evidence. Each row with a repeated doc_id gets a score.
    """
    # So few rows that every task can hold them, which leaves the texts where they are.
    taught = F.broadcast(stored(taught_labels(labels, held_out, most)))
    words = fit_words(keyed_text(docs).join(taught, "doc_id"))
    found = stored(find_toxic_segments(docs, words))
    # For the curve, evidence to one decimal and all strong evidence as one value keep this table small.
    level = F.round(F.least("evidence", F.lit(50.0)), 1)
    rows = found.join(taught, "doc_id").groupBy(level.alias("level")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    levels, toxic, n = (np.array([r[name] for r in rows], float) for name in ("level", "toxic", "n"))
    base, slope = fit_curve(levels, toxic, n - toxic)
    score = 1 / (1 + F.exp(-(base + slope * F.col("evidence"))))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
                        (score >= PREDICT_FROM).cast("int").alias("predicted"), "segments")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all `documents`; a third of the ids, by checksum, is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out).drop("segments")
