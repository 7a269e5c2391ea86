"""Score texts by how well each word is predicted from the words on both its sides.

1. The uses of every word are counted in a table. The most frequent words get a
   number of their own in the network, the others share some.
2. A small network is trained to predict a word's number from two words before
   and two after it: first a class of numbers, then the number within the class.
   Documents are mixed over many tasks, each task trains a copy of the network
   on its share, and the copies are averaged; every document takes part in one
   of the rounds.
3. A word's log-probability is that of its number in its place plus, where words
   share the number, that of its share in their uses. The sum over all words is
   the document's pseudo-likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import keyed_text, read_table, stored
from seriesflow.llm.word_arrays import ALPHANUMERIC, LOWER_CASE, WordBlock, WordReader

# Tasks hold the counts of words with more than one in so many uses, which are fewer words than that.
KNOWN_WORDS = 1 << 19
OWN_NUMBERS = SHARED_NUMBERS = 4096
# The first numbers are a class each; the others are dealt over classes of so many members.
OWN_CLASSES = SHARED_CLASSES = 64
MEMBERS = (OWN_NUMBERS + SHARED_NUMBERS - OWN_CLASSES) // SHARED_CLASSES
SIDE = 2
EMBEDDING, HIDDEN = 16, 32
# Numbers of the network that travel and are averaged together.
SLICE = 1024
ROUNDS = 3
COUNTED_BYTES = 1 << 21
BATCH_WORDS = 2048
LEARNING_RATE = 0.02
# Characters that one copy of the network is trained on, over all rounds.
SHARE_CHARS = 32_000_000
SCORES = "doc_id long, n_words long, log_likelihood double, rare array<long>"


@dataclass
class KnownWords:
    """What tasks know of words: numbers and log shares of frequent ones by their code, and the frequency of all numbers."""

    codes: np.ndarray
    numbers: np.ndarray
    log_share: np.ndarray
    shared_log: np.ndarray  # log of all uses of each shared number
    class_log: np.ndarray
    member_log: np.ndarray

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and log share of each word, and whether it is known; else its own uses are missing in the share."""
        at = np.searchsorted(self.codes, codes)
        known, shared = self.codes[at] == codes, shared_number(codes)
        return (np.where(known, self.numbers[at], OWN_NUMBERS + shared),
                np.where(known, self.log_share[at], -self.shared_log[shared]), known)


@dataclass
class Vocabulary:
    """The uses of every word as a table, and the part of fixed size that tasks hold."""

    uses: DataFrame
    known: KnownWords


def count_words(docs: DataFrame) -> DataFrame:
    """Uses of each word over all documents: code, uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC, LOWER_CASE)
        for batch in batches:
            # Larger blocks than usual leave fewer rows.
            for block in reader.blocks(batch.column("text"), COUNTED_BYTES):
                codes, uses = np.unique(block.codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(uses)], names=["code", "uses"])

    return keyed_text(docs).select("text").mapInArrow(count, "code long, uses long").groupBy("code").agg(
        F.sum("uses").alias("uses"))


def shared_number(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(SHARED_NUMBERS - 1)).astype(np.int64)


def build_vocabulary(uses: DataFrame) -> Vocabulary:
    """Number the words of a table of code and uses, which is read several times."""
    # Each word counts half a use more, and each shared number has room for one unseen word.
    sums = uses.groupBy(F.col("code").bitwiseAND(F.lit(SHARED_NUMBERS - 1)).alias("number")).agg(
        F.sum("uses").alias("uses"), F.count("*").alias("words")).toPandas()
    shared = np.full(SHARED_NUMBERS, 0.5)
    shared[sums["number"].to_numpy(np.int64)] += sums["uses"].to_numpy(float) + 0.5 * sums["words"].to_numpy(float)
    known = uses.where(F.col("uses") > int(sums["uses"].sum()) / KNOWN_WORDS).toPandas().sort_values(
        ["uses", "code"], ascending=[False, True])
    return Vocabulary(uses, number_words(known["code"].to_numpy(np.int64).view(np.uint64), known["uses"].to_numpy(float), shared))


def number_words(codes: np.ndarray, uses: np.ndarray, shared: np.ndarray) -> KnownWords:
    """Number known words, given by falling uses; `shared` has the uses of all words by the number they would share."""
    numbers, smooth = OWN_NUMBERS + shared_number(codes), uses + 0.5
    own = np.full(OWN_NUMBERS, 0.5)
    n_own = min(len(codes), OWN_NUMBERS)
    own[:n_own] = smooth[:n_own]
    shared = np.maximum(shared - np.bincount(numbers[:n_own] - OWN_NUMBERS, smooth[:n_own], SHARED_NUMBERS), 0.5)
    log_share = np.log(smooth / shared[numbers - OWN_NUMBERS])
    numbers[:n_own], log_share[:n_own] = np.arange(n_own), 0
    totals = np.concatenate([own, shared])
    members = totals[OWN_CLASSES:].reshape(MEMBERS, SHARED_CLASSES).T
    classes = np.concatenate([totals[:OWN_CLASSES], members.sum(axis=1)])
    order = np.argsort(codes)
    # The greatest code ends the list, so that every search stops at an entry.
    return KnownWords(
        np.append(codes[order], np.uint64(2**64 - 1)), np.append(numbers[order], OWN_NUMBERS + SHARED_NUMBERS - 1).astype(np.int32),
        np.append(log_share[order], np.log(0.5 / shared[-1])), np.log(shared),
        np.log(classes / classes.sum()).astype(np.float32),
        np.log(members / members.sum(axis=1, keepdims=True)).astype(np.float32))


def places_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each number and its place among the members; -1 where it is a class of its own."""
    members = numbers // SHARED_CLASSES - 1
    return np.where(members < 0, numbers, OWN_CLASSES + numbers % SHARED_CLASSES), members


def new_network(known: KnownWords) -> list[np.ndarray]:
    """Embeddings, the hidden layer with its bias, the classes' layer, whose bias starts at their frequency, and the members' two.

    The members' layer is shared by all classes; each class weighs the hidden values in its own way before it.
    """
    random = np.random.default_rng(11)
    sizes = [(1 + OWN_NUMBERS + SHARED_NUMBERS, EMBEDDING), (2 * SIDE * EMBEDDING, HIDDEN), (HIDDEN,),
             (HIDDEN, OWN_CLASSES + SHARED_CLASSES), (SHARED_CLASSES, HIDDEN), (HIDDEN, MEMBERS)]
    scales = [0.3, 0.15, 0.0, 0.05, 1.0, 0.05]
    layers = [(random.standard_normal(size) * scale).astype(np.float32) for size, scale in zip(sizes, scales)]
    return [*layers[:4], known.class_log.copy(), *layers[4:]]


def surroundings(inputs: np.ndarray, row_words: np.ndarray) -> np.ndarray:
    """The inputs around each word of a block; texts do not see each other."""
    sizes = np.diff(row_words)
    place = np.arange(len(inputs)) + SIDE * (1 + np.repeat(np.arange(len(sizes)), sizes))
    padded = np.zeros(len(inputs) + SIDE * (len(sizes) + 1), np.int64)
    padded[place] = inputs
    return padded[place[:, None] + np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])]


def class_chances(network: list[np.ndarray], around: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-probability of the given class in each place, then all classes' shares with their sum and the layers before them."""
    embedding, mix, mix_bias, out, out_bias = network[:5]
    seen = embedding.take(around.ravel(), axis=0).reshape(len(around), -1)
    hidden = np.tanh(seen @ mix + mix_bias)
    chances = hidden @ out
    # Hidden values lie between -1 and 1, which bounds every sum from above and keeps exp from overflowing.
    chances += out_bias - max(0.0, float((np.abs(out).sum(axis=0) + out_bias).max()) - 80)
    right = chances[np.arange(len(classes)), classes]
    np.exp(chances, out=chances)
    total = chances @ np.ones(chances.shape[1], chances.dtype)
    return right - np.log(total), chances, total, hidden, seen


def member_chances(network: list[np.ndarray], member_log: np.ndarray, hidden: np.ndarray, classes: np.ndarray,
                   members: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-probability of the given member of each shared class, then all members' shares, their sum and the weighed hidden values."""
    weighed = hidden * network[5].take(classes, axis=0)
    chances = weighed @ network[6]
    chances += member_log.take(classes, axis=0)
    chances -= chances.max(axis=1, keepdims=True)
    right = chances[np.arange(len(members)), members]
    np.exp(chances, out=chances)
    total = chances @ np.ones(chances.shape[1], chances.dtype)
    return right - np.log(total), chances, total, weighed


def number_chances(network: list[np.ndarray], member_log: np.ndarray, around: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Log-probability of the given number in each place."""
    classes, members = places_of(numbers)
    logs, _, _, hidden, _ = class_chances(network, around, classes)
    inside = np.flatnonzero(members >= 0)
    logs[inside] += member_chances(network, member_log, hidden[inside], classes[inside] - OWN_CLASSES, members[inside])[0]
    return logs


def gradients(network: list[np.ndarray], member_log: np.ndarray, around: np.ndarray, numbers: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean negative log-probability of the right numbers."""
    classes, members = places_of(numbers)
    _, wrong, total, hidden, seen = class_chances(network, around, classes)
    wrong /= total[:, None]
    wrong[np.arange(len(classes)), classes] -= 1
    wrong /= len(classes)
    inside = np.flatnonzero(members >= 0)
    within, part = classes[inside] - OWN_CLASSES, hidden[inside]
    _, missed, total, weighed = member_chances(network, member_log, part, within, members[inside])
    missed /= total[:, None]
    missed[np.arange(len(inside)), members[inside]] -= 1
    missed /= len(classes)
    lean = missed @ network[6].T
    of_class = (np.arange(SHARED_CLASSES)[:, None] == within).astype(hidden.dtype)
    inner = wrong @ network[3].T
    inner[inside] += lean * network[5].take(within, axis=0)
    inner *= 1 - hidden * hidden
    back = (inner @ network[1].T).reshape(-1, EMBEDDING)
    flat = around.ravel().astype(np.int16)
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    starts = np.flatnonzero(np.diff(flat, prepend=-1))
    embedding = np.zeros_like(network[0])
    embedding[flat[starts]] = np.add.reduceat(back.take(order, axis=0), starts, axis=0)
    return [embedding, seen.T @ inner, inner.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0),
            of_class @ (lean * part), weighed.T @ missed]


class Trainer:
    """Adam steps on one copy of the network."""

    def __init__(self, network: list[np.ndarray], member_log: np.ndarray):
        self.member_log = member_log
        self.network = [layer.copy() for layer in network]
        self.mean = [np.zeros_like(layer) for layer in network]
        self.square = [np.zeros_like(layer) for layer in network]
        self.steps = 0

    def learn(self, around: np.ndarray, numbers: np.ndarray) -> None:
        self.steps += 1
        rate = LEARNING_RATE * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        slopes = gradients(self.network, self.member_log, around, numbers)
        # Of the embeddings only those in use are moved.
        parts = [np.flatnonzero(np.bincount(around.ravel())), *[slice(None)] * (len(slopes) - 1)]
        for layer, slope, mean, square, part in zip(self.network, slopes, self.mean, self.square, parts):
            slope = slope[part]
            mean[part] += 0.1 * (slope - mean[part])
            square[part] += 0.01 * (slope * slope - square[part])
            layer[part] -= np.float32(rate) * mean[part] / (np.sqrt(square[part]) + np.float32(1e-6))


def train_round(docs: DataFrame, known: KnownWords, network: list[np.ndarray]) -> list[np.ndarray]:
    """Train a copy of the network on each partition and return their mean, weighted by the steps taken."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, trainer = WordReader(ALPHANUMERIC, LOWER_CASE), Trainer(network, known.member_log)
        for batch in batches:
            for block in reader.blocks(batch.column("text")):
                numbers = known.look_up(block.codes)[0]
                around = surroundings(numbers + 1, block.row_words)
                for start in range(0, len(numbers), BATCH_WORDS):
                    trainer.learn(around[start:start + BATCH_WORDS], numbers[start:start + BATCH_WORDS])
        if trainer.steps:
            flat = np.concatenate([layer.ravel() for layer in trainer.network])
            slices = [flat[start:start + SLICE] for start in range(0, len(flat), SLICE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(slices)), pa.int64()), pa.array([trainer.steps] * len(slices), pa.int64()),
                 pa.array(slices, pa.list_(pa.float32()))],
                names=["slice", "steps", "values"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, steps = {}, {}
        for batch in batches:
            for i, (part, taken) in enumerate(zip(batch.column("slice").to_pylist(), batch.column("steps").to_pylist())):
                values = batch.column("values")[i].values.to_numpy().astype(np.float64)
                sums[part] = sums.get(part, 0) + values * taken
                steps[part] = steps.get(part, 0) + taken
        for part in sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([sums[part] / steps[part]], pa.list_(pa.float64()))],
                names=["slice", "values"])

    # All copies of a slice meet in one task, which adds them up as they stream in.
    copies = docs.select("text").mapInArrow(train, "slice long, steps long, values array<float>").repartition("slice")
    rows = copies.mapInArrow(average, "slice long, values array<double>").orderBy("slice").collect()
    if not rows:
        return network
    flat = np.concatenate([row["values"] for row in rows]).astype(np.float32)
    parts = np.split(flat, np.cumsum([layer.size for layer in network])[:-1])
    return [part.reshape(layer.shape) for part, layer in zip(parts, network)]


def fit_network(docs: DataFrame) -> tuple[Vocabulary, list[np.ndarray]]:
    """Vocabulary and network from all documents. Only the table of word counts grows with the corpus."""
    vocabulary = build_vocabulary(stored(count_words(docs)))
    network = new_network(vocabulary.known)
    texts = keyed_text(docs)
    chars = texts.agg(F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0))).first()[0]
    shares = 1 + int(chars) // SHARE_CHARS
    mixed = F.xxhash64("doc_id", "text")
    for turn in range(ROUNDS):
        part = texts.where(F.pmod(mixed, F.lit(ROUNDS)) == turn)
        # Mixing keeps a large source from filling whole tasks and pulling their copies its own way.
        network = train_round(part.repartition(shares, F.xxhash64(mixed)), vocabulary.known, network)
    return vocabulary, network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: list[np.ndarray]) -> DataFrame:
    """doc_id, n_words and log_likelihood of every document; without words it is 0."""
    known = vocabulary.known

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC, LOWER_CASE)
        for batch in batches:
            sizes, sums, rare, n_rare = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for block in reader.blocks(batch.column("text")):
                numbers, logs, found = known.look_up(block.codes)
                around = surroundings(numbers + 1, block.row_words)
                for start in range(0, len(numbers), BATCH_WORDS):
                    part = slice(start, start + BATCH_WORDS)
                    logs[part] += number_chances(network, known.member_log, around[part], numbers[part])
                sizes.append(np.diff(block.row_words))
                sums.append(np.diff(np.concatenate([[0.0], np.cumsum(logs)])[block.row_words]))
                rare.append(block.codes[~found])
                n_rare.append(np.diff(np.concatenate([[0], np.cumsum(~found)])[block.row_words]))
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(n_rare)), pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(sums)), lists],
                names=["doc_id", "n_words", "log_likelihood", "rare"])

    scored = stored(keyed_text(docs).mapInArrow(score, SCORES).withColumn("row", F.monotonically_increasing_id()))
    # Frequent words are known to the tasks, so no word of the counted documents has many rows here.
    shares = scored.select("row", F.explode("rare").alias("code")).join(vocabulary.uses, "code", "left").groupBy("row").agg(
        F.sum(F.log(F.coalesce("uses", F.lit(0)) + 0.5)).alias("log_uses"))
    return scored.join(shares, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("log_uses", F.lit(0.0))).alias("log_likelihood"))


def score_by_both_sides(docs: DataFrame) -> DataFrame:
    """Train on all of `docs` and score each: doc_id, n_words, log_likelihood and per_word.

    A greater `per_word` means more predictable text. Null, empty and wordless
    texts have no words, a likelihood of 0 and a null `per_word`; rows with a
    repeated or null id are scored one by one.
    """
    vocabulary, network = fit_network(docs)
    return score_documents(docs, vocabulary, network).withColumn(
        "per_word", F.try_divide("log_likelihood", "n_words"))


def predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every row of `documents` under a network trained on all of them."""
    return score_by_both_sides(read_table(spark, data_dir, "documents"))
