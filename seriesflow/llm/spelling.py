"""Group spelling variants: which frequent word a rarer one, one character apart, probably stands for.

Two words that differ by one character share the first half or the second half
of either. So each word is sent to the words that share its first half and to
those that share its second half. There an index over the words' suffixes
matches that half exactly and extends the match across the other half, allowing
one error. No word is compared with the whole vocabulary.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.inputs import keyed_text, stored
from seriesflow.llm.word_search import SuffixRanks

SHORTEST = 5
FEWEST = 3
# A form is at least so many times as frequent as its variant.
TIMES = 2
BUCKET_WORDS = 50_000
NEAR_ROWS = "word string, n_near long, form_n long, form string"


def text_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and word for every run of Latin letters in the texts, with A-Z in lower case, of at least `shortest` characters."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = keyed_text(docs).select("doc_id", F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
    return words.where(F.length("word") >= shortest)


def _halves(counts: DataFrame, buckets: int) -> DataFrame:
    """Each word under the halves by which it can be found, turned so that the exact half is its end."""
    size = F.length("word")
    sides = F.array(
        # A query's exact end, and that of queries one character shorter or longer.
        *[F.struct(F.lit(back).alias("back"), F.when(F.lit(back), F.reverse("word")).otherwise(F.col("word")).alias("turned"),
                   exact(size).cast("int").alias("exact"), exact(size + other).cast("int").alias("other"))
          for back, exact in ((False, lambda m: m - F.floor(m / 2)), (True, lambda m: F.floor(m / 2))) for other in (-1, 1)])
    rows = counts.select("n", F.explode(sides).alias("s")).select("n", "s.*")
    # Of the two neighbouring lengths one has the same half as the word itself; that row asks, the other only answers.
    rows = rows.select("back", "turned", "n", "exact", F.col("other").alias("length"), (F.col("exact") == F.col("other")).alias("asks"))
    key = F.xxhash64("back", F.expr("right(turned, length)"))
    return rows.withColumn("bucket", F.pmod(key, F.lit(buckets))).drop("length")


def near_words(counts: DataFrame, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """For each word of `counts` (word, n; distinct) with near words: how many, and the most frequent one with its n."""

    def search(rows: pa.Table) -> pa.Table:
        back = rows["back"][0].as_py()
        rows = rows.group_by("turned").aggregate([("n", "max"), ("exact", "max"), ("asks", "max")])
        rows = rows.to_pandas().sort_values("turned", ignore_index=True)
        words = rows["turned"].tolist()
        n, exact = rows["n_max"].to_numpy(), rows["exact_max"].to_numpy()
        query, near = SuffixRanks(words).near_words(np.flatnonzero(rows["asks_max"]), exact[rows["asks_max"]])
        if back:
            # Pairs that also share the other half are found on the other side.
            rest = [len(word) - e for word, e in zip(words, exact.tolist())]
            new = np.array([words[a][:rest[a]] != words[b][:rest[a]] for a, b in zip(query.tolist(), near.tolist())], bool)
            query, near = query[new], near[new]
            words = [word[::-1] for word in words]
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((place[near], -n[near], query))
        query, near = query[order], near[order]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        return pa.table({"word": pa.array([words[i] for i in query[first]], pa.string()),
                         "n_near": np.diff(np.append(first, len(query))), "form_n": n[near[first]],
                         "form": pa.array([words[i] for i in near[first]], pa.string())})

    buckets = 1 + 4 * counts.count() // bucket_words
    found = _halves(counts, buckets).groupBy("back", "bucket").applyInArrow(search, NEAR_ROWS)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("nearest"), (-F.col("best.less")).alias("nearest_n"))


def _roots(links: DataFrame) -> DataFrame:
    """word and root: the last word reached from each `word` of `links` by following its `form`."""
    ways = stored(links.select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the steps taken.
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            return ways.drop("moved")


def spelling_forms(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """word, form, root, n, n_near and form_n for every distinct `word` that is long and frequent enough.

    `words` has a row for each use of a word. Near words differ by exactly one
    inserted, deleted or replaced character. A word's form is its most frequent
    near word (of equally frequent ones the first in code-point order), if that
    is at least twice as frequent; its root is the end of the chain of forms.
    Null words are ignored.
    """
    counts = stored(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= fewest))
    clear = F.col("nearest_n") >= TIMES * F.col("n")
    known = stored(counts.join(near_words(counts, bucket_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("nearest")).alias("form"),
        F.when(clear, F.col("nearest_n")).alias("form_n")))
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
