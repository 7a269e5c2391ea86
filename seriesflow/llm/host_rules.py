"""Quality rules per document, with a verdict per host.

A document fails on its own text when it has too few words, repeats itself
too much or is full of symbols. Failures are then counted per host; each host's failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, and documents of hosts whose shrunk rate is extreme are rejected
too. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import BLANK_RUN, read_table, stored

SYMBOL_RUN = r"[#*$%&|<>]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# More symbols than this for 100 words are typical of markup, tables and debris.
MAX_SYMBOL_PERCENT = 10
# A host is rejected when even its shrunk failure rate is above this share.
MAX_HOST_RATE = 0.8
# Documents of one host meet its verdict in this many parts, as one host may hold much of the corpus.
HOST_PARTS = 64


def _words(text: Column) -> Column:
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def document_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Rule figures of each document: key, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    A null or empty text has no words and zero figures. Rows with a repeated
    key are judged one by one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.col(key).alias("doc_id"), F.col(host).cast("string").alias("host"), body.alias("text"))
    split = base.select(
        "doc_id",
        "host",
        F.length(F.regexp_replace("text", BLANK_RUN, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOL_RUN, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("codes"),
    )
    # One hash per window start, from the hashes of the words in it.
    windowed = split.select(
        "doc_id", "host", "word_chars", "n_symbols",
        F.size("codes").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice(F.col("codes"), 1, F.greatest(F.size("codes") - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(F.col("codes"), i + k) for k in range(1, WINDOW)]),
        ).alias("windows"),
    )
    # Sorting (hash, start) pairs puts equal windows side by side; most texts repeat none and skip it.
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = windowed.withColumn(
        "w", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs)).drop("windows")
    # Starts whose window has an equal neighbour in the sorted list, in text order.
    starts = F.array_sort(F.transform(
        F.filter(F.col("w"), lambda x, k: (x["h"] == F.get(F.col("w"), k - 1)["h"]) | (x["h"] == F.get(F.col("w"), k + 1)["h"])),
        lambda x: x["i"]))
    found = counted.withColumn("starts", starts)
    covered = F.aggregate(
        F.col("starts"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct((s + WINDOW).alias("end"), (acc["n"] + s + WINDOW - F.greatest(s, acc["end"])).alias("n")),
    )["n"]
    return found.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def fails_alone(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def symbol_ridden(n_words: Column, n_symbols: Column) -> Column:
    return 100 * n_symbols > MAX_SYMBOL_PERCENT * n_words


def host_verdicts(ruled: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior that all hosts share: host, n_docs, n_failed, rate, host_ok.

    The prior's mean is the hosts' mean rate and its weight follows from the
    spread of their rates (method of moments), so a host with few documents
    stays near the mean and only a large, consistently bad one is rejected.
    """
    hosts = ruled.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(rate).alias("m"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("v"))
    mean, spread = F.col("m"), F.col("v")
    # Between 1 and 1000 documents' worth of prior, also when all hosts agree.
    weight = F.least(F.lit(1000.0), F.greatest(F.lit(1.0), F.coalesce(
        F.try_divide(mean * (1 - mean), spread) - 1, F.lit(1000.0))))
    prior = moments.select(F.struct(mean.alias("mean"), weight.alias("weight"))).scalar()
    shrunk = (F.col("n_failed") + prior["mean"] * prior["weight"]) / (F.col("n_docs") + prior["weight"])
    return hosts.withColumn("rate", shrunk).withColumn("host_ok", F.col("rate") <= MAX_HOST_RATE)


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Rule figures, `base_failed` and `kept` for every document.

    `base_failed` tells of too few or repeated words only. A document is kept
    when it passes these rules and the one on symbols, and its host is accepted.
    Documents without a host form one group, which is never rejected.
    """
    ruled = stored(document_rules(docs, key, text, host).withColumn(
        "base_failed", fails_alone(F.col("n_words"), F.col("n_repeat_words"))).withColumn(
        "failed", F.col("base_failed") | symbol_ridden(F.col("n_words"), F.col("n_symbols"))))
    rejected = host_verdicts(ruled.where(F.col("host").isNotNull())).where(~F.col("host_ok")).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part"), F.lit(True).alias("host_rejected"))
    dealt = ruled.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(HOST_PARTS)).cast("int"))
    return dealt.join(rejected, ["host", "part"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("failed") & F.col("host_rejected").isNull()).alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every row of `documents`; the source stands for the host."""
    return judge_documents(read_table(spark, data_dir, "documents"))
