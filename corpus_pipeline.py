"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on everything that the one
before it kept. Its result is written as Parquet and read again, so a later
failure never repeats an earlier stage. All stages but the last return the
columns they were given; rows may have null or repeated ids. From the third
stage on a null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.decontamination import search_benchmark
from seriesflow.llm.host_rules import judge_documents
from seriesflow.llm.inputs import read_table
from seriesflow.llm.near_duplicates import near_duplicate_groups
from seriesflow.llm.packing import cut_documents, pack_pieces
from seriesflow.llm.personal_data import find_personal_data, masked_text
from seriesflow.session import new_run_dir


def _carried(docs: DataFrame, *beside: str) -> DataFrame:
    """Each row's other columns as one value `row`, which operators pass through as the key."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in beside]).alias("row"), *beside)


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns around a new text; a count of characters follows it."""
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[own.get(c, F.col(f"doc_id.`{c}`")).alias(c) for c in columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose source does."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text", "source")
    return judge_documents(rows, key="row").where("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; of identical rows one stays."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts; documents with nothing else in them go."""
    found = search_benchmark(_carried(docs, "text"), read_table(spark, data_dir, "benchmark"), cleaned=True, key="row")
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.size("spans") == 0)
    return _with_text(found.where(left), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    found = find_personal_data(_carried(docs, "text"), key="row")
    return _with_text(found.withColumn("text", masked_text(F.col("text"), F.col("found"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut into pieces that have their place in a training sequence."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_pieces(cut_documents(docs, file.read()))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`. Stage results stay in a new folder of the shared scratch space."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
