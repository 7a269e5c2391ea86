"""Shared input handling: table reads and one clean two-column view of any document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import scratch_root, table_path

# ASCII blanks that separate words: space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def keyed_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, under fixed names; a null text counts as empty."""
    return docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage into the shared checkpoint folder, so later readers do not repeat the work."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def hex_sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)
