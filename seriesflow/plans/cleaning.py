"""Clean the training lines before a model is fitted.

Every training line gets the first verdict that applies: `invalid` (not a
labelled series), `leaked` (its values also lie in the test folder), `repeated`
(an earlier training line has its values), `suspect` (its label differs from
that of its nearest neighbours) or `kept`. Labels play no part in `leaked` and
`repeated`, and values are compared as numbers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.parsing import remap_label
from seriesflow.operators import knn, metrics
from seriesflow.plans.series_jobs import lines
from seriesflow.session import new_run_dir
from seriesflow.sources import series as src

log = logging.getLogger(__name__)


def marked_copies(parsed: DataFrame) -> DataFrame:
    """Training lines with verdict `invalid`, `leaked` or `repeated`, or null for those that need their neighbours."""
    in_train = F.col("folder") == src.TRAIN
    copies = parsed.where("reason IS NULL").groupBy("features").agg(
        F.min(F.when(in_train, F.col("line_id"))).alias("first_id"),
        F.bool_or(F.col("folder") == src.TEST).alias("leaked")).where("first_id IS NOT NULL")
    verdict = F.when(F.col("reason").isNotNull(), "invalid").when(F.col("leaked"), "leaked").when(
        F.col("line_id") != F.col("first_id"), "repeated")
    return parsed.where(in_train).join(copies, "features", "left").select("line_id", "label", "features", verdict.alias("verdict"))


def judged_by_neighbors(rows: DataFrame, k: int = 3) -> DataFrame:
    """`rows` with neighbor_label, the majority label of each row's k nearest other rows, and the verdict it gives."""
    if rows.isEmpty():
        return rows.withColumn("neighbor_label", F.lit(None).cast("double"))
    found = knn.knn_search(rows, rows, k, exclude_group="line_id", drop_features=False)
    others = F.when(F.size("nb_labels") > 0, F.col("nb_labels"))
    return found.withColumn("neighbor_label", knn.majority_vote(others)).select(
        "line_id", "label", "features",
        F.when(F.col("neighbor_label") != F.col("label"), "suspect").otherwise("kept").alias("verdict"), "neighbor_label")


def clean_training_lines(series_lines: DataFrame, run_dir: str, k: int = 3) -> DataFrame:
    """Judge every training line; store the results under `run_dir`.

    ``judged`` holds all lines, partitioned by verdict, so that ``judged/verdict=kept``
    is the parsed training table (line_id, label, features, neighbor_label).
    ``accuracy`` says how well k-NN does on the test lines with all valid training
    lines and with the kept ones; it is null where there is nothing to learn from or to test.
    """
    spark = series_lines.sparkSession
    parsed = src.parse_series_lines(series_lines.select("line_id", "folder", "value")).drop("value").withColumn(
        "label", remap_label(F.col("label")))
    marked_copies(parsed).write.parquet(f"{run_dir}/copies")
    marked = spark.read.parquet(f"{run_dir}/copies")
    judged = judged_by_neighbors(marked.where("verdict IS NULL"), k).unionByName(
        marked.where("verdict IS NOT NULL"), allowMissingColumns=True)
    judged.write.partitionBy("verdict").parquet(f"{run_dir}/judged")
    schema = "line_id bigint, label double, features array<double>, neighbor_label double, verdict string"
    judged = spark.read.schema(schema).parquet(f"{run_dir}/judged")

    test = parsed.where((F.col("folder") == src.TEST) & F.col("reason").isNull()).select("line_id", "label", "features")
    figures = []
    for name, train in [("all valid", judged.where("verdict <> 'invalid'")), ("kept", judged.where("verdict = 'kept'"))]:
        accuracy = None if train.isEmpty() else metrics.accuracy(knn.knn_classify(test, train, k)).first()["accuracy"]
        figures.append((name, accuracy))
        log.info("test accuracy with %s training lines: %s", *figures[-1])
    spark.createDataFrame(figures, "training string, accuracy double").write.parquet(f"{run_dir}/accuracy")
    return judged


def clean_training_series(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    judged = clean_training_lines(lines(spark, data_dir), run_dir or new_run_dir(spark, "cleaning"))
    return judged.select("line_id", "label", "neighbor_label", "verdict")
