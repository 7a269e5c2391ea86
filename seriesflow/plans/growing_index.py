"""A stored table of known series that grows with the feed, and classifies each day's new series.

Under its run folder the job keeps the distinct series with the day from which on
they are known, each with the prediction that it got then, and a row of figures
for each finished day. That row is written last, so after a stop the job goes on
with the first unfinished day and replaces what that day had stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import knn
from seriesflow.plans.retraining import EPOCH, utc_day
from seriesflow.plans.series_jobs import train_test
from seriesflow.session import new_run_dir, scratch_root
from seriesflow.sources import feed as feed_src
from seriesflow.streaming.runner import read_if_written

SERIES = "label double, features array<double>, prediction double, since date"
FIGURES = "index_rows bigint, records bigint, new_series bigint, correct bigint"
# Whole-number labels up to this size keep their order in `tie_order`.
LABEL_LIMIT = 1 << 20


def tie_order():
    """An id that puts the smaller label first, so that equally distant series are taken in that order."""
    label = F.least(F.greatest(F.col("label"), F.lit(-LABEL_LIMIT)), F.lit(LABEL_LIMIT)).cast("bigint")
    return label * (1 << 42) + F.pmod(F.xxhash64("label", "features"), F.lit(1 << 42))


def stored_series(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.schema(SERIES).parquet(f"{run_dir}/series")


def _store(series: DataFrame, run_dir: str, since: date) -> None:
    series.select("label", "features", "prediction").write.mode("overwrite").parquet(f"{run_dir}/series/since={since}")


def finished_days(spark: SparkSession, run_dir: str) -> DataFrame:
    found = read_if_written(spark, f"{run_dir}/days")
    if found is None:
        return spark.createDataFrame([], f"{FIGURES}, day date")
    return found.withColumn("day", F.col("day").cast("date"))


def new_series(arrived: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """The distinct series of `arrived` that `known` lacks, each with its prediction from `known`."""
    scratch_root(arrived.sparkSession)
    # Numbered and stored, so that a short key stands for a series wherever its neighbours are gathered.
    unknown = arrived.select("label", "features").join(known, ["label", "features"], "left_anti").withColumn(
        "number", F.monotonically_increasing_id()).checkpoint()
    indexed = known.select(tie_order().alias("line_id"), "label", "features")
    return knn.knn_predict(unknown, indexed, k, query_key="number", drop_features=False).select("label", "features", "prediction")


def classify_daily(train: DataFrame, feed: DataFrame, run_dir: str, k: int = 3) -> DataFrame:
    """For each day of the `feed`: how many series were known, how many came anew, and how many of these k-NN got right."""
    spark = feed.sparkSession
    done = {r["day"] for r in finished_days(spark, run_dir).select("day").collect()}
    if not done:
        _store(train.select("label", "features").distinct().withColumn("prediction", F.lit(None).cast("double")), run_dir, EPOCH)
        if stored_series(spark, run_dir).isEmpty():
            raise ValueError("the index needs at least one training series to start with")
    for day in sorted({r["day"] for r in feed.select(utc_day().alias("day")).distinct().collect()} - done):
        # A range of timestamps, so that the scan can skip the other days.
        since = F.timestamp_seconds(F.lit((day - EPOCH).days * 86400))
        received = feed.where((F.col("received_at") >= since) & (F.col("received_at") < since + F.expr("INTERVAL 24 HOURS")))
        arrived = feed_src.feed_records(received).groupBy("label", "features").agg(F.count("*").alias("n")).persist()
        known = stored_series(spark, run_dir).where(F.col("since") < F.lit(day)).select("label", "features")
        _store(new_series(arrived, known, k), run_dir, day)
        added = stored_series(spark, run_dir).where(F.col("since") == F.lit(day))
        figures = (known.count(), arrived.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0],
                   *added.agg(F.count("*"), F.count_if(F.col("label") == F.col("prediction"))).first())
        arrived.unpersist()
        spark.createDataFrame([figures], FIGURES).write.mode("overwrite").parquet(f"{run_dir}/days/day={day}")
    return finished_days(spark, run_dir).where("records > 0").select(
        "day", "index_rows", "records", "new_series", "correct", F.try_divide("correct", "new_series").alias("accuracy"))


def growing_neighbor_index(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Classify every new series against all that were known before its day. Give the same `run_dir` again to resume."""
    train, _ = train_test(spark, data_dir)
    return classify_daily(train, feed_src.read_feed(spark, data_dir), run_dir or new_run_dir(spark, "growing_index"))
