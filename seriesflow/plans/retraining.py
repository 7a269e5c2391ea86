"""Refit a forest every day on all series labelled so far, and keep each day's version.

Under its run folder the job keeps the parsed records of each day, one model for
each day, and a row of figures for each finished day. That row is written last:
a day without it is done anew, so after a stop the job goes on with the first
unfinished day, and no event is parsed and no finished model fitted again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import metrics
from seriesflow.operators import models as ml
from seriesflow.plans.series_jobs import train_test
from seriesflow.session import new_run_dir
from seriesflow.sources import feed as feed_src
from seriesflow.streaming.runner import read_if_written

EPOCH = date(1970, 1, 1)
RECORDS = "label double, features array<double>, day date"
FINISHED = "train_rows bigint, total bigint, accuracy double, static_accuracy double, day date"


def utc_day(col: str = "received_at"):
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit(EPOCH), F.floor(F.unix_seconds(col) / 86400).cast("int"))


def model_path(run_dir: str, day: date) -> str:
    return f"{run_dir}/models/{day}"


def finished_days(spark: SparkSession, run_dir: str) -> DataFrame:
    """Figures of the days that are done, also of those without any record."""
    found = read_if_written(spark, f"{run_dir}/days")
    if found is None:
        return spark.createDataFrame([], FINISHED)
    return found.withColumn("day", F.col("day").cast("date"))


def _accuracy(model, records: DataFrame) -> float | None:
    return metrics.accuracy(ml.predict(model, records, keep=["label"])).first()["accuracy"]


def retrain_daily(train: DataFrame, feed: DataFrame, run_dir: str) -> DataFrame:
    """For each day of the `feed`: a forest fitted on `train` and all records of earlier days, scored on the day's own.

    Returns day, train_rows, total, accuracy and static_accuracy, the accuracy of
    the first day's forest, which knows `train` alone. Days without a valid record
    are left out.
    """
    spark = feed.sparkSession
    done = [r["day"] for r in finished_days(spark, run_dir).select("day").collect()]
    days = sorted(set(done) | {r["day"] for r in feed.select(utc_day().alias("day")).distinct().collect()})
    for day in [d for d in days if d not in done]:
        # A range of timestamps, so that the scan can skip the other days.
        since = F.timestamp_seconds(F.lit((day - EPOCH).days * 86400))
        arrived = feed.filter((F.col("received_at") >= since) & (F.col("received_at") < since + F.expr("INTERVAL 24 HOURS")))
        records = feed_src.feed_records(arrived).select("label", "features")
        records.write.mode("overwrite").parquet(f"{run_dir}/records/day={day}")
        stored = spark.read.schema(RECORDS).parquet(f"{run_dir}/records")
        known = train.select("label", "features").unionByName(stored.filter(F.col("day") < F.lit(day)).drop("day"))
        model = ml.fit(ml.random_forest(), known)
        model.write().overwrite().save(model_path(run_dir, day))
        own = stored.filter(F.col("day") == F.lit(day))
        accuracy = _accuracy(model, own)
        static = accuracy if day == days[0] else _accuracy(ml.load_forest(model_path(run_dir, days[0])), own)
        spark.createDataFrame([(known.count(), own.count(), accuracy, static)], FINISHED.removesuffix(", day date")).write.mode(
            "overwrite").parquet(f"{run_dir}/days/day={day}")
    return finished_days(spark, run_dir).filter("total > 0").select("day", "train_rows", "total", "accuracy", "static_accuracy")


def daily_retrain_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Does retraining on the feed beat the forest fitted once? Give the same `run_dir` again to resume."""
    # Every day's fit reads the training rows; they are parsed once.
    train = train_test(spark, data_dir)[0].select("label", "features").checkpoint()
    return retrain_daily(train, feed_src.read_feed(spark, data_dir), run_dir or new_run_dir(spark, "retraining"))
