"""Does the feed still look like the training series? A two-sample test for every day and place of a series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.operators.knn_kernel import matrix
from seriesflow.plans.retraining import utc_day
from seriesflow.plans.series_jobs import train_test
from seriesflow.session import scratch_root
from seriesflow.sources import feed as feed_src

# Kolmogorov-Smirnov coefficient of the 5 % level.
LEVEL = 1.358
# Values are sorted in stretches of this width; series are normalised, so some hundred stretches hold them all.
STRETCHES_PER_UNIT = 16


def value_counts(train: DataFrame, records: DataFrame) -> DataFrame:
    """How often each value occurs at each place: per day of the records, and with a null day for the training rows.

    A row holds the ascending values of one stretch with their counts, as found in
    one batch of series; a value of another batch is counted in another row.
    """
    rows = train.select(F.lit(None).cast("date").alias("day"), "features").unionByName(records.select("day", "features"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for day in batch.column("day").unique():
                own = pc.equal(batch.column("day"), day) if day.is_valid else batch.column("day").is_null()
                x = np.sort(matrix(batch.column("features").filter(own)), axis=0)
                values, place = x.T.ravel(), np.repeat(np.arange(x.shape[1]), len(x))
                first = np.flatnonzero(_changes(values) | _changes(place))
                counts, values, place = np.diff(first, append=len(values)), values[first], place[first]
                stretch = np.floor(values * STRETCHES_PER_UNIT)
                starts = np.flatnonzero(_changes(stretch) | _changes(place))
                offsets = pa.array(np.append(starts, len(values)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(day, len(starts)), pa.array(place[starts], pa.int32()), pa.array(stretch[starts]),
                     pa.array(np.add.reduceat(counts, starts)), pa.ListArray.from_arrays(offsets, pa.array(values)),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                    names=["day", "feature", "stretch", "n", "values", "counts"])

    return rows.mapInArrow(count, "day date, feature int, stretch double, n bigint, values array<double>, counts array<int>")


def _changes(x: np.ndarray) -> np.ndarray:
    """Whether each entry differs from the one before it; true for the first."""
    return np.append(True, x[1:] != x[:-1])


class _Ranks:
    """How many of some counted values lie below a value, or up to it."""

    def __init__(self, counted: pa.Table):
        values, counts = (counted[name].combine_chunks().flatten().to_numpy() for name in ("values", "counts"))
        order = np.argsort(values)
        self.values, self.sums = values[order], np.append(0, np.cumsum(counts[order], dtype=np.int64))

    def of(self, values: np.ndarray, side: str) -> np.ndarray:
        return self.sums[np.searchsorted(self.values, values, side)]


def drift(train: DataFrame, records: DataFrame, level: float = LEVEL) -> DataFrame:
    """For each day and place: the largest distance between the two cumulative shares, and whether it is significant.

    `train` has features, `records` has day and features. Values are compared
    stretch by stretch, with all days of a stretch in one task. Between two
    neighbouring values of a day its own share is constant and the training share
    only grows, so the distance is largest at one of the day's values, or just below it.
    """
    scratch_root(train.sparkSession)
    counts = value_counts(train, records).checkpoint()
    known = counts.where("day IS NULL AND feature = 0").agg(F.sum("n")).first()[0]
    if not known:
        raise ValueError("there are no training series to compare the feed with")
    # One row for each day, place and stretch, with what lies in the stretches before.
    sizes = counts.groupBy("day", "feature", "stretch").agg(F.sum("n").alias("n")).withColumn(
        "t", F.when(F.col("day").isNull(), F.col("n")).otherwise(0))
    in_order = Window.partitionBy("feature").orderBy("stretch")
    before = sizes.withColumn("train_before", F.sum("t").over(in_order) - F.sum("t").over(Window.partitionBy("feature", "stretch"))).where(
        "day IS NOT NULL").withColumn("day_before", F.sum("n").over(Window.partitionBy("day", "feature").orderBy("stretch")) - F.col("n")).withColumn(
        "records", F.sum("n").over(Window.partitionBy("day", "feature"))).drop("n", "t")

    def compare(counted: pa.Table, before: pa.Table) -> pa.Table:
        trained, found = _Ranks(counted.filter(pc.is_null(counted["day"]))), []
        for row in before.to_pylist():
            own = _Ranks(counted.filter(pc.equal(counted["day"], pa.scalar(row["day"]))))
            found.append(max(float(np.abs(
                (row["day_before"] + own.of(own.values, side)) / row["records"]
                - (row["train_before"] + trained.of(own.values, side)) / known).max()) for side in ("left", "right")))
        return before.select(["day", "feature", "records"]).append_column("distance", pa.array(found, pa.float64()))

    key = ["feature", "stretch"]
    apart = counts.groupBy(*key).cogroup(before.groupBy(*key)).applyInArrow(
        compare, "day date, feature int, records bigint, distance double")
    limit = level * F.sqrt((F.col("records") + known) / (F.col("records") * F.lit(float(known))))
    return apart.groupBy("day", "feature", "records").agg(F.max("distance").alias("distance")).select(
        "day", "feature", "records", "distance", (F.col("distance") > limit).alias("drifted"))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = train_test(spark, data_dir)
    records = feed_src.feed_records(feed_src.read_feed(spark, data_dir), keep=("received_at",))
    return drift(train, records.select(utc_day().alias("day"), "features"))
