"""How quickly and how often the relay delivers the senders' events, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.running import running_sum
from seriesflow.session import scratch_root
from seriesflow.sources import feed as feed_src

BUFFERED_EVENTS = 1000
MICROS = 1_000_000


def _hour(micros: Column) -> Column:
    return F.timestamp_seconds(F.floor(micros / (3600 * MICROS)) * 3600)


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event once: sent and arrived (first delivery) in microseconds, deliveries, and the UTC hour it was sent in.

    Rows that differ only in their arrival are deliveries of one event.
    """
    events = feed.groupBy("event_id", "sender_id", "sent_at", F.sha2("body", 256).alias("digest")).agg(
        F.min("received_at").alias("arrived_at"), F.count("*").alias("deliveries"))
    sent = F.unix_micros("sent_at")
    return events.select(sent.alias("sent"), F.unix_micros("arrived_at").alias("arrived"), "deliveries",
                         _hour(sent).alias("hour"))


def hourly_delays(events: DataFrame, percents: dict[str, int]) -> DataFrame:
    """For each hour and name, the smallest delay in seconds that the given percentage of its events don't exceed.

    Equal delays are counted first, and ranks are summed up second by second, so an hour with any number of events
    is shared by many tasks and the result is exact.
    """
    delay = F.col("arrived") - F.col("sent")
    counts = events.groupBy("hour", delay.alias("delay")).agg(F.count("*").alias("n"))
    ranked = running_sum(counts.withColumn("second", F.floor(F.col("delay") / MICROS)), "n", ["hour"], "second", "delay")
    totals = events.groupBy("hour").agg(F.count("*").alias("total"))
    reached = {name: F.col("running") * 100 >= F.col("total") * percent for name, percent in percents.items()}
    return ranked.join(totals, "hour").groupBy("hour").agg(
        *[(F.min(F.when(enough, F.col("delay"))) / MICROS).alias(name) for name, enough in reached.items()])


def peak_waiting(events: DataFrame) -> DataFrame:
    """For each hour in which events were sent, the most events that were under way at one instant of it."""
    steps = F.array(F.struct(F.col("sent").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("arrived").alias("at"), F.lit(-1).alias("step")))
    moves = events.where("arrived > sent").select(F.inline(steps))
    # The start of an hour counts too: events sent before it may still wait then.
    starts = events.select(F.unix_micros("hour").alias("at"), F.lit(0).alias("step")).distinct()
    changes = moves.unionByName(starts).groupBy("at").agg(F.sum("step").alias("step"))
    levels = running_sum(changes.withColumn("minute", F.floor(F.col("at") / (60 * MICROS))), "step", [], "minute", "at")
    return levels.groupBy(_hour(F.col("at")).alias("hour")).agg(F.max("running").alias("peak_waiting"))


def delivery_report(feed: DataFrame, capacity: int = BUFFERED_EVENTS) -> DataFrame:
    """Per hour of sending: events, repeated deliveries, delays, and whether more than `capacity` events waited at once.

    Events without a time of sending share one row with a null hour and no further figures.
    """
    scratch_root(feed.sparkSession)
    # All figures come from this small table; the bodies are read once.
    events = distinct_events(feed).checkpoint()
    sent = events.where("sent IS NOT NULL")
    counts = events.groupBy("hour").agg(F.count("*").alias("events"), F.sum(F.col("deliveries") - 1).alias("repeats"))
    report = counts.join(hourly_delays(sent, {"delay_p50": 50, "delay_p99": 99}), "hour", "left").join(
        peak_waiting(sent), "hour", "left")
    return report.select("hour", "events", "repeats", "delay_p50", "delay_p99", "peak_waiting",
                         (F.col("peak_waiting") > capacity).alias("over_capacity"))


def relay_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_report(feed_src.read_feed(spark, data_dir))
