"""The event feed: binary envelopes from a relay, decoded and split into records.

Works the same on the stored table and on a streaming DataFrame of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.parsing import (
    SERIES_WIDTH,
    decode_utf8,
    parse_labeled_line,
    remap_label,
    split_tokens,
    trim_padding,
    unit_hash,
)
from seriesflow.session import table_path


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "feed_events"))


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table as a stream, be it one Parquet file or a folder of them; files present at start are read too."""
    reader = spark.readStream.schema(read_feed(spark, data_dir).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only by a pattern; the one choice in braces matches just the table.
    return reader.parquet(table_path(data_dir, "{feed_events}"))


def decode_events(events: DataFrame) -> DataFrame:
    """(event_id, sender_id, received_at, text, valid): the body as UTF-8 text, null if invalid."""
    text = decode_utf8(F.col("body"))
    return events.select("event_id", "sender_id", "received_at", text.alias("text"),
                         text.isNotNull().alias("valid"))


def split_records(events: DataFrame, width: int = SERIES_WIDTH, keep=("event_id", "received_at")) -> DataFrame:
    """One row per non-empty token of every valid UTF-8 body.

    Columns: `keep`, pos (0-based among the body's non-empty tokens), ok,
    label (as written) and features when the token is a valid labelled line.
    Repeated deliveries repeat their rows.
    """
    text = decode_utf8(F.col("body"))
    exploded = events.select(*keep, F.posexplode(split_tokens(text)).alias("pos", "token"))
    # As a generated row, so that a filter on the result does not parse the token again.
    parsed = exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                             F.explode(F.array(parse_labeled_line(F.col("token"), width))).alias("p"))
    return parsed.select(*keep, "pos", F.col("p.reason").isNull().alias("ok"),
                         F.col("p.label").alias("label"), F.col("p.features").alias("features"))


def feed_records(events: DataFrame, width: int = SERIES_WIDTH,
                 keep=("event_id", "received_at"), remap: bool = True) -> DataFrame:
    """Valid records only, label -1 mapped to 0 unless `remap` is False."""
    recs = split_records(events, width, keep).filter("ok").drop("ok")
    if remap:
        recs = recs.withColumn("label", remap_label(F.col("label")))
    return recs


def feed_batch_start(seconds: int, col: str = "received_at"):
    """received_at floored to `seconds`-long windows from the Unix epoch."""
    return F.window(F.col(col), f"{seconds} seconds").start


def feed_rejects(events: DataFrame, width: int = SERIES_WIDTH) -> DataFrame:
    """Invalid tokens (reason 'record') and undecodable bodies (reason 'utf8', the bytes as base64) with event_id."""
    text = decode_utf8(F.col("body"))
    bad_bodies = events.filter(text.isNull()).select(
        "event_id", "received_at", F.lit(None).cast("int").alias("pos"), F.lit("utf8").alias("reason"),
        F.base64("body").alias("token"))
    exploded = events.select("event_id", "received_at", F.posexplode(split_tokens(text)).alias("pos", "token"))
    bad_tokens = exploded.select("*", F.explode(F.array(parse_labeled_line(F.col("token"), width))).alias("p")).filter(
        F.col("p.reason").isNotNull()).select(
        "event_id", "received_at", F.col("pos").cast("int").alias("pos"), F.lit("record").alias("reason"), "token")
    return bad_bodies.unionByName(bad_tokens)


# ---------------------------------------------------------------------------
# Replay: a sequenced feed drawn from stored records


def dense_index(df: DataFrame, order_col: str, ranges: int = 64) -> DataFrame:
    """Add `idx`: the 0-based position of each row in `order_col` order.

    Rows are cut into ranges at approximate quantiles; each range is
    numbered by its own window and offset by the sizes of lower ranges, so
    no single task sorts the whole table.
    """
    from pyspark.sql import Window

    cuts = df.agg(F.percentile_approx(order_col, [i / ranges for i in range(1, ranges)], 10000)).first()[0] or []
    cut_arr = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast(f"array<{df.schema[order_col].dataType.simpleString()}>")
    ranged = df.withColumn("_r", F.size(F.filter(cut_arr, lambda c: c < F.col(order_col))))
    sizes = ranged.groupBy("_r").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_r", "_off")
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_r").orderBy(order_col)))
    return numbered.join(F.broadcast(offsets), "_r").withColumn(
        "idx", (F.col("_off") + F.col("_rn") - 1).cast("bigint")).drop("_r", "_off", "_rn")


def replay_feed(spark: SparkSession, candidates: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    """A sequenced feed of n records drawn uniformly with replacement.

    `candidates` has (line_id, value). For seq = 0..n-1 the pick is
    ``unit_hash(seed, seq) mod c`` over candidates ordered by line_id; the
    body is the picked value, trimmed, as UTF-8 bytes. Empty when c = 0.
    """
    indexed = dense_index(candidates.select("line_id", "value"), "line_id")
    c = indexed.count()
    if c == 0:
        return spark.createDataFrame([], "seq bigint, line_id bigint, body binary")
    seqs = spark.range(n).select(F.col("id").alias("seq")).withColumn(
        "idx", F.pmod(unit_hash(seed, F.col("seq")), F.lit(c)).cast("bigint"))
    picks = seqs.join(indexed, "idx", "inner")
    return picks.select("seq", "line_id", F.encode(trim_padding(F.col("value")), "UTF-8").alias("body"))
