"""Stream jobs over the event feed.

The feed's Parquet files are read with ``readStream`` (files present at start
included), each micro-batch is decoded, split into records and scored inside
``foreachBatch``, and per-batch partial results are written idempotently.
Reported batches are arrival windows (``received_at`` floored to whole
seconds), so the figures depend only on the data, never on how the engine
happened to cut micro-batches: a window spread over several micro-batches
is summed from its partial rows when the result table is read.

Models are prepared once before the stream starts: the k-NN training matrix
is broadcast once (size checked), trees are fitted once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.parsing import decode_utf8, parse_labeled_line, split_tokens
from seriesflow.operators import knn
from seriesflow.operators import models as ml
from seriesflow.session import new_run_dir, table_path
from seriesflow.sources import feed as feed_src
from seriesflow.sources import text_formats
from seriesflow.plans.series_jobs import lines, train_test
from seriesflow.streaming.runner import read_batches, run_per_batch

log = logging.getLogger(__name__)


def _feed_source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed_src.feed_stream(spark, data_dir, max_files_per_trigger)


def _dirs(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, name)


# ---------------------------------------------------------------------------
# Table forms of the decoding steps


def stream_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_src.decode_events(feed_src.read_feed(spark, data_dir))


def stream_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_src.split_records(feed_src.read_feed(spark, data_dir))


def event_feed_replay(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """n hold-out records drawn uniformly with replacement, as event bodies."""
    from seriesflow.sources import series as src

    parsed = src.parse_series_lines(lines(spark, data_dir).select("line_id", "folder", "value"))
    candidates = parsed.filter((F.col("reason").isNull()) & (F.col("folder") == src.TEST)).select("line_id", "value")
    return feed_src.replay_feed(spark, candidates, n, seed)


def scan_vector_literals(spark: SparkSession, data_dir: str, report: Observation | None = None) -> DataFrame:
    """Valid vectors; `report` receives the lines read and rejected once the result has been computed."""
    landing = spark.read.parquet(table_path(data_dir, "landing_lines")).filter(F.col("folder") == "vectors")
    return text_formats.scan_vector_literals(landing, report=report)


def scan_labeled_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = spark.read.parquet(table_path(data_dir, "landing_lines")).filter(F.col("folder") == "labeled")
    return text_formats.scan_labeled_literals(landing)


# ---------------------------------------------------------------------------
# Ingest


def ingest_feed(spark: SparkSession, stream: DataFrame, run_dir: str) -> tuple[str, str]:
    """Append parsed records and quarantined tokens of every micro-batch to two tables.

    Records keep event_id, sender_id (null kept), received_at, pos, label
    (-1 kept) and features; nothing is deduplicated, so a delivery received
    twice lands twice. Rejects keep event_id with reason 'utf8' or 'record'.
    """
    records_dir, rejects_dir = f"{run_dir}/records", f"{run_dir}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        recs = feed_src.split_records(batch, keep=("event_id", "sender_id", "received_at"))
        good = recs.filter("ok").select("event_id", "sender_id", "received_at", "pos", "label", "features")
        bad = feed_src.feed_rejects(batch)
        good.write.mode("overwrite").parquet(f"{records_dir}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
        batch.unpersist()
        return None

    run_per_batch(stream, per_batch, {}, f"{run_dir}/checkpoint")
    return records_dir, rejects_dir


def feed_ingest_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = _dirs(spark, "feed_ingest", run_dir)
    records_dir, _ = ingest_feed(spark, _feed_source(spark, data_dir), run_dir)
    return read_batches(spark, records_dir).select("event_id", "sender_id", "received_at", "pos", "label", "features")


# ---------------------------------------------------------------------------
# Per-window counts


def stream_per_batch(spark: SparkSession, data_dir: str, seconds: int = 5, run_dir: str | None = None) -> DataFrame:
    """Per arrival window: events, undecodable bodies, valid records and rejected tokens."""
    run_dir = _dirs(spark, "feed_counts", run_dir)
    out = f"{run_dir}/partials"

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        text = decode_utf8(F.col("body"))
        tokens = split_tokens(text)
        checked = F.transform(tokens, lambda t: parse_labeled_line(t)["reason"].isNull())
        per_event = batch.select(
            feed_src.feed_batch_start(seconds).alias("batch_start"),
            text.isNull().alias("bad"),
            F.coalesce(F.size(F.filter(checked, lambda ok: ok)), F.lit(0)).alias("good_n"),
            F.coalesce(F.size(F.filter(checked, lambda ok: ~ok)), F.lit(0)).alias("bad_n"),
        )
        return per_event.groupBy("batch_start").agg(
            F.count("*").alias("events"),
            F.count_if("bad").alias("bad_utf8"),
            F.sum(F.when(F.col("bad"), 0).otherwise(F.col("good_n"))).alias("records"),
            F.sum(F.when(F.col("bad"), 0).otherwise(F.col("bad_n"))).alias("rejected"),
        )

    run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out}, f"{run_dir}/checkpoint")
    return read_batches(spark, out).groupBy("batch_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["events", "bad_utf8", "records", "rejected"]])


# ---------------------------------------------------------------------------
# Scoring the feed


def _records(batch: DataFrame) -> DataFrame:
    return feed_src.feed_records(batch, keep=("event_id", "received_at"))


def knn_stream_scoring(spark: SparkSession, data_dir: str, seconds: int = 5, k: int = 3,
                       run_dir: str | None = None) -> DataFrame:
    """3-NN accuracy and class counts per arrival window, training rows fixed at start.

    Bodies and records that cannot be read are set aside under ``<run_dir>/quarantine``.
    """
    run_dir = _dirs(spark, "knn_stream", run_dir)
    out = f"{run_dir}/partials"
    train, _ = train_test(spark, data_dir)
    index = knn.NeighborIndex(train)

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        recs = _records(batch).withColumn("batch_start", feed_src.feed_batch_start(seconds))
        packed = index.search(recs, k, query_key=["event_id", "received_at", "pos"])
        scored = packed.withColumn("prediction", knn.majority_vote(F.col("nb_labels")))
        windows = scored.groupBy("batch_start").agg(
            F.count("*").alias("total"),
            F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
            F.count_if(F.col("label") == 1.0).alias("label_1"),
            F.count_if(F.col("prediction") == 1.0).alias("predicted_1"),
        )
        return {"main": windows, "quarantine": feed_src.feed_rejects(batch)}

    try:
        run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out, "quarantine": f"{run_dir}/quarantine"},
                      f"{run_dir}/checkpoint")
    finally:
        index.release()
    sums = read_batches(spark, out).groupBy("batch_start").agg(
        *[F.sum(c).alias(c) for c in ["total", "correct", "label_1", "predicted_1"]])
    return sums.filter(F.col("total") > 0).select(
        "batch_start", F.col("total").cast("bigint"),
        (F.col("correct") / F.col("total")).alias("accuracy"),
        F.col("label_1").cast("bigint"), (F.col("total") - F.col("label_1")).cast("bigint").alias("label_0"),
        F.col("predicted_1").cast("bigint"),
        (F.col("total") - F.col("predicted_1")).cast("bigint").alias("predicted_0"))


def stream_batch_confusion(spark: SparkSession, data_dir: str, seconds: int = 5, k: int = 3,
                           run_dir: str | None = None) -> DataFrame:
    """Per arrival window and (label, prediction): how many feed records 3-NN scored so."""
    run_dir = _dirs(spark, "knn_stream_confusion", run_dir)
    out = f"{run_dir}/partials"
    train, _ = train_test(spark, data_dir)
    index = knn.NeighborIndex(train)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        recs = _records(batch).withColumn("batch_start", feed_src.feed_batch_start(seconds))
        packed = index.search(recs, k, query_key=["event_id", "received_at", "pos"])
        scored = packed.withColumn("prediction", knn.majority_vote(F.col("nb_labels")))
        return scored.groupBy("batch_start", "label", "prediction").agg(F.count("*").alias("n"))

    try:
        run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out}, f"{run_dir}/checkpoint")
    finally:
        index.release()
    return read_batches(spark, out).groupBy("batch_start", "label", "prediction").agg(
        F.sum("n").cast("bigint").alias("n")).filter("n > 0")


def knn_feed_neighbors(spark: SparkSession, data_dir: str, k: int = 3, run_dir: str | None = None) -> DataFrame:
    """The 3 nearest training series of every feed record, per delivered row."""
    run_dir = _dirs(spark, "knn_feed_neighbors", run_dir)
    out = f"{run_dir}/neighbors"
    train, _ = train_test(spark, data_dir)
    index = knn.NeighborIndex(train)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        recs = _records(batch).drop("label")
        packed = index.search(recs, k, query_key=["event_id", "received_at", "pos"])
        return knn.explode_neighbors(packed, ["event_id", "received_at", "pos"])

    try:
        run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out}, f"{run_dir}/checkpoint")
    finally:
        index.release()
    return read_batches(spark, out).select("event_id", "received_at", "pos", "neighbor_id", "distance", "rank")


def knn_feed_predictions(spark: SparkSession, data_dir: str, k: int = 3, run_dir: str | None = None) -> DataFrame:
    """Label and k-NN prediction of every feed record, to check the scores of a stream record by record."""
    run_dir = _dirs(spark, "knn_feed_predictions", run_dir)
    out = f"{run_dir}/predictions"
    train, _ = train_test(spark, data_dir)
    index = knn.NeighborIndex(train)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        packed = index.search(_records(batch), k, query_key=["event_id", "received_at", "pos"])
        return packed.select("event_id", "received_at", "pos", "label", knn.majority_vote(F.col("nb_labels")).alias("prediction"))

    try:
        run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out}, f"{run_dir}/checkpoint")
    finally:
        index.release()
    return read_batches(spark, out).drop("batch_id")


def _tree_stream(spark: SparkSession, data_dir: str, seconds: int, run_dir: str) -> DataFrame:
    """Per-window record count and correct count of a tree fitted once at start."""
    out = f"{run_dir}/partials"
    train, _ = train_test(spark, data_dir)
    model = ml.fit(ml.decision_tree(), train)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        recs = _records(batch).withColumn("batch_start", feed_src.feed_batch_start(seconds))
        scored = ml.predict(model, recs, keep=["batch_start", "label"])
        return scored.groupBy("batch_start").agg(
            F.count("*").alias("total"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))

    run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out}, f"{run_dir}/checkpoint")
    return read_batches(spark, out).groupBy("batch_start").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("correct").cast("bigint").alias("correct"))


def tree_stream_scoring(spark: SparkSession, data_dir: str, seconds: int = 2, run_dir: str | None = None) -> DataFrame:
    sums = _tree_stream(spark, data_dir, seconds, _dirs(spark, "tree_stream", run_dir))
    return sums.filter("total > 0").select("batch_start", "total", "correct",
                                           (F.col("correct") / F.col("total")).alias("accuracy"))


def tree_stream_counts(spark: SparkSession, data_dir: str, seconds: int = 1, run_dir: str | None = None) -> DataFrame:
    sums = _tree_stream(spark, data_dir, seconds, _dirs(spark, "tree_stream_counts", run_dir))
    return sums.filter("total > 0").select("batch_start", F.col("total").alias("scored"),
                                           (F.col("total") - F.col("correct")).alias("errors"))


def saved_chain_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str, seconds: int = 1,
                               run_dir: str | None = None) -> DataFrame:
    """Score every feed record with a stored forest chain loaded once (never refitted)."""
    run_dir = _dirs(spark, "chain_stream", run_dir)
    out = f"{run_dir}/scored"
    model = ml.load_pipeline(model_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        recs = _records(batch).withColumn("batch_start", feed_src.feed_batch_start(seconds))
        return ml.apply_chain(model, recs, ["event_id", "pos", "batch_start", "label", "features"])

    run_per_batch(_feed_source(spark, data_dir), per_batch, {"main": out}, f"{run_dir}/checkpoint")
    return read_batches(spark, out).select("event_id", "pos", "batch_start", "label", "predicted_label", "features")
