"""Stream jobs: stream results equal the table computation, and restarts neither lose nor repeat."""

import os

import pytest
from pyspark.sql import functions as F

from seriesflow.sources import feed as feed_src
from seriesflow.streaming import feed_jobs


def test_feed_ingest_equals_table_parse(spark, sf001, scratch):
    got = feed_jobs.feed_ingest_table(spark, sf001, os.path.join(scratch, "ingest"))
    want = feed_src.feed_records(feed_src.read_feed(spark, sf001), keep=("event_id", "sender_id", "received_at"),
                                 remap=False)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_per_batch_counts_sum_to_table(spark, sf001, scratch):
    per = feed_jobs.stream_per_batch(spark, sf001, run_dir=os.path.join(scratch, "counts"))
    totals = per.agg(*[F.sum(c).alias(c) for c in ["events", "bad_utf8", "records", "rejected"]]).first()
    feed = feed_src.read_feed(spark, sf001)
    recs = feed_src.split_records(feed)
    assert totals["events"] == feed.count()
    assert totals["records"] == recs.filter("ok").count()
    assert totals["rejected"] == recs.filter("not ok").count()


def test_feed_of_many_files_equals_one_file(spark, sf001, scratch):
    feed_src.read_feed(spark, sf001).repartition(5).write.parquet(os.path.join(scratch, "feed_events.parquet"))
    one, many = (feed_jobs.feed_ingest_table(spark, d, os.path.join(scratch, n)) for d, n in ((sf001, "one"), (scratch, "many")))
    one, many = one.drop("batch_id"), many.drop("batch_id")
    assert one.count() == many.count() and one.exceptAll(many).count() == 0


def _write_files(root, files):
    """Small text files with increasing modification times (made up for the test)."""
    for i, (name, text) in enumerate(files):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
