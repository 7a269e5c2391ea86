"""What jobs report beside their result: rejected rows, a forest's rules, events set aside."""

import logging

from seriesflow.plans import model_jobs
from seriesflow.sources import feed as feed_src
from seriesflow.streaming import feed_jobs


def test_rejected_points_are_logged(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, logger="seriesflow"):
        model_jobs.mlp_classify(spark, sf001)
    assert "LIBSVM lines rejected: " in caplog.text and "rejected: 0" not in caplog.text


def test_forest_evaluation_keeps_its_rules(spark, sf001, scratch):
    model_jobs.forest_holdout_eval(spark, sf001, scratch)
    rules = spark.read.parquet(f"{scratch}/rules")
    assert rules.count() > 3 and rules.exceptAll(model_jobs.tree_rules(spark, sf001)).count() == 0


def test_scoring_sets_bad_events_aside(spark, sf001, scratch):
    feed_jobs.knn_stream_scoring(spark, sf001, run_dir=scratch)
    expected = feed_src.feed_rejects(feed_src.read_feed(spark, sf001))
    aside = spark.read.parquet(f"{scratch}/quarantine").select(*expected.columns)
    assert aside.count() == expected.count() > 0 and aside.exceptAll(expected).count() == 0
