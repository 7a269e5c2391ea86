"""Daily retraining: its counts, and that a stopped run goes on with the first unfinished day."""

import pytest
from pyspark.sql import functions as F

from seriesflow.operators import models as ml
from seriesflow.plans import retraining
from seriesflow.plans.series_jobs import train_test
from seriesflow.sources import feed as feed_src


def test_resumes_with_the_first_unfinished_day(spark, sf001, scratch, monkeypatch):
    train = train_test(spark, sf001)[0].checkpoint()
    feed = feed_src.read_feed(spark, sf001)
    fitted, fit = [], ml.fit

    def counted_fit(estimator, rows):
        # The third fit is interrupted, as if the job were stopped.
        fitted.append(rows.count())
        if len(fitted) == 3:
            raise KeyboardInterrupt
        return fit(estimator, rows)

    monkeypatch.setattr(ml, "fit", counted_fit)
    with pytest.raises(KeyboardInterrupt):
        retraining.retrain_daily(train, feed, scratch)
    assert retraining.finished_days(spark, scratch).count() == 2
    rows = sorted(retraining.retrain_daily(train, feed, scratch).collect())
    # Only the interrupted fit was made twice, and a further run has nothing to do.
    assert fitted[2] == fitted[3] and len(fitted) == len(rows) + 1
    assert sorted(retraining.retrain_daily(train, feed, scratch).collect()) == rows and len(fitted) == len(rows) + 1

    records = feed_src.feed_records(feed).groupBy(F.date_format("received_at", "yyyy-MM-dd").alias("day")).count()
    assert [(str(r["day"]), r["total"]) for r in rows] == sorted(map(tuple, records.collect()))
    assert rows[0]["train_rows"] == train.count() and rows[0]["accuracy"] == rows[0]["static_accuracy"]
    assert all(b["train_rows"] == a["train_rows"] + a["total"] for a, b in zip(rows, rows[1:]))
    for name in ("accuracy", "static_accuracy"):
        assert sum(r[name] * r["total"] for r in rows) / sum(r["total"] for r in rows) >= 0.7
