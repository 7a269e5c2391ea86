"""Reports over the stored feed: drift against the training series, and the relay's deliveries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.running import running_sum
from seriesflow.plans.delivery import delivery_report
from seriesflow.plans.drift import drift, value_counts

DAYS = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


def plain_distance(day, train):
    return max(abs(sum(x <= v for x in day) / len(day) - sum(x <= v for x in train) / len(train)) for v in day + train)


def test_drift_matches_shares_compared_at_every_value(spark):
    draw = random.Random(3)
    train = [[draw.choice([-0.5, 0.0, 0.5, 1.0]), draw.gauss(0, 1)] for _ in range(60)]
    records = [(DAYS[0], [draw.choice([-0.0, 0.5, 7.0]), draw.gauss(0, 1)]) for _ in range(40)] + [(DAYS[1], row) for row in train]
    found = drift(spark.createDataFrame([(row,) for row in train], "features array<double>"),
                  spark.createDataFrame(records, "day date, features array<double>")).collect()
    assert len(found) == 4
    for r in found:
        day = [row[r["feature"]] for d, row in records if d == r["day"]]
        expected = plain_distance(day, [row[r["feature"]] for row in train])
        assert r["records"] == len(day) and r["distance"] == pytest.approx(expected)
        assert r["drifted"] == (expected > 1.358 * ((len(day) + 60) / (len(day) * 60)) ** 0.5)
    assert [r["distance"] for r in found if r["day"] == DAYS[1]] == [0, 0]


def test_drift_needs_training_series_and_accepts_an_empty_feed(spark):
    rows = spark.createDataFrame([(DAYS[0], [1.0])], "day date, features array<double>")
    assert drift(rows.drop("day"), rows.limit(0)).collect() == []
    with pytest.raises(ValueError):
        drift(rows.drop("day").limit(0), rows)


def test_counted_values_take_a_row_for_each_stretch_not_for_each_value(spark):
    train = spark.createDataFrame([([i / 20000, 1.0],) for i in range(1000)], "features array<double>").coalesce(1)
    found = value_counts(train, train.limit(0).withColumn("day", F.current_date())).collect()
    assert sorted((r["feature"], r["stretch"], r["n"], len(r["values"])) for r in found) == [(0, 0, 1000, 1000), (1, 16, 1000, 1)]


def test_running_sums_include_ties_and_earlier_blocks(spark):
    rows = [(key, value, value // 4) for key in "ab" for value in [0, 1, 1, 5, 9, 9, 13]]
    found = running_sum(spark.createDataFrame(rows, "k string, v int, b int").withColumn("n", F.lit(2)), "n", ["k"], "b", "v")
    assert sorted((r["k"], r["v"], r["running"]) for r in found.collect()) == [
        (key, v, s) for key in "ab" for v, s in [(0, 2), (1, 6), (1, 6), (5, 8), (9, 12), (9, 12), (13, 14)]]


def test_events_wait_across_hours(spark):
    def at(hour, minute, second=0):
        return dt.datetime(2026, 3, 2, hour, minute, second, tzinfo=dt.timezone.utc)

    rows = [
        (1, 1, at(8, 59), at(10, 0), b"a"),       # waits through the whole next hour
        (2, 1, at(8, 59, 30), at(9, 0), b"b"),    # arrives just as the hour starts, so no longer waits in it
        (3, 1, at(9, 30), at(9, 29), b"c"),       # clocks disagree: never waits
        (3, 1, at(9, 30), at(9, 31), b"c"),       # delivered again
        (3, 1, at(9, 30), at(9, 31), None),       # another event, without a body
        (3, 1, at(9, 30), at(9, 32), None),
        (4, None, None, at(9, 0), b"d"),
    ]
    feed = spark.createDataFrame(rows, "event_id long, sender_id long, sent_at timestamp, received_at timestamp, body binary")
    found = delivery_report(feed, capacity=1).withColumn("hour", F.hour("hour")).collect()
    assert sorted(map(tuple, found), key=str) == [
        (8, 2, 0, 30.0, 3660.0, 2, True), (9, 2, 2, -60.0, 60.0, 2, True), (None, 1, 0, None, None, None, None)]
    assert delivery_report(feed.limit(0)).collect() == []
