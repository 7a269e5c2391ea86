"""The growing neighbour index: equal to a plain search day by day, also after a stop."""

import datetime as dt

import pytest

from seriesflow.functions.parsing import SERIES_WIDTH
from seriesflow.plans import growing_index


def series(label, first):
    return label, [float(first)] + [0.0] * (SERIES_WIDTH - 1)


def body(*records):
    return " ".join(",".join(map(str, [label, *values])) for label, values in records).encode()


@pytest.fixture
def tables(spark):
    train = spark.createDataFrame([series(1.0, 0), series(1.0, 0), series(0.0, 10), series(0.0, 11)], "label double, features array<double>")
    rows = [
        (1, dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc), body(series(-1, 12), series("1.0", 0))),
        (2, dt.datetime(2026, 3, 2, 2, tzinfo=dt.timezone.utc), body(series(0, "1.2e1"), series(1, 13))),
        (3, dt.datetime(2026, 3, 3, 0, tzinfo=dt.timezone.utc), b"\xff"),
        (4, dt.datetime(2026, 3, 4, 0, tzinfo=dt.timezone.utc), body(series(1, 13), series(1, "-0"))),
        (5, dt.datetime(2026, 3, 5, 0, tzinfo=dt.timezone.utc), body(series(1, 12), series(0, 12))),
    ]
    return train, spark.createDataFrame(rows, "event_id long, received_at timestamp, body binary")


# Day, series known at its start, records, new series, correct ones, accuracy.
EXPECTED = [
    ("2026-03-02", 3, 4, 2, 1, 0.5),
    ("2026-03-04", 5, 2, 0, 0, None),
    ("2026-03-05", 5, 2, 1, 0, 0.0),
]


def test_each_series_is_judged_once_by_those_known_before(tables, scratch):
    found = sorted((str(day), *rest) for day, *rest in growing_index.classify_daily(*tables, scratch).collect())
    assert found == EXPECTED


def test_resumes_with_the_first_unfinished_day(tables, scratch, monkeypatch):
    stored, store = [], growing_index._store

    def interrupted(rows, run_dir, since):
        # The job stops just after it stored the series of its third day.
        store(rows, run_dir, since)
        stored.append(str(since))
        if len(stored) == 4:
            raise KeyboardInterrupt

    monkeypatch.setattr(growing_index, "_store", interrupted)
    with pytest.raises(KeyboardInterrupt):
        growing_index.classify_daily(*tables, scratch)
    found = sorted((str(day), *rest) for day, *rest in growing_index.classify_daily(*tables, scratch).collect())
    assert found == EXPECTED
    assert stored == ["1970-01-01", "2026-03-02", "2026-03-03", "2026-03-04", "2026-03-04", "2026-03-05"]


def test_needs_a_training_series(tables, scratch):
    with pytest.raises(ValueError):
        growing_index.classify_daily(tables[0].limit(0), tables[1], scratch)


def test_neighbours_are_gathered_by_a_short_key(tables, monkeypatch):
    train, _ = tables
    keys, predict = [], growing_index.knn.knn_predict

    def noted(queries, known, k, *, query_key, **options):
        keys.append(queries.schema[query_key].dataType.simpleString())
        return predict(queries, known, k, query_key=query_key, **options)

    monkeypatch.setattr(growing_index.knn, "knn_predict", noted)
    found = growing_index.new_series(train, train.where("label = 1"), 1)
    assert sorted((r["label"], r["features"][0], r["prediction"]) for r in found.collect()) == [(0.0, 10.0, 1.0), (0.0, 11.0, 1.0)]
    assert keys == ["bigint"]
