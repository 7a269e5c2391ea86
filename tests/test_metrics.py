"""Metrics on hand-made scored rows, including ties, empty input and missing classes."""

import pytest

from seriesflow.operators import metrics


def scored(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, label double, score double, prediction double")


def brute_auc(rows):
    pos = [s for _, l, s, _ in rows if l == 1.0]
    neg = [s for _, l, s, _ in rows if l == 0.0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


ROWS = [(1, 1.0, 0.9, 1.0), (2, 0.0, 0.9, 1.0), (3, 1.0, 0.0, 0.0), (4, 0.0, -0.2, 0.0),
        (5, 1.0, 0.3, 1.0), (6, 0.0, 0.3, 1.0), (7, 1.0, -0.5, 0.0), (8, 0.0, 0.0, 0.0)]


def test_auc_matches_pairwise_count(spark):
    got = metrics.roc_auc(scored(spark, ROWS), buckets=3).first()
    assert got["positives"] == 4 and got["negatives"] == 4
    assert got["auc"] == pytest.approx(brute_auc(ROWS))


def test_auc_null_without_a_class(spark):
    got = metrics.roc_auc(scored(spark, [r for r in ROWS if r[1] == 1.0])).first()
    assert got["auc"] is None


def test_confusion_zero_cells_and_not_transposed(spark):
    rows = [(1, 1.0, 0.0, 0.0), (2, 1.0, 0.0, 0.0), (3, 1.0, 0.0, 1.0), (4, 0.0, 0.0, 0.0)]
    got = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_counts(scored(spark, rows)).collect()}
    assert got == {(1.0, 0.0): 2, (1.0, 1.0): 1, (0.0, 0.0): 1, (0.0, 1.0): 0}


def test_per_class_and_weighted(spark):
    df = scored(spark, ROWS)
    per = {r["class"]: r for r in metrics.per_class_metrics(df).collect()}
    # class 1: tp 2, fp 2, support 4; class 0: tp 2, fp 2, support 4
    assert per[1.0]["precision"] == pytest.approx(0.5)
    assert per[1.0]["recall"] == pytest.approx(0.5)
    assert per[1.0]["fpr"] == pytest.approx(0.5)
    w = metrics.weighted_metrics(df).first()
    assert w["accuracy"] == pytest.approx(0.5)
    assert w["weighted_f1"] == pytest.approx(0.5)


def test_never_predicted_class_gives_zero(spark):
    rows = [(1, 2.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0)]
    per = {r["class"]: r for r in metrics.per_class_metrics(scored(spark, rows)).collect()}
    assert per[2.0]["precision"] == 0.0 and per[2.0]["f1"] == 0.0


def test_empty_input(spark):
    df = scored(spark, [])
    assert metrics.accuracy(df).first()["accuracy"] is None
    cc = metrics.class_counts(df).first()
    assert (cc["total"], cc["label_1"], cc["predicted_other"]) == (0, 0, 0)
    assert metrics.weighted_metrics(df).first()["weighted_f1"] is None


def test_class_counts_never_null(spark):
    cc = metrics.class_counts(scored(spark, [(1, 0.0, 0.0, 0.0)])).first()
    assert cc["label_1"] == 0 and cc["predicted_1"] == 0 and cc["label_other"] == 1


def test_auc_of_billions_of_rows(spark):
    counts = [(0.1, 1_000_000_000, 3_000_000_000), (0.9, 3_000_000_000, 1_000_000_000)]
    got = metrics.roc_auc_of_counts(spark.createDataFrame(counts, "s double, pos bigint, neg bigint")).first()
    # Ordered pairs: 3 x 3; tied pairs count half: (1 x 3 + 3 x 1) / 2; of 4 x 4.
    assert got["positives"] == got["negatives"] == 4_000_000_000
    assert got["auc"] == pytest.approx(12 / 16)


def test_figures_per_group(spark):
    cells = [("a", 1.0, 1.0, 3), ("a", 0.0, 1.0, 1), ("b", 0.0, 0.0, 2)]
    got = metrics.per_class_from_confusion(
        spark.createDataFrame(cells, "g string, label double, prediction double, n bigint"), ("g",)).collect()
    figures = {(r["g"], r["class"]): (r["support"], r["precision"], r["recall"], r["fpr"]) for r in got}
    assert figures == {("a", 1.0): (3, 0.75, 1.0, 1.0), ("a", 0.0): (1, 0.0, 0.0, 0.0), ("b", 0.0): (2, 1.0, 1.0, 0.0)}


def test_scored_rows_are_read_once(spark, tmp_path):
    path = str(tmp_path / "scored")
    scored(spark, [(1, 1.0, 0.5, 1.0), (2, 0.0, 0.5, 1.0)]).write.parquet(path)
    table = spark.read.parquet(path)
    for figures in (metrics.confusion_counts(table), metrics.per_class_metrics(table)):
        plan = figures._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == 1
