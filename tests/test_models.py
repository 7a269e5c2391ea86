"""Fitted models: accuracy floors on held-out series, stored models agree after reload."""

import os

import pytest
from pyspark.sql import functions as F

from seriesflow.operators import metrics
from seriesflow.plans import model_jobs, series_jobs


def acc(df, label="label", prediction="prediction"):
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


@pytest.mark.parametrize("job", ["decision_tree", "random_forest", "boosted_trees", "linear_svm",
                                 "logistic_regression", "mlp_classify", "mlp_series_eval"])
def test_accuracy_floor(spark, sf001, job):
    assert acc(getattr(model_jobs, job)(spark, sf001)) >= 0.70


def test_forest_probability_is_a_probability(spark, sf001):
    rows = model_jobs.random_forest(spark, sf001).select("probability").collect()
    assert all(0.0 <= r[0] <= 1.0 for r in rows)


def test_tree_reload_agrees(spark, sf001, scratch):
    out = model_jobs.tree_fit_save(spark, sf001, os.path.join(scratch, "tree"))
    assert out.filter(~F.col("same")).count() == 0


def test_forest_store_then_load(spark, sf001, scratch):
    path = os.path.join(scratch, "forest")
    sizes = model_jobs.forest_fit_save(spark, sf001, path).collect()
    assert len(sizes) == 3 and all(r["depth"] <= 4 for r in sizes)
    confusion = model_jobs.forest_load_score(spark, sf001, path)
    total = confusion.agg(F.sum("n")).first()[0]
    correct = confusion.filter("label = prediction").agg(F.sum("n")).first()[0]
    assert total == series_jobs.train_test(spark, sf001)[1].count()
    assert correct / total >= 0.70


def test_missing_stored_forest_fails_clearly(spark, sf001, scratch):
    with pytest.raises(FileNotFoundError):
        model_jobs.forest_load_score(spark, sf001, os.path.join(scratch, "nothing"))


def test_tree_rules_rows_sum_to_training_rows(spark, sf001):
    rules = model_jobs.tree_rules(spark, sf001)
    n_train = series_jobs.train_test(spark, sf001)[0].count()
    per_tree = {r["tree"]: r["s"] for r in rules.groupBy("tree").agg(F.sum("rows").alias("s")).collect()}
    assert set(per_tree) == {0, 1, 2} and all(v == n_train for v in per_tree.values())
    assert all(r["rule"].count(" and ") <= 3 for r in rules.collect())


def test_chain_decodes_true_labels(spark, sf001):
    out = model_jobs.forest_chain(spark, sf001)
    assert acc(out.withColumn("l", F.col("label").cast("string")), "l", "predicted_label") >= 0.70


def test_model_comparison_knn_row_is_exact(spark, sf001):
    cmp = {r["model"]: r for r in model_jobs.model_comparison(spark, sf001).collect()}
    knn = metrics.accuracy(series_jobs.knn_classify(spark, sf001)).first()
    assert cmp["knn"]["correct"] == knn["correct"] and cmp["knn"]["rows"] == knn["rows"]
    assert all(r["accuracy"] >= 0.70 for r in cmp.values())
