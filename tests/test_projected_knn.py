"""PCA and k-NN as one estimator: against NumPy, saved and reloaded, and chosen by cross-validation."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from seriesflow.operators.knn_model import KNNClassifier, KNNModel
from seriesflow.plans import model_jobs, series_jobs


@pytest.fixture(scope="module")
def series(spark, data_root):
    return [(np.array([r["line_id"] for r in rows]), np.array([r["label"] for r in rows]), np.array([r["features"] for r in rows]))
            for rows in (part.orderBy("line_id").collect() for part in series_jobs.train_test(spark, os.path.join(data_root, "sf0.01")))]


def plain_chain(train, test, width, k):
    """Predictions of k-NN on the first principal components of the training rows."""
    _, labels, x = train
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :width]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(width)])
    found = []
    for row in test[2] @ axes:
        near = labels[np.argsort(((x @ axes - row) ** 2).sum(axis=1), kind="stable")[:k]]
        values, counts = np.unique(near, return_counts=True)
        found.append(values[counts.argmax()])
    return np.array(found)


def weighted_f1(labels, predicted):
    total = 0.0
    for value in np.unique(labels):
        hit = np.sum((labels == value) & (predicted == value))
        total += np.sum(labels == value) * 2 * hit / max(np.sum(labels == value) + np.sum(predicted == value), 1)
    return total / len(labels)


def test_saved_chain_predicts_as_before(spark, sf001, scratch, series):
    train, test = series_jobs.train_test(spark, sf001)
    model = KNNClassifier(pcaK=2, k=5).fit(train)
    expected = plain_chain(*series, 2, 5).tolist()
    model.save(f"{scratch}/model")
    pipeline = Pipeline(stages=[KNNClassifier(pcaK=2, k=5)]).fit(train)
    pipeline.save(f"{scratch}/pipeline")
    for chain in (model, KNNModel.load(f"{scratch}/model"), PipelineModel.load(f"{scratch}/pipeline")):
        assert [r["prediction"] for r in chain.transform(test).orderBy("line_id").collect()] == expected
    assert model.narrowed(1).components == model.components[:1]


def test_selection_covers_both_parameters(spark, sf001, scratch, series):
    train, test = series
    rows = {(r["pca_k"], r["k"]): r for r in model_jobs.pca_knn_model_selection(spark, sf001, model_dir=f"{scratch}/best").collect()}
    assert sorted(rows) == [(w, k) for w in (1, 2, 8) for k in (1, 3, 5)]
    fold = np.array([int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) % 5 for i in train[0]])
    for (width, k), row in rows.items():
        scores = [weighted_f1(train[1][fold == f], plain_chain(
            [part[fold != f] for part in train], [part[fold == f] for part in train], width, k)) for f in range(5)]
        assert row["mean_f1"] == pytest.approx(np.mean(scores), abs=1e-9)
    best = [key for key, row in rows.items() if row["best"]]
    assert best == [min(rows, key=lambda key: (-round(rows[key]["mean_f1"], 9), key))]
    for name, part in (("train_accuracy", train), ("test_accuracy", test)):
        assert rows[best[0]][name] == pytest.approx(np.mean(plain_chain(train, part, *best[0]) == part[1]))
        assert all(row[name] is None for row in rows.values() if not row["best"])
