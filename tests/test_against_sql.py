"""Jobs compared with the DuckDB SQL that states their results, on the stored tables."""

import math
import os

import duckdb
import pytest

from seriesflow.plans import cleaning, delivery
from seriesflow.plans import series_jobs as jobs
from seriesflow.plans import series_sql as sql
from seriesflow.streaming import feed_jobs

CASES = [
    ("scan_labeled_series", jobs.scan_labeled_series, sql.VALID_SERIES_LINES),
    ("quarantine_series_lines", jobs.quarantine_series_lines, sql.REJECTED_SERIES_LINES),
    ("remap_labels", jobs.remap_labels, sql.REMAPPED_SERIES),
    ("threshold_scores", jobs.threshold_scores, sql.THRESHOLDED_SCORES),
    ("filter_outcomes", jobs.filter_outcomes, sql.CORRECT_OUTCOMES),
    ("accuracy", jobs.accuracy, sql.SCORED_ACCURACY),
    ("error_rate", jobs.error_rate, sql.SCORED_ERROR_RATE),
    ("confusion_matrix", jobs.confusion_matrix, sql.SCORED_CONFUSION),
    ("roc_auc", jobs.roc_auc, sql.SCORED_ROC_AUC),
    ("class_counts", jobs.class_counts, sql.SCORED_CLASS_COUNTS),
    ("per_class_metrics", jobs.per_class_metrics, sql.SCORED_PER_CLASS),
    ("weighted_metrics", jobs.weighted_metrics, sql.SCORED_WEIGHTED),
    ("preview_rows", jobs.preview_rows, sql.SCORED_PREVIEW),
    ("knn_join", jobs.knn_join, sql.KNN_NEIGHBORS),
    ("knn_classify", jobs.knn_classify, sql.KNN_PREDICTIONS),
    ("knn_holdout_confusion", jobs.knn_holdout_confusion, sql.KNN_CONFUSION),
    ("knn_in_sample", jobs.knn_in_sample, sql.KNN_IN_SAMPLE),
    ("generalization_report", jobs.generalization_report, sql.KNN_GENERALIZATION),
    ("train_test_split", jobs.train_test_split, sql.SPARSE_SPLIT_PARTS),
    ("scan_libsvm", jobs.scan_libsvm_points, sql.VALID_LIBSVM_POINTS),
    ("index_labels", jobs.index_labels, sql.TEST_LABEL_INDEX),
    ("stream_event_decode", feed_jobs.stream_event_decode, sql.DECODED_EVENTS),
    ("clean_training_series", cleaning.clean_training_series, sql.CLEANED_TRAINING_LINES),
    ("relay_delivery_report", delivery.relay_delivery_report, sql.RELAY_DELIVERIES),
    ("event_feed_replay", feed_jobs.event_feed_replay, sql.REPLAYED_FEED),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ["series_lines", "feed_events", "landing_lines", "sparse_points"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, tables, name, job, query):
    folder, con = tables
    df = job(spark, folder)
    ref = con.execute(query)
    assert df.columns == [d[0] for d in ref.description]
    assert _rows(df.collect()) == _rows(ref.fetchall())
