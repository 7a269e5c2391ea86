"""Batch jobs over the labelled series tables.

Each public function takes a SparkSession and the folder that holds the
tables and returns a DataFrame; none collects data rows. Shared inputs:

* training rows - valid lines of folder ``train``, label -1 read as 0;
* test rows - the same for folder ``test``;
* scored rows - test rows with score = the 67th value and prediction =
  score > 0, a deliberately simple scorer whose metrics can be checked.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import features as feat
from seriesflow.operators import knn
from seriesflow.operators import metrics
from seriesflow.operators.knn_model import KNNClassifier
from seriesflow.session import new_run_dir, table_path
from seriesflow.sources import series as src
from seriesflow.sources.text_formats import scan_libsvm

log = logging.getLogger(__name__)

SCORE_POSITION = 66  # 0-based position of the raw score inside a series


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_series_lines(spark, data_dir)


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return src.train_test_series(lines(spark, data_dir))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, label, score, prediction) for every test row."""
    _, test = train_test(spark, data_dir)
    scored = test.select("line_id", "label", F.col("features")[SCORE_POSITION].alias("score"))
    return feat.threshold_scores(scored, 0.0)


# ---------------------------------------------------------------------------
# Ingest


def scan_labeled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_labeled_series(lines(spark, data_dir))


def quarantine_series_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write good rows and quarantined lines as tables; return the quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    result = src.quarantine_series_lines(lines(spark, data_dir), f"{out_dir}/good", f"{out_dir}/quarantine")
    return spark.read.parquet(result.quarantine_path)


def _wide_cast(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    """The lines as a cast wide table, written once to the checkpoint folder.

    Writing it keeps the 97 column expressions from being inlined into
    later filters (which would re-split every line once per column).
    """
    return src.cast_columns(src.wide_from_lines(lines(spark, data_dir), keep=keep)).checkpoint()


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide_cast(spark, data_dir)


def select_columns(spark: SparkSession, data_dir: str, label_col: str = "_c0") -> DataFrame:
    return src.select_columns(_wide_cast(spark, data_dir), label_col)


def assemble_features(spark: SparkSession, data_dir: str, report: Observation | None = None) -> DataFrame:
    """Rows with all values; `report` receives the rows read and rejected once the result has been computed."""
    wide = _wide_cast(spark, data_dir).withColumnRenamed("_c0", "label")
    cols = src.wide_column_names()[1:]
    return src.assemble_features(wide, cols, report=report)


def remap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.remap_labels(src.scan_labeled_series(lines(spark, data_dir)).select("line_id", "label", "features"))


def convert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.convert_vectors(src.scan_labeled_series(lines(spark, data_dir)).select("line_id", "features"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return feat.index_labels(train, test).select("line_id", "label", "label_index")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    index = feat.LabelIndex.fit(train)
    indexed = index.transform(test)
    return index.decode(indexed).select("line_id", "label_index", "predicted_label")


def pca_project(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return feat.pca_project(train, test, k)


def threshold_scores(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    return feat.threshold_scores(scored_rows(spark, data_dir), t).select("line_id", "score", "prediction")


def filter_outcomes(spark: SparkSession, data_dir: str, keep: str = "correct") -> DataFrame:
    return feat.filter_outcomes(scored_rows(spark, data_dir), keep).select("line_id", "label", "prediction")


# ---------------------------------------------------------------------------
# Sparse points


def sparse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sparse_points"))


def scan_libsvm_points(spark: SparkSession, data_dir: str, report: Observation | None = None) -> DataFrame:
    """Valid points; `report` receives the lines read and rejected once the result has been computed."""
    return scan_libsvm(sparse_lines(spark, data_dir), report=report)


def index_features(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    points = scan_libsvm_points(spark, data_dir)
    recoded, slots = feat.index_features(points, max_categories)
    return recoded.select("line_id", "features",
                          F.array(*[F.lit(s) for s in slots]).cast("array<int>").alias("categorical"))


def train_test_split(spark: SparkSession, data_dir: str, weights=(0.6, 0.4), seed: int = 1234) -> DataFrame:
    return feat.split_parts(scan_libsvm_points(spark, data_dir), weights, seed).select("line_id", "part")


# ---------------------------------------------------------------------------
# Metrics of the scored rows


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(scored_rows(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_rate(scored_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(scored_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_rows(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_counts(scored_rows(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.per_class_metrics(scored_rows(spark, data_dir))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_metrics(scored_rows(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return metrics.preview_rows(scored_rows(spark, data_dir).select("line_id", "label", "prediction"), n)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every figure reads the scored rows; write them once so the lines are parsed once.
    return metrics.metrics_report(scored_rows(spark, data_dir).checkpoint())


# ---------------------------------------------------------------------------
# Nearest neighbours


def knn_join(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return knn.knn_join(test.select("line_id", "features"), train, k)


def knn_join_partitioned(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return knn.knn_join_partitioned(test.select("line_id", "features"), train, k)


def knn_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return knn.knn_classify(test, train, k)


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fitted 3-NN model to every test row."""
    train, test = train_test(spark, data_dir)
    model = KNNClassifier(k=3).fit(train)
    return model.transform(test).select("line_id", "label", "prediction")


def knn_holdout_confusion(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, test = train_test(spark, data_dir)
    scored = knn.knn_classify(test, train, k)
    train_classes = train.select("label").distinct()
    return _confusion_with_classes(scored, train_classes)


def _confusion_with_classes(scored: DataFrame, extra_labels: DataFrame) -> DataFrame:
    """Confusion counts over the classes of `scored` and of `extra_labels`.

    The extra labels take part as rows that count nothing, so the grid is
    built in the same single aggregate.
    """
    marker = extra_labels.select("label", F.col("label").alias("prediction"), F.lit(0).alias("w"))
    rows = scored.select("label", "prediction", F.lit(1).alias("w")).unionByName(marker)
    return metrics.full_grid(rows.groupBy("label", "prediction").agg(F.sum("w").alias("n")))


def knn_in_sample(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, _ = train_test(spark, data_dir)
    return knn.knn_classify(train, train, k)


def generalization_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, test = train_test(spark, data_dir)
    in_sample = knn.knn_classify(train, train, k).withColumn("split", F.lit("train"))
    out_sample = knn.knn_classify(test, train, k).withColumn("split", F.lit("test"))
    both = in_sample.unionByName(out_sample)
    return both.groupBy("split").agg(
        F.count("*").alias("rows"),
        (F.count_if(F.col("label") == F.col("prediction")) / F.count("*")).alias("accuracy"),
    )


def pca_knn_chain(spark: SparkSession, data_dir: str, pca_k: int = 1, k: int = 3) -> DataFrame:
    """Projection and classifier fitted as one estimator, applied to the test rows."""
    train, test = train_test(spark, data_dir)
    return KNNClassifier(pcaK=pca_k, k=k).fit(train).transform(test).select("line_id", "label", "prediction")


def _cv_predictions(train: DataFrame, ks: list[int], folds: int, seed: int) -> DataFrame:
    """Out-of-fold k-NN predictions for each k, from one neighbour search at max(k).

    Every training row is scored against the rows of the other folds in a
    single pass (the fold is an exclusion group, not a separate job).
    """
    with_fold = train.withColumn("fold", feat.fold_of("line_id", folds, seed))
    packed = knn.knn_search(with_fold.select("line_id", "label", "fold", "features"), with_fold, max(ks),
                            exclude_group="fold")
    votes = [F.struct(F.lit(k).alias("k"), knn.majority_vote(F.col("nb_labels"), k).alias("prediction")) for k in ks]
    return packed.select("line_id", "label", "fold", F.explode(F.array(*votes)).alias("v")).select(
        "line_id", "label", "fold", "v.k", "v.prediction")


def weighted_f1_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Support-weighted F1 per group of `keys` from one confusion aggregate."""
    counts = scored.groupBy(*keys, "label", "prediction").agg(F.count("*").alias("n"))
    return metrics.per_class_from_confusion(counts, tuple(keys)).groupBy(*keys).agg(
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("f1"))


def cross_validate_knn(spark: SparkSession, data_dir: str, k: int = 3, folds: int = 5, seed: int = 7) -> DataFrame:
    train, _ = train_test(spark, data_dir)
    preds = _cv_predictions(train, [k], folds, seed)
    per_fold = weighted_f1_by(preds, ["fold"]).select(F.col("fold").cast("int"), F.lit("weighted_f1").alias("metric"),
                                                       F.col("f1").alias("value"))
    mean = per_fold.agg(F.avg("value").alias("value")).select(
        F.lit(None).cast("int").alias("fold"), F.lit("weighted_f1").alias("metric"), "value")
    return per_fold.unionByName(mean)


def grid_search_knn(spark: SparkSession, data_dir: str, grid=(3,), folds: int = 5, seed: int = 7) -> DataFrame:
    """Mean fold F1 per k; the best k (ties to the first in grid order) is refit and scored on test."""
    from pyspark.sql import Window

    ks = list(grid)
    train, test = train_test(spark, data_dir)
    preds = _cv_predictions(train, ks, folds, seed)
    fold_f1 = weighted_f1_by(preds, ["k", "fold"])
    # One row per k, kept because both the choice and the report read it.
    means = fold_f1.groupBy("k").agg(F.avg("f1").alias("mean_f1")).checkpoint()
    order = F.create_map(*[x for i, k in enumerate(ks) for x in (F.lit(k), F.lit(i))])
    ranked = means.withColumn("_o", order[F.col("k")]).withColumn(
        "best", F.row_number().over(Window.orderBy(F.desc("mean_f1"), "_o")) == 1)
    best_k = ranked.filter("best").first()["k"]
    test_acc = metrics.accuracy(knn.knn_classify(test, train, int(best_k))).select("accuracy").first()["accuracy"]
    return ranked.select(
        F.col("k").cast("int"), "mean_f1", "best",
        F.when(F.col("best"), F.lit(test_acc)).cast("double").alias("test_accuracy"))


def knn_model_selection(spark: SparkSession, data_dir: str, k: int = 3, folds: int = 5, seed: int = 7) -> DataFrame:
    """Cross-validated 3-NN selection on the wide CSV form, with in-sample and hold-out figures.

    The wide rows are cast and checked (all 97 fields finite); the label
    index is fitted on training rows only. As in the original job the
    projection stage never reaches the classifier, so the selected model is
    plain k-NN, refit on all training rows.
    """
    wide = _wide_cast(spark, data_dir, keep=("line_id", "folder"))
    # The cast rows feed five computations; they are computed once.
    rows = src.wide_series(wide, keep=("folder",)).checkpoint()
    log.info("wide rows rejected: %s", wide.count() - rows.count())
    train = rows.filter(F.col("folder") == src.TRAIN).drop("folder")
    test = rows.filter(F.col("folder") == src.TEST).drop("folder")
    index = feat.LabelIndex.fit(train)
    log.info("label index fitted on training rows: %s", index.labels)
    cv = weighted_f1_by(_cv_predictions(train, [k], folds, seed), ["fold"]).agg(F.avg("f1").alias("cv_f1"))
    train_acc = metrics.accuracy(knn.knn_classify(train, train, k)).select(F.col("accuracy").alias("train_accuracy"))
    test_scored = knn.knn_classify(test, train, k)
    test_stats = test_scored.agg(
        (F.count_if(F.col("label") == F.col("prediction")) / F.count("*")).alias("test_accuracy"),
        F.count("*").alias("test_rows"),
        F.count_if(F.col("label") == 1.0).alias("test_label_1"),
        F.count_if(F.col("label") != 1.0).alias("test_label_0"),
        F.count_if(F.col("prediction") == 1.0).alias("test_predicted_1"),
    )
    one = F.lit(1)
    return (cv.withColumn("_j", one).join(train_acc.withColumn("_j", one), "_j")
            .join(test_stats.withColumn("_j", one), "_j").select(
                "cv_f1", "train_accuracy", "test_accuracy", F.col("test_rows").cast("bigint"),
                F.col("test_label_1").cast("bigint"), F.col("test_label_0").cast("bigint"),
                F.col("test_predicted_1").cast("bigint")))


