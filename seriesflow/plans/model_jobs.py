"""Batch jobs that fit, store, reload and evaluate Spark ML classifiers.

Training and test rows come from the series lines (folder train / test,
label -1 read as 0). Models are fitted by Spark ML on the cluster; results
are DataFrames of per-row predictions or small metric tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import features as feat
from seriesflow.operators import knn
from seriesflow.operators import metrics
from seriesflow.operators import models as ml
from seriesflow.operators.knn_model import KNNClassifier, KNNModel
from seriesflow.plans.series_jobs import scan_libsvm_points, sparse_lines, train_test, weighted_f1_by
from seriesflow.session import new_run_dir, stable_dir
from seriesflow.sources import series as src

log = logging.getLogger(__name__)

BINARY = [0.0, 1.0]


def _binary_confusion(scored: DataFrame) -> DataFrame:
    return metrics.confusion_counts(scored, classes=BINARY)


def _log_error(scored: DataFrame, what: str) -> float | None:
    err = metrics.error_rate(scored).first()["error"]
    log.info("%s test error: %s", what, err)
    return err


# ---------------------------------------------------------------------------
# Per-row predictions


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.decision_tree(), train)
    return ml.predict(model, test).select("line_id", "label", "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.random_forest(), train)
    return ml.predict(model, test).select("line_id", "label", "prediction", "probability")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.boosted_trees(), train)
    return ml.predict(model, test).select("line_id", "label", "prediction")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.linear_svm(), train)
    return ml.margins(model, test).select("line_id", "label", "margin", "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.logistic_regression(), train)
    scored = ml.predict(model, test)
    return scored.select("line_id", "label", "probability",
                         F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def _sparse_split(spark: SparkSession, data_dir: str, seed: int = 1234):
    # Kept, since fitting reads the points many times.
    points = scan_libsvm_points(spark, data_dir).checkpoint()
    log.info("LIBSVM lines rejected: %s", sparse_lines(spark, data_dir).count() - points.count())
    parts = feat.split_parts(points, (0.6, 0.4), seed)
    return parts.filter("part = 0").drop("part"), parts.filter("part = 1").drop("part")


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """4-5-4-3 network on the sparse points; part 0 of a 60/40 split trains, part 1 is scored."""
    train, test = _sparse_split(spark, data_dir)
    model = ml.fit(ml.perceptron([4, 5, 4, 3]), train)
    return ml.predict(model, test).select("line_id", "label", "prediction")


def mlp_multiclass_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = mlp_classify(spark, data_dir)
    w = metrics.weighted_metrics(scored)
    rows = metrics.accuracy(scored).select("rows")
    long_w = w.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
        for n in ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]])).alias("m")).select("m.*")
    return long_w.unionByName(rows.select(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")))


def mlp_series_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """96-5-4-2 network on the wide series form; train/ fits, test/ is scored."""
    from seriesflow.plans.series_jobs import _wide_cast

    rows = src.wide_series(_wide_cast(spark, data_dir, keep=("line_id", "folder")), keep=("folder",))
    train = rows.filter(F.col("folder") == src.TRAIN)
    test = rows.filter(F.col("folder") == src.TEST)
    model = ml.fit(ml.perceptron([96, 5, 4, 2]), train)
    return ml.predict(model, test).select("line_id", "label", "prediction")


# ---------------------------------------------------------------------------
# Hold-out evaluations


def forest_holdout_eval(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Confusion counts of a forest on the test rows; its model and its rules are stored under `run_dir`."""
    run_dir = run_dir or new_run_dir(spark, "forest_eval")
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.random_forest(), train)
    model.write().overwrite().save(f"{run_dir}/model")
    forest_leaf_report(spark, f"{run_dir}/model", train).write.mode("overwrite").parquet(f"{run_dir}/rules")
    log.info("rules of the forest: %s/rules", run_dir)
    scored = ml.predict(model, test).checkpoint()
    _log_error(scored, "forest")
    return _binary_confusion(scored)


def boosted_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.boosted_trees(), train)
    scored = ml.predict(model, test).checkpoint()
    _log_error(scored, "boosted trees")
    return _binary_confusion(scored)


def svm_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of raw margins, accuracy at threshold 0 and the four confusion cells, as (metric, value)."""
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.linear_svm(), train)
    scored = ml.margins(model, test).withColumnRenamed("margin", "score").persist()
    try:
        auc = metrics.roc_auc(scored).select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
        acc = metrics.accuracy(scored).select(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
        cells = _binary_confusion(scored).select(
            F.concat(F.lit("n_"), F.col("label").cast("string"), F.lit("_"), F.col("prediction").cast("string")).alias("metric"),
            F.col("n").cast("double").alias("value"))
        return _materialize(auc.unionByName(acc).unionByName(cells))
    finally:
        scored.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Write a small result to the checkpoint folder so its inputs can be released."""
    return df.checkpoint(eager=True)


def logistic_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.logistic_regression(), train)
    scored = ml.predict(model, test).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    # The confusion counts feed the log line and every figure: compute them once.
    confusion = _binary_confusion(scored).checkpoint()
    log.info("logistic confusion: %s", [tuple(r) for r in confusion.collect()])
    per_class = metrics.per_class_from_confusion(confusion)
    weighted = metrics.weighted_from_per_class(per_class)
    total = confusion.agg(F.sum("n").alias("support"))
    overall = weighted.withColumn("_j", F.lit(1)).join(total.withColumn("_j", F.lit(1)), "_j").select(
        F.lit(None).cast("double").alias("class"), F.col("support").cast("bigint"),
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
        F.col("weighted_fpr").alias("fpr"), F.col("weighted_f1").alias("f1"))
    return per_class.select("class", "support", "precision", "recall", "fpr", "f1").unionByName(overall)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and error of every binary classifier fitted on the same rows."""
    train, test = train_test(spark, data_dir)
    train = train.persist()
    test = test.persist()
    try:
        scored = {
            "knn": knn.knn_classify(test, train, 3),
            "decision_tree": ml.predict(ml.fit(ml.decision_tree(), train), test),
            "random_forest": ml.predict(ml.fit(ml.random_forest(), train), test),
            "boosted_trees": ml.predict(ml.fit(ml.boosted_trees(), train), test),
            "linear_svm": ml.margins(ml.fit(ml.linear_svm(), train), test),
            "logistic_regression": ml.predict(ml.fit(ml.logistic_regression(), train), test),
        }
        parts = [s.select(F.lit(name).alias("model"), "label", F.col("prediction").cast("double"))
                 for name, s in scored.items()]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        result = union.groupBy("model").agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        ).select("model", F.col("rows").cast("bigint"), F.col("correct").cast("bigint"),
                 (F.col("correct") / F.col("rows")).alias("accuracy"),
                 (1.0 - F.col("correct") / F.col("rows")).alias("error"))
        return _materialize(result)
    finally:
        train.unpersist()
        test.unpersist()


# ---------------------------------------------------------------------------
# Store and reload


def forest_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the forest of a data folder is stored for later scoring jobs."""
    return stable_dir(spark, "models", "forest", _slug(data_dir))


def chain_model_dir(spark: SparkSession, data_dir: str) -> str:
    return stable_dir(spark, "models", "forest_chain", _slug(data_dir))


def _slug(path: str) -> str:
    import hashlib

    return hashlib.md5(path.rstrip("/").encode()).hexdigest()[:12]


def tree_fit_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the tree, store it, reload it and compare the reloaded predictions."""
    train, test = train_test(spark, data_dir)
    model = ml.fit(ml.decision_tree(), train)
    path = model_dir or new_run_dir(spark, "tree") + "/model"
    model.write().overwrite().save(path)
    reloaded = ml.load_tree(path)
    live = ml.predict(model, test).select("line_id", F.col("prediction").alias("_live"))
    again = ml.predict(reloaded, test).select("line_id", "label", "prediction")
    return again.join(live, "line_id").select(
        "line_id", "label", "prediction", (F.col("prediction") == F.col("_live")).alias("same"))


def forest_fit_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the 3-tree forest, store it (overwriting) and report each stored tree's size."""
    train, _ = train_test(spark, data_dir)
    model = ml.fit(ml.random_forest(), train)
    path = model_dir or forest_model_dir(spark, data_dir)
    model.write().overwrite().save(path)
    nodes = ml.saved_forest_nodes(spark, path)
    depth_rows = []
    for tree in sorted({r["tree"] for r in nodes.select("tree").distinct().collect()}):
        tree_nodes = [r.asDict() for r in nodes.filter(F.col("tree") == tree).collect()]
        leaves = ml.leaf_rules(tree_nodes)
        depth_rows.append((tree, len(tree_nodes), max(leaf["depth"] for leaf in leaves)))
    return spark.createDataFrame(depth_rows, "tree int, nodes int, depth int")


def forest_load_score(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load the stored forest (never refit) and report confusion counts on the test rows."""
    path = model_dir or forest_model_dir(spark, data_dir)
    model = ml.load_forest(path)
    _, test = train_test(spark, data_dir)
    scored = ml.predict(model, test).checkpoint()
    _log_error(scored, "stored forest")
    return _binary_confusion(scored)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forest tree's leaves with rule path, prediction and training rows reaching it."""
    train, _ = train_test(spark, data_dir)
    model = ml.fit(ml.random_forest(), train)
    path = new_run_dir(spark, "forest_rules") + "/model"
    model.write().overwrite().save(path)
    return forest_leaf_report(spark, path, train)


def forest_leaf_report(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    nodes = ml.saved_forest_nodes(spark, path)
    leaf_rows = []
    for tree in sorted({r["tree"] for r in nodes.select("tree").distinct().collect()}):
        tree_nodes = [r.asDict() for r in nodes.filter(F.col("tree") == tree).collect()]
        # Leaves are numbered in pre-order, the numbering of the model's leaf column.
        for number, leaf in enumerate(ml.leaf_rules(tree_nodes)):
            leaf_rows.append((tree, number, leaf["rule"], leaf["prediction"]))
    leaves = spark.createDataFrame(leaf_rows, "tree int, leaf int, rule string, prediction double")
    # The stored form, since a fitted model brings its training summary into every task.
    model = ml.load_forest(path)
    model.setLeafCol("_leaves")
    per_row = model.transform(ml.with_vector(rows)).select(
        F.posexplode(_vector_values("_leaves")).alias("tree", "leaf"))
    counts = per_row.groupBy(F.col("tree").cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf")).agg(
        F.count("*").alias("rows"))
    return leaves.join(counts, ["tree", "leaf"], "left").select(
        "tree", "leaf", "rule", "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def _vector_values(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def forest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = ml.fit_chain(train)
    return ml.apply_chain(model, test, ["line_id", "label"])


def forest_chain_fit_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Split the cast CSV rows 70/30 by seeded hash, fit the chain on part 0, store it, score part 1."""
    from seriesflow.plans.series_jobs import _wide_cast

    rows = src.wide_series(_wide_cast(spark, data_dir))
    parts = feat.split_parts(rows, (0.7, 0.3), 1234)
    train = parts.filter("part = 0").drop("part")
    test = parts.filter("part = 1").drop("part")
    model = ml.fit_chain(train)
    path = model_dir or chain_model_dir(spark, data_dir)
    model.write().overwrite().save(path)
    scored = ml.apply_chain(model, test, ["line_id", "label"])
    err = scored.agg(F.avg((F.col("label").cast("string") != F.col("predicted_label")).cast("double"))).first()[0]
    log.info("forest chain test error: %s", err)
    return scored


# ---------------------------------------------------------------------------
# Selection of a projected neighbour model


def select_projected_knn(train: DataFrame, widths: list[int], ks: list[int], folds: int = 5, seed: int = 7) -> list[tuple]:
    """(pca_k, k, mean_f1) for every pair of the grid, by cross-validation of the whole chain.

    For each fold one projection is fitted on the other folds, at the greatest
    width; one search at the greatest k serves every k of a width.
    """
    rows = train.withColumn("fold", feat.fold_of("line_id", folds, seed)).checkpoint()
    scored = None
    for fold in range(folds):
        own, others = rows.filter(F.col("fold") == fold), rows.filter(F.col("fold") != fold)
        if own.isEmpty() or others.isEmpty():
            continue
        widest = KNNClassifier(pcaK=max(widths), k=max(ks)).fit(others)
        for width in widths:
            lists = widest.narrowed(width).neighbors(own, max(ks))
            votes = F.explode(F.array(*[F.struct(F.lit(width).alias("pca_k"), F.lit(k).alias("k"),
                                                 knn.majority_vote(F.col("nb_labels"), k).alias("prediction")) for k in ks]))
            part = lists.select("fold", "label", votes.alias("v")).select("fold", "label", "v.*")
            scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return [(width, k, None) for width in widths for k in ks]
    means = weighted_f1_by(scored, ["pca_k", "k", "fold"]).groupBy("pca_k", "k").agg(F.avg("f1").alias("mean_f1"))
    return sorted(tuple(r) for r in means.collect())


def pca_knn_model_selection(spark: SparkSession, data_dir: str, widths=(1, 2, 8), ks=(1, 3, 5), model_dir: str | None = None) -> DataFrame:
    """Cross-validated F1 of every projection width and k; the best chain is refitted, stored, reloaded and evaluated.

    Equal figures (to 9 decimals) go to the smaller width, then the smaller k.
    """
    train, test = train_test(spark, data_dir)
    grid = select_projected_knn(train, list(widths), list(ks))
    best = min(grid, key=lambda row: (-round(row[2] or 0.0, 9), row[0], row[1]))
    model = KNNClassifier(pcaK=best[0], k=best[1]).fit(train)
    path = model_dir or stable_dir(spark, "models", "pca_knn", _slug(data_dir))
    model.write().overwrite().save(path)
    figures = [metrics.accuracy(m.transform(rows)).first()["accuracy"] for m, rows in ((model, train), (KNNModel.load(path), test))]
    return spark.createDataFrame(
        [(*row, row is best, *(figures if row is best else (None, None))) for row in grid],
        "pca_k int, k int, mean_f1 double, best boolean, train_accuracy double, test_accuracy double")
