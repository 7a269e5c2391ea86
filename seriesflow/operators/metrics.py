"""Evaluation metrics of scored rows, returned as DataFrames.

All figures derive from two small aggregates: the confusion counts (one row
per (label, prediction) pair, so at most classes^2 rows whatever the data
size) and, for the ROC curve, per-score counts. Rows are aggregated where
they lie (partial aggregation before the shuffle); only the tiny aggregates
move further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct, accuracy (null on empty input)."""
    return scored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).select(
        "rows", F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"),
    )


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, wrong, error (null on empty input)."""
    return scored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) != F.col(prediction)).alias("wrong"),
    ).select(
        "rows", F.coalesce("wrong", F.lit(0)).cast("bigint").alias("wrong"),
        F.try_divide(F.col("wrong").cast("double"), F.col("rows")).alias("error"),
    )


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: list[float] | None = None) -> DataFrame:
    """(label, prediction, n) for every pair over the class grid, zero cells included.

    The grid is every value seen as a label or a prediction, plus any
    ``classes`` given.
    """
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("n"))
    return full_grid(counts, classes)


def full_grid(counts: DataFrame, classes: list[float] | None = None) -> DataFrame:
    """Counted (label, prediction, n) cells spread over all pairs of their classes.

    The cells (at most classes^2) are gathered in one row, from which both the
    grid and its counts are read, so the scored rows are computed once.
    """
    cells = counts.agg(F.collect_list(F.struct("label", "prediction", F.col("n").cast("bigint").alias("n"))).alias("cells"))
    seen = F.flatten(F.transform("cells", lambda c: F.array(c["label"], c["prediction"])))
    if classes:
        seen = F.concat(seen, F.array(*[F.lit(float(c)) for c in classes]))
    grid = cells.select("cells", F.array_distinct(F.array_compact(seen)).alias("classes"))
    pairs = grid.select("cells", "classes", F.explode("classes").alias("label")).select(
        "cells", "label", F.explode("classes").alias("prediction"))
    here = F.filter("cells", lambda c: (c["label"] == F.col("label")) & (c["prediction"] == F.col("prediction")))
    return pairs.select("label", "prediction", F.coalesce(F.get(here, F.lit(0))["n"], F.lit(0)).cast("bigint").alias("n"))


def class_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                 positive: float = 1.0) -> DataFrame:
    """One row: total, label_1, label_other, predicted_1, predicted_other; never null."""
    agg = scored.agg(
        F.count("*").alias("total"),
        F.count_if(F.col(label) == positive).alias("label_1"),
        F.count_if(F.col(prediction) == positive).alias("predicted_1"),
    )
    return agg.select(
        F.col("total").cast("bigint"),
        F.coalesce("label_1", F.lit(0)).cast("bigint").alias("label_1"),
        (F.col("total") - F.coalesce("label_1", F.lit(0))).cast("bigint").alias("label_other"),
        F.coalesce("predicted_1", F.lit(0)).cast("bigint").alias("predicted_1"),
        (F.col("total") - F.coalesce("predicted_1", F.lit(0))).cast("bigint").alias("predicted_other"),
    )


def per_class_from_confusion(confusion: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Precision, recall, false-positive rate and F1 per class from confusion counts.

    Any zero denominator gives 0.0. With `keys`, each group of them has its own
    counts and figures.
    """
    n, hit = F.col("n"), F.col("label") == F.col("prediction")
    none = F.lit(0).cast("bigint")
    # Each cell counts for the class of its label and, when wrong, against the class predicted.
    sides = F.array(
        F.struct(F.col("label").alias("class"), n.alias("support"), F.when(hit, n).otherwise(none).alias("tp"), none.alias("fp")),
        F.struct(F.col("prediction").alias("class"), none.alias("support"), none.alias("tp"),
                 F.when(hit, none).otherwise(n).alias("fp")))
    out = confusion.select(*keys, F.explode(sides).alias("side")).groupBy(*keys, F.col("side.class").alias("class")).agg(
        F.sum("side.support").alias("support"), F.sum("side.tp").alias("tp"), F.sum("side.fp").alias("fp")
    ).withColumn("total", F.sum("support").over(Window.partitionBy(*(keys or [F.lit(1)])))).select(
        *keys, "class", "support",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(F.col("fp"), F.col("total") - F.col("support")).alias("fpr"),
    )
    return out.withColumn(
        "f1", _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def per_class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return per_class_from_confusion(confusion_counts(scored, label, prediction))


def weighted_from_per_class(per_class: DataFrame) -> DataFrame:
    """Support-weighted precision, recall, F1 and FPR, plus accuracy; null on empty input."""
    agg = per_class.agg(
        F.sum("support").alias("n"),
        F.sum(F.col("support") * F.col("recall")).alias("tp"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
        F.sum(F.col("support") * F.col("fpr")).alias("wfpr"),
    )
    n = F.col("n")
    return agg.select(
        F.try_divide(F.col("tp"), n).alias("accuracy"),
        F.try_divide(F.col("wp"), n).alias("weighted_precision"),
        F.try_divide(F.col("wr"), n).alias("weighted_recall"),
        F.try_divide(F.col("wf"), n).alias("weighted_f1"),
        F.try_divide(F.col("wfpr"), n).alias("weighted_fpr"),
    )


def weighted_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return weighted_from_per_class(per_class_metrics(scored, label, prediction))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = 64) -> DataFrame:
    """Unbinned area under the ROC curve: one row (positives, negatives, auc).

    Scores are first reduced to one row per distinct score; null when a class
    is missing.
    """
    return roc_auc_of_counts(scored.filter(F.col(label).isin(0.0, 1.0)).groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"),
        F.count_if(F.col(label) == 0.0).alias("neg"),
    ), buckets)


def roc_auc_of_counts(per_score: DataFrame, buckets: int = 64) -> DataFrame:
    """`roc_auc` from the positives and negatives at each distinct score: (s, pos, neg).

    AUC = sum over distinct scores s of pos(s) * (negatives below s +
    neg(s)/2), divided by P*N, in double precision. The running
    count of negatives below each score is computed per score range
    (ranges cut at approximate quantiles, so each holds a bounded share of
    the distinct scores) plus the total of all lower ranges; no step sorts
    all scores in one task.
    """
    cuts = per_score.agg(F.percentile_approx("s", [i / buckets for i in range(1, buckets)], 1000)).first()[0] or []
    cut_arr = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    ranged = per_score.withColumn("b", F.size(F.filter(cut_arr, lambda c: c < F.col("s"))))
    in_range = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("neg_below_local", F.coalesce(F.sum("neg").over(in_range), F.lit(0)))
    range_tot = ranged.groupBy("b").agg(F.sum("neg").alias("neg_b"))
    lower = range_tot.withColumn(
        "neg_before", F.coalesce(F.sum("neg_b").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0))).select("b", "neg_before")
    contrib = local.join(F.broadcast(lower), "b").select(
        (F.col("pos") * (F.col("neg_below_local") + F.col("neg_before") + F.col("neg") / 2.0)).alias("c"),
        "pos", "neg")
    agg = contrib.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("c").alias("C"))
    return agg.select(
        F.coalesce("P", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("N", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("C") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def class_name(c) -> str:
    return str(float(c))


def metrics_report(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str = "score") -> DataFrame:
    """Every figure as (metric, value) rows: rows, accuracy, error, auc, the
    weighted figures and precision_c, recall_c, f1_c per class c ('1.0')."""
    confusion = confusion_counts(scored, label, prediction)
    per_class = per_class_from_confusion(confusion)
    weighted = weighted_from_per_class(per_class)
    acc = accuracy(scored, label, prediction)
    err = error_rate(scored, label, prediction)
    auc = roc_auc(scored, score, label)
    def long(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")
        ).select("m.metric", "m.value")

    fixed = (long(acc, ["rows", "accuracy"]).unionByName(long(err, ["error"])).unionByName(long(auc, ["auc"]))
             .unionByName(long(weighted, ["weighted_precision", "weighted_recall", "weighted_f1"])))
    cls = per_class.select(F.col("class").cast("string").alias("c"), "precision", "recall", "f1").select(
        F.explode(F.array(
            F.struct(F.concat(F.lit("precision_"), "c").alias("metric"), F.col("precision").alias("value")),
            F.struct(F.concat(F.lit("recall_"), "c").alias("metric"), F.col("recall").alias("value")),
            F.struct(F.concat(F.lit("f1_"), "c").alias("metric"), F.col("f1").alias("value")),
        )).alias("m")).select("m.metric", "m.value")
    return fixed.unionByName(cls)


def preview_rows(scored: DataFrame, n: int = 5, order_by: str = "line_id") -> DataFrame:
    """The n rows with the smallest `order_by` (a top-n, not a full sort)."""
    return scored.orderBy(order_by).limit(n)
