"""Classifiers fitted with Spark ML, with the settings of the original jobs.

Rows carry ``features`` as an array of doubles; it becomes an ML vector only
at the estimator boundary. Fitting is distributed by Spark ML (split
statistics for trees, gradient aggregates for linear models); only the fitted
model reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.parsing import label_text

VEC = "_vec"


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(VEC, array_to_vector(F.col(col)))


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    """Binary tree: Gini impurity, depth 5, 32 bins."""
    return DecisionTreeClassifier(featuresCol=VEC, labelCol="label", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(num_trees: int = 3, max_depth: int = 4, max_bins: int = 32, seed: int = 99) -> RandomForestClassifier:
    """Forest of 3 trees, every feature at every split, Gini, depth 4, 32 bins, seed 99.

    Predicts the class with the largest sum of leaf class probabilities.
    """
    return RandomForestClassifier(featuresCol=VEC, labelCol="label", numTrees=num_trees,
                                  featureSubsetStrategy="all", impurity="gini", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)


def boosted_trees(max_iter: int = 20, max_depth: int = 10, step: float = 0.1, seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees with log loss: 20 iterations, depth 10, step 0.1."""
    return GBTClassifier(featuresCol=VEC, labelCol="label", lossType="logistic", maxIter=max_iter,
                         maxDepth=max_depth, stepSize=step, seed=seed)


def linear_svm(max_iter: int = 210, reg: float = 0.01) -> LinearSVC:
    """Hinge loss with L2 0.01, no intercept and no feature scaling."""
    return LinearSVC(featuresCol=VEC, labelCol="label", maxIter=max_iter, regParam=reg,
                     fitIntercept=False, standardization=False)


def logistic_regression() -> LogisticRegression:
    """Binary logistic regression without intercept or penalty."""
    return LogisticRegression(featuresCol=VEC, labelCol="label", family="binomial", regParam=0.0,
                              fitIntercept=False)


def perceptron(layers: list[int], block_size: int = 128, seed: int = 1234, max_iter: int = 100) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol=VEC, labelCol="label", layers=layers,
                                          blockSize=block_size, seed=seed, maxIter=max_iter)


def fit(estimator, train: DataFrame):
    return estimator.fit(with_vector(train.select("label", "features")))


def predict(model, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted model; returns `keep` columns plus prediction, and the
    class-1 probability or raw margin when the model has them."""
    keep = keep or ["line_id", "label"]
    out = model.transform(with_vector(rows))
    cols = [*keep, F.col("prediction").cast("double").alias("prediction")]
    if "probability" in out.columns:
        cols.append(vector_to_array(F.col("probability"))[1].alias("probability"))
    if "rawPrediction" in out.columns:
        cols.append(vector_to_array(F.col("rawPrediction"))[1].alias("raw"))
    return out.select(*cols)


def margins(model, rows: DataFrame) -> DataFrame:
    """w.x for a linear SVM without intercept, and prediction = margin > 0."""
    scored = model.transform(with_vector(rows))
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return scored.select("line_id", "label", margin.alias("margin")).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def load_tree(path: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    try:
        return RandomForestClassificationModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no stored forest model at {path}") from exc


def load_pipeline(path: str) -> PipelineModel:
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no stored model chain at {path}") from exc


def fit_chain(train: DataFrame, num_trees: int = 10, max_categories: int = 4, seed: int = 1234) -> PipelineModel:
    """Fit label index -> category index -> forest -> label decode as one chain.

    The label index is fitted first, on the training rows only, so the
    decoder can carry its labels; the stored chain therefore maps predicted
    indices back to the original label text and never refits the index.
    """
    rows = chain_input(train.select("label", "features"))
    label_model = StringIndexer(inputCol="label_text", outputCol="indexed_label",
                                stringOrderType="frequencyDesc", handleInvalid="keep").fit(rows)
    stages = [
        label_model,
        VectorIndexer(inputCol=VEC, outputCol="indexed_features", maxCategories=max_categories,
                      handleInvalid="keep"),
        RandomForestClassifier(labelCol="indexed_label", featuresCol="indexed_features",
                               numTrees=num_trees, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(label_model.labelsArray[0])),
    ]
    return Pipeline(stages=stages).fit(rows)


def chain_input(rows: DataFrame) -> DataFrame:
    return with_vector(rows).withColumn("label_text", label_text(F.col("label")))


def apply_chain(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(chain_input(rows)).select(*keep, "predicted_label")


# ---------------------------------------------------------------------------
# Tree structure


def saved_forest_nodes(spark, path: str) -> DataFrame:
    """Node table of a stored forest: (tree, id, prediction, left, right, feature, threshold, categories).

    Read straight from the model's Parquet data, so the structure comes from
    storage rather than from the fitted object in memory.
    """
    data = spark.read.parquet(f"{path}/data")
    return data.select(
        F.col("treeID").cast("int").alias("tree"),
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("nodeData.split.numCategories").alias("categories"),
    )


def leaf_rules(nodes: list[dict]) -> list[dict]:
    """Rule path of every leaf of one tree, given its node rows.

    A tree has at most 2^(depth+1) - 1 nodes, so this walk is over a small,
    bounded structure. Features are 0-based.
    """
    by_id = {n["id"]: n for n in nodes}
    out: list[dict] = []
    stack = [(0, [], 0)]
    while stack:
        nid, rule, depth = stack.pop()
        node = by_id[nid]
        if node["left"] is None or node["left"] < 0:
            out.append({"leaf": nid, "rule": " and ".join(rule), "prediction": float(node["prediction"]),
                        "depth": depth})
            continue
        feature = node["feature"]
        values = node["split_values"]
        if node["categories"] is None or node["categories"] < 0:
            thr = values[0]
            left = f"feature {feature} <= {thr!r}"
            right = f"feature {feature} > {thr!r}"
        else:
            cats = ", ".join(repr(v) for v in sorted(values))
            left = f"feature {feature} in {{{cats}}}"
            right = f"feature {feature} not in {{{cats}}}"
        stack.append((node["right"], rule + [right], depth + 1))
        stack.append((node["left"], rule + [left], depth + 1))
    return sorted(out, key=lambda r: r["leaf"])
