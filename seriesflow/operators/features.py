"""Feature preparation: label remapping and indexing, vector conversion,
category detection, projection, splits and thresholds.

Fitting steps (label index, category maps, principal components) reduce the
training rows to small summaries with Spark ML; applying them is a column
expression, so scoring never leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.parsing import dot, label_text, remap_label, unit_interval


def remap_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Label -1 becomes 0; every other label is kept."""
    return df.withColumn(label, remap_label(F.col(label)))


def to_vector(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    """Array column to an ML dense vector column."""
    return df.withColumn(out or col, array_to_vector(F.col(col)))


def to_array(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    """ML vector column (dense or sparse) to an array of doubles."""
    return df.withColumn(out or col, vector_to_array(F.col(col)))


def convert_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    """Round trip array -> ML vector -> array; values are unchanged."""
    return to_array(to_vector(df, col), col)


# ---------------------------------------------------------------------------
# Label index


class LabelIndex:
    """Labels encoded 0..n-1, most frequent first, ties by label text ascending.

    Fitted once on training rows; test frequencies never change it. A label
    not seen in training maps to null.
    """

    def __init__(self, model):
        self.model = model

    @property
    def labels(self) -> list[str]:
        return list(self.model.labelsArray[0])

    @classmethod
    def fit(cls, train: DataFrame, label: str = "label") -> "LabelIndex":
        indexer = StringIndexer(inputCol="_label_text", outputCol="label_index",
                                stringOrderType="frequencyDesc", handleInvalid="keep")
        return cls(indexer.fit(train.select(label_text(F.col(label)).alias("_label_text"))))

    def transform(self, df: DataFrame, label: str = "label", out: str = "label_index") -> DataFrame:
        mapping = F.create_map(*[x for i, lab in enumerate(self.labels) for x in (F.lit(lab), F.lit(float(i)))])
        return df.withColumn(out, mapping[label_text(F.col(label))])

    def decode(self, df: DataFrame, index: str = "label_index", out: str = "predicted_label") -> DataFrame:
        labels = F.array(*[F.lit(x) for x in self.labels])
        idx = F.col(index)
        valid = idx.isNotNull() & (idx >= 0) & (idx < len(self.labels))
        return df.withColumn(out, F.when(valid, F.element_at(labels, idx.cast("int") + 1)))

    def index_to_string(self, input_col: str = "prediction", output_col: str = "predicted_label") -> IndexToString:
        return IndexToString(inputCol=input_col, outputCol=output_col, labels=self.labels)


def index_labels(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows with label_index from an index fitted on the training rows."""
    return LabelIndex.fit(train).transform(test)


# ---------------------------------------------------------------------------
# Category detection for vector slots


def index_features(df: DataFrame, max_categories: int = 4, col: str = "features") -> tuple[DataFrame, list[int]]:
    """Recode slots with at most `max_categories` distinct values as category indices.

    Value 0.0 (if present) gets index 0, the others ascending indices in
    increasing value order; other slots are unchanged. Returns the recoded
    rows (features as an array) and the sorted categorical slots.
    """
    vec = to_vector(df, col, "_vec")
    model = VectorIndexer(inputCol="_vec", outputCol="_idx", maxCategories=max_categories).fit(vec)
    slots = sorted(int(s) for s in model.categoryMaps.keys())
    out = model.transform(vec).withColumn(col, vector_to_array(F.col("_idx"))).drop("_vec", "_idx")
    return out, slots


# ---------------------------------------------------------------------------
# Principal components


def fit_components(train: DataFrame, k: int = 1, col: str = "features") -> list[list[float]]:
    """Top-k eigenvectors of the training rows' sample covariance.

    Each component is signed so that its largest-magnitude entry is positive,
    which makes projections repeatable across runs and engines.
    """
    model = PCA(k=k, inputCol="_vec", outputCol="_pca").fit(to_vector(train.select(col), col, "_vec"))
    matrix = model.pc.toArray()
    components = []
    for j in range(matrix.shape[1]):
        v = matrix[:, j]
        pivot = int(abs(v).argmax())
        sign = 1.0 if v[pivot] >= 0 else -1.0
        components.append([float(sign * x) for x in v])
    return components


def project(df: DataFrame, components: list[list[float]], col: str = "features", out: str = "pca") -> DataFrame:
    """Dot products of each (uncentred) row with the components, as an array."""
    comps = [F.array(*[F.lit(x) for x in c]) for c in components]
    return df.withColumn(out, F.array(*[dot(F.col(col), c) for c in comps]))


def pca_project(train: DataFrame, test: DataFrame, k: int = 1) -> DataFrame:
    return project(test, fit_components(train, k)).select("line_id", "pca")


# ---------------------------------------------------------------------------
# Splits and thresholds


def split_parts(df: DataFrame, weights=(0.6, 0.4), seed: int = 1234, key: str = "line_id") -> DataFrame:
    """Add `part`: the index of the weight interval holding the row's hash.

    The hash of ``'<seed>:<key>'`` does not depend on partitioning or on the
    engine, so the split is the same on any cluster.
    """
    total = float(sum(weights))
    u = unit_interval(seed, F.col(key))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    return df.withColumn("part", part.cast("int"))


def fold_of(key: str = "line_id", folds: int = 5, seed: int = 7):
    from seriesflow.functions.parsing import unit_hash
    return F.pmod(unit_hash(seed, F.col(key)), F.lit(folds)).cast("int")


def threshold_scores(df: DataFrame, t: float = 0.0, score: str = "score", out: str = "prediction") -> DataFrame:
    """Prediction 1.0 when score > t, else 0.0 (a score equal to t gives 0.0)."""
    return df.withColumn(out, F.when(F.col(score) > F.lit(t), F.lit(1.0)).otherwise(F.lit(0.0)))


def filter_outcomes(df: DataFrame, keep: str = "correct", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Only the correctly classified ('correct') or misclassified ('wrong') rows."""
    if keep == "correct":
        return df.filter(F.col(label) == F.col(prediction))
    if keep == "wrong":
        return df.filter(~(F.col(label) == F.col(prediction)))
    raise ValueError("keep must be 'correct' or 'wrong'")
