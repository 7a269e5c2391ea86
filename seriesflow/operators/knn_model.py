"""k-NN, with or without a projection before it, as one Spark ML estimator.

It can sit in a Pipeline or a CrossValidator. The fitted model's state is its
training table, kept as a DataFrame (never collected by the model itself), and
the few components that rows are projected on; both can be saved. Scoring
delegates to the neighbour search, which picks its plan by checked size.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable,
    MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators import features as feat
from seriesflow.operators import knn

_SEEN = "_projected"


class _KNNParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    k = Param(Params._dummy(), "k", "number of neighbours", typeConverter=TypeConverters.toInt)
    pcaK = Param(Params._dummy(), "pcaK", "principal components that rows are projected on first; 0 for none",
                 typeConverter=TypeConverters.toInt)
    idCol = Param(Params._dummy(), "idCol", "column that orders tied neighbours", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(k=3, pcaK=0, idCol="line_id", featuresCol="features", labelCol="label", predictionCol="prediction")


def _as_array(df: DataFrame, col: str) -> DataFrame:
    if isinstance(df.schema[col].dataType, VectorUDT):
        return df.withColumn(col, vector_to_array(F.col(col)))
    return df


class KNNClassifier(Estimator, _KNNParams, DefaultParamsWritable, DefaultParamsReadable):
    """Majority vote of the k nearest training rows (Euclidean; ties by id, then smaller label)."""

    @keyword_only
    def __init__(self, *, k=3, pcaK=0, idCol="line_id", featuresCol="features", labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "KNNModel":
        feats = self.getFeaturesCol()
        rows = _as_array(dataset, feats).select(
            F.col(self.getOrDefault(self.idCol)).alias("line_id"),
            F.col(self.getLabelCol()).cast("double").alias("label"),
            F.col(feats).alias("features"))
        width = self.getOrDefault(self.pcaK)
        components = feat.fit_components(rows, width) if width else []
        if components:
            rows = feat.project(rows, components, out="features")
        return self._copyValues(KNNModel(rows, components))


class KNNModel(Model, _KNNParams, MLWritable, MLReadable):
    """The training rows as the search sees them (line_id, label, features) and the components they lie on."""

    def __init__(self, train: DataFrame | None = None, components: list[list[float]] | None = None):
        super().__init__()
        self.train = train
        self.components = components or []

    def narrowed(self, width: int) -> "KNNModel":
        """The same model on its first `width` components, which do not depend on the later ones."""
        rows = self.train.withColumn("features", F.slice("features", 1, width))
        return self._copyValues(KNNModel(rows, self.components[:width]))._set(pcaK=width)

    def neighbors(self, dataset: DataFrame, k: int) -> DataFrame:
        """`dataset` with the lists of each row's k nearest training rows, as `knn_search` returns them."""
        feats = self.getFeaturesCol()
        rows = _as_array(dataset, feats)
        rows = feat.project(rows, self.components, feats, _SEEN) if self.components else rows.withColumn(_SEEN, F.col(feats))
        train = self.train.withColumnRenamed("features", _SEEN)
        return knn.knn_search(rows, train, k, query_key=self.getOrDefault(self.idCol), features=_SEEN)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.neighbors(dataset, self.getOrDefault(self.k)).withColumn(
            self.getPredictionCol(), knn.majority_vote(F.col("nb_labels"))).drop("nb_ids", "nb_dist2", "nb_labels")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: KNNModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"components": self.model.components})
        self.model.train.write.parquet(f"{path}/rows")


class _ModelReader(MLReader):
    def load(self, path: str) -> KNNModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = KNNModel(self.sparkSession.read.parquet(f"{path}/rows"), metadata["components"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
