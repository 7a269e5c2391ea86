"""Exact and approximate k-nearest-neighbour search and classification.

Spark has no neighbour join, so the distance work runs in an Arrow kernel
(see knn_kernel) while Spark decides where the rows go:

* **Broadcast plan** - when the training table is small enough (a read
  capped at ``max_broadcast_bytes`` worth of rows proves it), the training
  matrix is broadcast once and every query partition is scored in place
  with ``mapInArrow``. Queries are never shuffled.
* **Cells plan** - otherwise the training rows are stored in cells with
  bounds (see cells), and a query is compared only with cells that can hold
  one of its neighbours.

Neighbours are ordered by (squared distance, neighbour id) in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.operators.cells import BLOCK_ROWS, CELL_ROWS, CellIndex
from seriesflow.operators.knn_kernel import PACKED_FIELDS, matrix, numbers, packed_neighbors, top_k

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_WIDTH_HINT = 96  # expected vector width, used only to turn the byte limit into a row limit
# The approximate search aims a little above the 0.9 that its users count on.
TARGET_RECALL = 0.95
SAMPLED_QUERIES = 400


# ---------------------------------------------------------------------------
# Spark plans


def _size_estimate(n_rows: int, width: int) -> int:
    return n_rows * (width * 8 + 32)


def _training_rows(train: DataFrame, features: str, train_id: str, train_label: str | None, group: str | None) -> DataFrame:
    label = F.col(train_label) if train_label and train_label in train.columns else F.lit(None)
    groups = [F.col(group).cast("long").alias("_tg")] if group else []
    return train.select(F.col(train_id).cast("long").alias("_tid"), F.col(features).alias("_tf"),
                        label.cast("double").alias("_tl"), *groups)


class NeighborIndex:
    """A training table prepared once for repeated neighbour searches.

    The plan is chosen when the index is built: a read capped at the row
    limit implied by ``max_broadcast_bytes`` either returns the whole table,
    which is then broadcast once, or proves the table too large, in which case
    its rows are stored in cells. Either is reused by every later search, e.g.
    every micro-batch of a stream.
    """

    def __init__(self, train: DataFrame, *, features: str = "features", train_id: str = "line_id",
                 train_label: str | None = "label", exclude_group: str | None = None,
                 max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, cell_rows: int = CELL_ROWS,
                 block_rows: int = BLOCK_ROWS):
        self.features = features
        self.exclude_group = exclude_group
        self.payload = self.cells = None
        # Kept until the index is built, as a large table is read again to place its rows.
        rows = _training_rows(train, features, train_id, train_label, exclude_group).persist()
        # Read at most the broadcast limit plus one row: the size bound is
        # proven by the read itself, and a larger table is never collected.
        max_rows = max_broadcast_bytes // _size_estimate(1, _WIDTH_HINT)
        table = rows.limit(max_rows + 1).toArrow()
        if not table.num_rows:
            raise ValueError("the training table is empty; k-NN needs at least one training row")
        if table.num_rows <= max_rows and _size_estimate(
                table.num_rows, matrix(table.column("_tf")[:1]).shape[1]) <= max_broadcast_bytes:
            self.payload = train.sparkSession.sparkContext.broadcast((
                matrix(table["_tf"]), numbers(table["_tid"]), numbers(table["_tl"], float),
                numbers(table["_tg"]) if exclude_group else None))
        else:
            self.cells = CellIndex(rows, rows.count(), cell_rows, block_rows)
        rows.unpersist()

    @property
    def broadcast(self) -> bool:
        return self.payload is not None

    def search(self, queries: DataFrame, k: int, *, query_key: str | list[str] = "line_id",
               drop_features: bool = True) -> DataFrame:
        if self.payload is not None:
            return _broadcast_plan(self.payload, queries, k, self.features, self.exclude_group, drop_features)
        keys = [query_key] if isinstance(query_key, str) else list(query_key)
        return _cells_plan(self.cells, queries, k, keys, self.features, self.exclude_group, drop_features)

    def release(self) -> None:
        if self.payload is not None:
            self.payload.unpersist()


def knn_search(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    *,
    query_key: str | list[str] = "line_id",
    features: str = "features",
    train_id: str = "line_id",
    train_label: str | None = "label",
    exclude_group: str | None = None,
    drop_features: bool = True,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Packed neighbour lists: the query columns plus nb_ids, nb_dist2, nb_labels.

    Each list holds the min(k, eligible training rows) nearest training rows
    ordered by (squared distance, id). ``query_key`` names columns that
    identify a query's content (repeated keys must carry equal features); it
    is used only by the cells plan. With ``exclude_group``, a query never
    gets a neighbour whose group value equals its own (used for folds).
    """
    index = NeighborIndex(train, features=features, train_id=train_id, train_label=train_label,
                          exclude_group=exclude_group, max_broadcast_bytes=max_broadcast_bytes,
                          cell_rows=cell_rows, block_rows=block_rows)
    return index.search(queries, k, query_key=query_key, drop_features=drop_features)


def _output_schema(queries: DataFrame, features: str, drop_features: bool) -> T.StructType:
    fields = [f for f in queries.schema.fields if not (drop_features and f.name == features)]
    return T.StructType(fields + PACKED_FIELDS)


def _broadcast_plan(payload, queries, k, features, exclude_group, drop_features):
    schema = _output_schema(queries, features, drop_features)
    out_names = [f.name for f in schema.fields]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, labels, groups = payload.value
        for batch in batches:
            own = numbers(batch.column(exclude_group)) if groups is not None else None
            found = top_k(matrix(batch.column(features), rows.shape[1]), rows, ids, k, own, groups)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns.update(zip([f.name for f in PACKED_FIELDS], packed_neighbors(*found, ids, labels)))
            yield pa.RecordBatch.from_arrays([columns[n] for n in out_names], names=out_names)

    return queries.mapInArrow(score, schema)


def _keyed_queries(queries: DataFrame, keys: list[str], features: str, group: str | None, *others: Column) -> DataFrame:
    excluded = F.col(group).cast("long") if group else F.lit(None).cast("long")
    return queries.select(F.struct(*keys).alias("_qk"), F.col(features).alias("_qf"), excluded.alias("_qg"), *others)


def _cells_plan(cells: CellIndex, queries: DataFrame, k: int, keys: list[str], features: str, group: str | None,
                drop_features: bool) -> DataFrame:
    """Repeated queries are searched once and joined back at the end.

    The other columns are stored with the queries, which are so computed only once.
    """
    others = F.struct(*[F.col(c) for c in queries.columns if c != features]).alias("_others")
    asked = cells.located(_keyed_queries(queries, keys, features, group, others))
    found = cells.search(asked, k)
    kept = asked.select("_qk", "_others", *([] if drop_features else ["_qf"]))
    return kept.join(found, "_qk").select(
        *[F.col("_qf").alias(c) if c == features else F.col("_others")[c].alias(c)
          for c in queries.columns if not (drop_features and c == features)], *[f.name for f in PACKED_FIELDS])


# ---------------------------------------------------------------------------
# Results built from packed lists


def explode_neighbors(packed: DataFrame, keep: list[str], id_name: str = "neighbor_id") -> DataFrame:
    """One row per (query, neighbour) with distance and 1-based rank."""
    zipped = F.arrays_zip(F.col("nb_ids").alias("i"), F.col("nb_dist2").alias("d"), F.col("nb_labels").alias("l"))
    return packed.select(*keep, F.posexplode(zipped).alias("_pos", "_nb")).select(
        *keep,
        F.col("_nb.i").alias(id_name),
        F.sqrt(F.col("_nb.d")).alias("distance"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def majority_vote(labels: Column, k: int | None = None) -> Column:
    """The most frequent label of a (bounded) neighbour list; ties go to the smaller label."""
    if k is not None:
        labels = F.slice(labels, 1, k)
    tally = F.transform(
        F.array_distinct(labels),
        lambda lab: F.struct((-F.size(F.filter(labels, lambda x: x == lab))).alias("neg"), lab.alias("label")),
    )
    return F.array_sort(tally)[0]["label"]


def knn_join(queries: DataFrame, train: DataFrame, k: int = 3, *, query_id: str = "line_id",
             train_id: str = "line_id", **options) -> DataFrame:
    """Each query's k nearest training rows: (query_id, neighbor_id, distance, rank)."""
    packed = knn_search(queries.select(query_id, "features"), train, k, query_key=query_id,
                        train_id=train_id, **options)
    return explode_neighbors(packed, [query_id])


def knn_predict(queries: DataFrame, train: DataFrame, k: int = 3, *, query_key="line_id",
                prediction_col: str = "prediction", **options) -> DataFrame:
    """Query rows (without features) plus the majority label of their k neighbours."""
    packed = knn_search(queries, train, k, query_key=query_key, **options)
    return packed.withColumn(prediction_col, majority_vote(F.col("nb_labels"))).drop("nb_ids", "nb_dist2", "nb_labels")


def knn_classify(test: DataFrame, train: DataFrame, k: int = 3, **options) -> DataFrame:
    """(line_id, label, prediction) for each test row."""
    scored = knn_predict(test.select("line_id", "label", "features"), train, k, **options)
    return scored.select("line_id", "label", "prediction")


# ---------------------------------------------------------------------------
# Approximate search


def knn_join_partitioned(queries: DataFrame, train: DataFrame, k: int = 3, *, recall: float = TARGET_RECALL,
                         query_id: str = "line_id", train_id: str = "line_id", cell_rows: int = CELL_ROWS,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """As `knn_join`, but each query is compared only with the rows in its nearest cells.

    How many cells that takes for the wanted share of true neighbours is
    measured on a sample of the queries. Every query gets min(k, training rows)
    neighbours with true distances. With one cell the result is exact.
    """
    rows = _training_rows(train, "features", train_id, None, None)
    n_train = rows.count()
    if not n_train:
        raise ValueError("the training table is empty; k-NN needs at least one training row")
    cells = CellIndex(rows, n_train, cell_rows, block_rows)
    asked = _keyed_queries(queries, [query_id], "features", None).dropDuplicates(["_qk"])
    share = min(1.0, SAMPLED_QUERIES / max(asked.count(), 1))
    sample = asked.where(F.pmod(F.xxhash64("_qk", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = cells.search(asked, k, only=cells.cells_for_recall(sample, k, recall))
    return explode_neighbors(found.select(F.col(f"_qk.{query_id}").alias(query_id), "nb_ids", "nb_dist2", "nb_labels"), [query_id])
