"""Neighbour search in tables too large to broadcast: training rows are stored in cells with bounds.

Rows are turned towards the training rows' principal axes. Their first
coordinates, and the length of what these leave over, place each row in a cell:
a box from repeated halving at the median. The distance from a query to a cell's
box is never more than that to any row in it. So a query first searches the
cell it lies in, and afterwards only cells whose box is nearer than the k-th
neighbour found there; all others cannot hold a nearer one.

Axes and cuts come from a bounded sample, while every row counts for the boxes,
so the result is exact for any sample. Neighbouring cells form regions. For its
own cell a query is sent to that cell's region; a crowded region is dealt over
several tasks, with its queries or rows repeated only there. For all other cells
nothing is sent: queries and regions are stored as blocks, each task reads a few
of both, and only neighbours that it found are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.operators.knn_kernel import PACKED_FIELDS, matrix, merge_nearest, numbers, packed_neighbors, top_k, top_k_in_reach
from seriesflow.session import scratch_root

CELL_ROWS = 5_000
BLOCK_ROWS = 50_000
MOST_LEVELS = 12
SAMPLE_ROWS = 40_000
AXES = 8
# Queries compared with all boxes at once.
_CHUNK = 256
_CELLS = T.StructField("cells", T.ArrayType(T.IntegerType(), False))
# Regions of training rows that a task holds at once while it compares them with blocks of queries.
_REGIONS_HELD = 4


def packed(table: pa.Table) -> bytes:
    """Some rows as one value, which moves between tasks without being taken apart."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


class Boxes:
    """Where cells lie: the axes, the cuts between cells, and each cell's bounds and number of rows."""

    def __init__(self, sample: np.ndarray, levels: int):
        centred = sample - sample.mean(axis=0)
        self.axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :AXES]
        self.levels = levels
        self.side, self.cut = np.zeros(2 ** levels - 1, np.int64), np.zeros(2 ** levels - 1)
        parts = [self.coordinates(sample)]
        for node in range(2 ** levels - 1):
            rows = parts[node]
            if len(rows):
                self.side[node] = rows.std(axis=0).argmax()
                self.cut[node] = np.median(rows[:, self.side[node]])
            above = rows[:, self.side[node]] > self.cut[node]
            parts += [rows[~above], rows[above]]
        self.low = self.high = self.rows = None

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        turned = x @ self.axes
        rest = np.einsum("ij,ij->i", x, x) - np.einsum("ij,ij->i", turned, turned)
        return np.column_stack([turned, np.sqrt(np.maximum(rest, 0))])

    def cell_of(self, coordinates: np.ndarray) -> np.ndarray:
        node = np.zeros(len(coordinates), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (coordinates[np.arange(len(node)), self.side[node]] > self.cut[node])
        return node - (2 ** self.levels - 1)

    def distances(self, coordinates: np.ndarray, cells: np.ndarray | slice = slice(None)) -> np.ndarray:
        """From each query to the box of each cell (or some cells); infinite for cells without rows."""
        low, high, rows = self.low[cells], self.high[cells], self.rows[cells]
        gap = np.zeros((len(coordinates), len(rows)))
        for axis in range(coordinates.shape[1]):
            own = coordinates[:, axis, None]
            gap += np.maximum(np.maximum(low[:, axis] - own, own - high[:, axis]), 0) ** 2
        return np.where(rows > 0, np.sqrt(gap), np.inf)

    def within(self, coordinates: np.ndarray, reach: np.ndarray, cells: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Whether each cell (or each of some cells) can hold a row no further from a query than its `reach`."""
        return self.distances(coordinates, cells) <= (reach * (1 + 1e-9) + 1e-9)[:, None]

    def nearest(self, coordinates: np.ndarray, k: int, fewest: int) -> list[np.ndarray]:
        """The `fewest` nearest cells of each query, and more where these hold fewer than k rows."""
        order = np.argsort(self.distances(coordinates), axis=1, kind="stable")
        enough = (np.cumsum(self.rows[order], axis=1) < k).sum(axis=1) + 1
        return [row[:n] for row, n in zip(order, np.minimum(np.maximum(enough, fewest), np.count_nonzero(self.rows)))]


class CellIndex:
    """Training rows (`_tid`, `_tf`, `_tl` and, to exclude groups, `_tg`) stored with their cells."""

    def __init__(self, train: DataFrame, n_train: int, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS):
        scratch_root(train.sparkSession)
        levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(n_train / cell_rows))))
        share = F.pmod(F.xxhash64("_tid"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / n_train) * (1 << 30))
        sample = matrix(train.where(share).select("_tf").toArrow().column("_tf"))
        if not len(sample):
            sample = matrix(train.limit(1).select("_tf").toArrow().column("_tf"))
        self.boxes = boxes = Boxes(sample, levels)
        self.block_rows = block_rows
        # Cells next to each other share the leading digits of their binary numbers.
        self.region_digits = max(0, int(math.log2(max(1, block_rows / cell_rows))))
        sides = boxes.axes.shape[1] + 1

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = boxes.coordinates(matrix(batch.column("_tf"), boxes.axes.shape[0]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(boxes.cell_of(at), pa.int32()), *[pa.array(at[:, i]) for i in range(sides)]],
                    names=[*batch.schema.names, "cell", *[f"at{i}" for i in range(sides)]])

        schema = T.StructType([*train.schema.fields, T.StructField("cell", T.IntegerType()),
                               *[T.StructField(f"at{i}", T.DoubleType()) for i in range(sides)]])
        placed = train.mapInArrow(place, schema).checkpoint()
        # One row for each cell.
        bounds = placed.groupBy("cell").agg(F.count("*").alias("n"), *[
            f(f"at{i}") for f in (F.min, F.max) for i in range(sides)]).toArrow()
        found = np.column_stack([numbers(c, float) for c in bounds.columns])
        cells = found[:, 0].astype(np.int64)
        boxes.rows = np.zeros(2 ** levels, np.int64)
        boxes.low, boxes.high = np.full((2 ** levels, sides), np.inf), np.full((2 ** levels, sides), -np.inf)
        boxes.rows[cells], boxes.low[cells], boxes.high[cells] = found[:, 1], found[:, 2:2 + sides], found[:, 2 + sides:]
        self.rows = placed.select(*train.columns, "cell")
        self.sizes = self.rows.groupBy(self._region("cell").alias("region")).agg(F.count("*").alias("n_rows")).checkpoint()
        self._blocks: DataFrame | None = None

    def _region(self, cell: Column | str) -> Column:
        return F.shiftright(cell, self.region_digits)

    def _with_cells(self, queries: DataFrame, pick: Callable[[np.ndarray, pa.RecordBatch], list[np.ndarray]]) -> DataFrame:
        """`queries` with the `cells` that `pick` names for their coordinates."""
        boxes = self.boxes

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _CHUNK):
                    part = batch.slice(start, _CHUNK)
                    cells = pick(boxes.coordinates(matrix(part.column("_qf"))), part)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int32()))],
                                                     names=[*part.schema.names, "cells"])

        return queries.mapInArrow(choose, T.StructType([*queries.schema.fields, _CELLS]))

    def _search_cells(self, queries: DataFrame, k: int) -> DataFrame:
        """The k nearest rows for each query (`_qk`, `_qf`, `_qg`) in its `cells`, in one list for each part of a region."""
        asked = queries.select("_qk", "_qf", "_qg", "cells", F.explode(F.array_distinct(F.transform("cells", self._region))).alias("region"))
        parts = F.broadcast(asked.groupBy("region").agg(F.count("*").alias("n_asked")).join(self.sizes, "region").select(
            "region", F.ceil(F.col("n_asked") / self.block_rows).alias("q_parts"), F.ceil(F.col("n_rows") / self.block_rows).alias("t_parts")))
        # Each part of the queries meets each part of the rows; nearly all regions have one of both.
        asked = asked.join(parts, "region").select(
            "_qk", "_qf", "_qg", F.filter("cells", lambda c: self._region(c) == F.col("region")).alias("cells"), "region",
            F.pmod(F.xxhash64("_qk"), "q_parts").alias("q_part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("t_parts") - 1)).alias("t_part"))
        rows = self.rows.withColumn("region", self._region("cell")).join(parts, "region").select(
            *self.rows.columns, "region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("q_parts") - 1)).alias("q_part"),
            F.pmod(F.xxhash64("_tid"), "t_parts").alias("t_part"))
        grouped = "_tg" in self.rows.columns

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            asking, stored, ids, cell = matrix(left["_qf"]), matrix(right["_tf"]), numbers(right["_tid"]), numbers(right["cell"])
            groups = (numbers(left["_qg"]), numbers(right["_tg"])) if grouped else None
            wanted = left["cells"].combine_chunks()
            who, wanted = np.repeat(np.arange(len(left)), numbers(wanted.value_lengths())), numbers(wanted.flatten())
            positions, dists = np.zeros((len(left), k), np.int64), np.full((len(left), k), np.inf)
            for one in np.unique(cell):
                q, t = who[wanted == one], np.flatnonzero(cell == one)
                found = top_k(asking[q], stored[t], ids[t], k, *((groups[0][q], groups[1][t]) if grouped else ()))
                merge_nearest(positions, dists, q, t, ids, found)
            return pa.Table.from_arrays([left["_qk"], *packed_neighbors(positions, dists, ids, numbers(right["_tl"], float))],
                                        names=["_qk", *[f.name for f in PACKED_FIELDS]])

        key = ["region", "q_part", "t_part"]
        return asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(
            compare, T.StructType([queries.schema["_qk"], *PACKED_FIELDS]))

    def blocks(self) -> DataFrame:
        """The training rows of each region, or of each part of a crowded one, as one value: (region, packed_rows)."""
        if self._blocks is None:
            parts = self.sizes.select("region", F.ceil(F.col("n_rows") / self.block_rows).alias("t_parts"))
            dealt = self.rows.withColumn("region", self._region("cell")).join(F.broadcast(parts), "region").select(
                "region", F.pmod(F.xxhash64("_tid"), "t_parts").alias("t_part"), *self.rows.columns)

            def pack(rows: pa.Table) -> pa.Table:
                return pa.table({"region": rows["region"][:1], "packed_rows": pa.array([packed(rows.drop_columns(["region", "t_part"]))])})

            self._blocks = dealt.groupBy("region", "t_part").applyInArrow(pack, "region int, packed_rows binary").checkpoint()
        return self._blocks

    def located(self, queries: DataFrame) -> DataFrame:
        """`queries`, stored with the cell that each lies in. What is located already stays as it is."""
        if "cells" in queries.columns:
            return queries
        boxes = self.boxes
        return self._with_cells(queries, lambda at, _: boxes.nearest(at, 1, 1)).checkpoint()

    def _bounded(self, queries: DataFrame, k: int) -> DataFrame:
        """Blocks of queries with their `reach`, and the regions with cells in reach: (regions, packed_queries).

        The reach is the distance to the k-th neighbour in a query's own cell, so no neighbour lies beyond it.
        """
        boxes, region_digits = self.boxes, self.region_digits
        first = self.located(queries).select("_qk", "_qf", "_qg", "cells")
        asked = first.withColumn("region", self._region(F.col("cells")[0]))
        parts = F.broadcast(asked.groupBy("region").agg(F.count("*").alias("n_asked")).join(self.sizes, "region").select(
            "region", F.ceil(F.col("n_asked") / (2 * self.block_rows)).alias("q_parts"), F.ceil(F.col("n_rows") / self.block_rows).alias("t_parts")))
        # Any part of a crowded region gives a bound, so each query meets one.
        asked = asked.join(parts, "region").select(
            *first.columns, "region", F.pmod(F.xxhash64("_qk"), "q_parts").alias("q_part"),
            F.pmod(F.xxhash64("_qk", F.lit(1)), "t_parts").alias("t_part"))
        rows = self.rows.withColumn("region", self._region("cell")).join(parts, "region").select(
            *self.rows.columns, "region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("q_parts") - 1)).alias("q_part"),
            F.pmod(F.xxhash64("_tid"), "t_parts").alias("t_part"))
        grouped = "_tg" in self.rows.columns

        def bound(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left):
                return pa.table({"regions": pa.array([], pa.list_(pa.int32())), "packed_queries": pa.array([], pa.binary())})
            # Repeated queries lie in the same group; each is searched once.
            keys = left["_qk"].combine_chunks().flatten()
            names = [str(i) for i in range(len(keys))]
            once = pa.table([*keys, pa.array(np.arange(len(left)))], names=[*names, "at"]).group_by(names).aggregate([("at", "min")])
            left = left.take(once["at_min"])
            asking, own, reach = matrix(left["_qf"]), numbers(left["cells"].combine_chunks().flatten()), np.full(len(left), np.inf)
            if len(right):
                stored, ids, cell = matrix(right["_tf"]), numbers(right["_tid"]), numbers(right["cell"])
                groups = (numbers(left["_qg"]), numbers(right["_tg"])) if grouped else None
                for one in np.unique(own):
                    q, t = np.flatnonzero(own == one), np.flatnonzero(cell == one)
                    if len(t) >= k:
                        reach[q] = np.sqrt(top_k(asking[q], stored[t], ids[t], k, *((groups[0][q], groups[1][t]) if grouped else ()))[1][:, -1])
            at, near = boxes.coordinates(asking), np.zeros(len(boxes.rows), bool)
            for start in range(0, len(at), _CHUNK):
                near |= boxes.within(at[start:start + _CHUNK], reach[start:start + _CHUNK]).any(axis=0)
            regions = np.unique(np.flatnonzero(near & (boxes.rows > 0)) >> region_digits)
            block = left.select(["_qk", "_qf", "_qg"]).append_column("reach", pa.array(reach))
            return pa.table({"regions": pa.array([regions], pa.list_(pa.int32())), "packed_queries": pa.array([packed(block)])})

        key = ["region", "q_part", "t_part"]
        return asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(bound, "regions array<int>, packed_queries binary").checkpoint()

    def search(self, queries: DataFrame, k: int, only: int | None = None) -> DataFrame:
        """`_qk` with its k nearest rows in the columns of PACKED_FIELDS, for queries (`_qk`, `_qf`, `_qg`).

        Queries with the same `_qk` are equal and get one row. They may be `located` before. With `only`, they
        must be distinct; no more than so many cells are searched for a query that
        finds k rows there, and rows in other cells are missed.
        """
        boxes = self.boxes
        if only:
            return best_of(self._search_cells(self._with_cells(queries, lambda at, _: boxes.nearest(at, k, only)).checkpoint(), k), k)
        grouped = "_tg" in self.rows.columns

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for one, other in zip(batch.column("packed_queries"), batch.column("packed_rows")):
                    left, right = unpacked(one), unpacked(other)
                    asking, stored, ids, cell = matrix(left["_qf"]), matrix(right["_tf"]), numbers(right["_tid"]), numbers(right["cell"])
                    groups = (numbers(left["_qg"]), numbers(right["_tg"])) if grouped else None
                    reach, at = numbers(left["reach"], float), boxes.coordinates(asking)
                    positions, dists = np.zeros((len(left), k), np.int64), np.full((len(left), k), np.inf)
                    for place in np.unique(cell):
                        # What was found in the cells before shortens the reach.
                        nearer = np.minimum(reach, np.sqrt(dists[:, -1]))
                        q, t = np.flatnonzero(boxes.within(at, nearer, [place])[:, 0]), np.flatnonzero(cell == place)
                        merge_nearest(positions, dists, q, t, ids, top_k_in_reach(
                            asking[q], stored[t], ids[t], k, nearer[q] ** 2, *((groups[0][q], groups[1][t]) if grouped else ())))
                    dists[dists > (reach ** 2 * (1 + 1e-9) + 1e-9)[:, None]] = np.inf
                    some = np.flatnonzero(np.isfinite(dists[:, 0]))
                    lists = packed_neighbors(positions[some], dists[some], ids, numbers(right["_tl"], float))
                    yield pa.RecordBatch.from_arrays([left["_qk"].combine_chunks().take(pa.array(some)), *lists],
                                                     names=["_qk", *[f.name for f in PACKED_FIELDS]])

        # A stored block of rows is read by each task that compares it, not sent to it.
        rows = self.blocks().coalesce(math.ceil(self.boxes.rows.sum() / (_REGIONS_HELD * self.block_rows)))
        pairs = self._bounded(queries, k).join(rows.hint("shuffle_replicate_nl"), F.array_contains("regions", F.col("region")))
        lists = pairs.select("packed_queries", "packed_rows").mapInArrow(compare, T.StructType([queries.schema["_qk"], *PACKED_FIELDS]))
        # Written, as the comparison is the costly part and some callers read its result twice.
        return best_of(lists, k).checkpoint()

    def cells_for_recall(self, queries: DataFrame, k: int, recall: float) -> int:
        """How many cells to search so that a share `recall` of the true neighbours of some sampled `queries` is found."""
        boxes = self.boxes
        truth = self.search(queries, k).join(queries, "_qk").select("_qf", F.explode("nb_ids").alias("_tid")).join(
            self.rows.select("_tid", "cell"), "_tid").select("_qf", "cell").toArrow()
        if not len(truth):
            return 1
        order = np.argsort(boxes.distances(boxes.coordinates(matrix(truth["_qf"]))), axis=1, kind="stable")
        place = (order == numbers(truth["cell"])[:, None]).argmax(axis=1)
        return 1 + int(np.quantile(place, recall, method="higher"))


def best_of(lists: DataFrame, k: int) -> DataFrame:
    """One list of the k nearest for each `_qk`, from any number of lists."""
    merged = F.array_sort(F.flatten(F.collect_list(F.arrays_zip(
        F.col("nb_dist2").alias("d"), F.col("nb_ids").alias("i"), F.col("nb_labels").alias("l")))))
    return lists.groupBy("_qk").agg(F.slice(merged, 1, k).alias("best")).select(
        "_qk", F.col("best.i").alias("nb_ids"), F.col("best.d").alias("nb_dist2"), F.col("best.l").alias("nb_labels"))
