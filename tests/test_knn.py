"""k-NN search against a NumPy brute force, on both plans, with ties and odd sizes."""

import numpy as np
import pyarrow as pa
import pytest

from seriesflow.operators import knn
from seriesflow.operators.cells import CellIndex, unpacked
from seriesflow.operators.knn_kernel import top_k, top_k_in_reach


def brute(q, t, t_ids, k):
    out = []
    for row in q:
        d2 = ((t - row) ** 2).sum(1)
        order = np.lexsort((t_ids, d2))[:k]
        out.append([(int(t_ids[i]), float(d2[i])) for i in order])
    return out


def frames(spark, n_train=60, n_query=25, width=5, seed=3, dup=True):
    rng = np.random.default_rng(seed)
    t = rng.normal(size=(n_train, width)).round(1)
    if dup:
        t[5] = t[4]  # a repeated training vector: tied distances, broken by id
        t[7] = t[4]
    q = rng.normal(size=(n_query, width)).round(1)
    q[0] = t[4]
    t_ids = np.arange(100, 100 + n_train)
    labels = rng.integers(0, 2, n_train).astype(float)
    train = spark.createDataFrame([(int(i), float(l), [float(x) for x in v]) for i, l, v in zip(t_ids, labels, t)],
                                  "line_id bigint, label double, features array<double>")
    queries = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in enumerate(q)],
                                    "line_id bigint, features array<double>")
    return train, queries, q, t, t_ids, labels


@pytest.mark.parametrize("cells", [False, True])
def test_exact_neighbours_match_brute_force(spark, cells):
    train, queries, q, t, t_ids, _ = frames(spark)
    opts = dict(max_broadcast_bytes=0, cell_rows=9, block_rows=5) if cells else {}
    got = knn.knn_join(queries, train, 4, **opts).collect()
    want = brute(q, t, t_ids, 4)
    by_q = {}
    for r in got:
        by_q.setdefault(r["line_id"], []).append((r["rank"], r["neighbor_id"], r["distance"]))
    for qi, exp in enumerate(want):
        rows = sorted(by_q[qi])
        assert [r[1] for r in rows] == [e[0] for e in exp]
        assert np.allclose([r[2] ** 2 for r in rows], [e[1] for e in exp])
        assert [r[0] for r in rows] == [1, 2, 3, 4]
    assert sorted(by_q[0])[0][1:] == (104, 0.0)


def test_k_above_training_size_and_vote_ties(spark):
    train = spark.createDataFrame([(1, 1.0, [0.0]), (2, 0.0, [1.0])], "line_id bigint, label double, features array<double>")
    queries = spark.createDataFrame([(10, 0.0, [0.5])], "line_id bigint, label double, features array<double>")
    rows = knn.knn_join(queries.select("line_id", "features"), train, 3).collect()
    assert len(rows) == 2 and rows[0]["neighbor_id"] == 1
    pred = knn.knn_classify(queries, train, 3).first()
    assert pred["prediction"] == 0.0  # one vote each: the smaller label wins


def test_empty_training_table_fails(spark):
    train = spark.createDataFrame([], "line_id bigint, label double, features array<double>")
    queries = spark.createDataFrame([(1, [0.0])], "line_id bigint, features array<double>")
    with pytest.raises(ValueError):
        knn.knn_join(queries, train, 3).collect()


@pytest.mark.parametrize("cells", [False, True])
def test_exclusion_groups(spark, cells):
    train, _, _, t, t_ids, _ = frames(spark, dup=False)
    grouped = train.selectExpr("*", "cast(line_id % 3 as int) as fold")
    opts = dict(max_broadcast_bytes=0, cell_rows=9) if cells else {}
    packed = knn.knn_search(grouped, grouped, 3, exclude_group="fold", **opts).collect()
    assert len(packed) == len(t)
    for r in packed:
        others = t_ids % 3 != r["fold"]
        assert r["nb_ids"] == [i for i, _ in brute(t[t_ids == r["line_id"]], t[others], t_ids[others], 3)[0]]


def test_few_queries_search_few_cells(spark):
    # Made-up rows around eight far points: only the cells around a query's own point can hold its neighbours.
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(8, 12)) * 100, 50, axis=0) + rng.normal(size=(400, 12))
    rows = spark.createDataFrame([(i, float(i % 2), v.tolist()) for i, v in enumerate(points)],
                                 "_tid bigint, _tl double, _tf array<double>")
    index = CellIndex(rows, 400, cell_rows=50)
    boxes = index.boxes
    at = boxes.coordinates(points)
    near = boxes.distances(at) <= 10
    assert near[np.arange(400), boxes.cell_of(at)].all() and near.sum(axis=1).mean() < 2


def test_a_query_is_sent_once_to_neighbouring_cells(spark):
    train, queries, q, t, t_ids, _ = frames(spark)
    index = CellIndex(train.selectExpr("line_id AS _tid", "features AS _tf", "label AS _tl"), 60, cell_rows=9, block_rows=100)
    asked = queries.selectExpr("struct(line_id) AS _qk", "features AS _qf", "CAST(null AS bigint) AS _qg", "sequence(0, 7) AS cells")
    lists = index._search_cells(asked, 4).collect()
    assert len(lists) == len(q)
    want = brute(q, t, t_ids, 4)
    for r in lists:
        assert r["nb_ids"] == [i for i, _ in want[r["_qk"]["line_id"]]]


def test_a_query_is_stored_once_for_all_regions_in_reach(spark):
    train, queries, q, *_ = frames(spark)
    index = CellIndex(train.selectExpr("line_id AS _tid", "features AS _tf", "label AS _tl"), 60, cell_rows=9, block_rows=5)
    asked = queries.unionByName(queries).selectExpr("struct(line_id) AS _qk", "features AS _qf", "CAST(null AS bigint) AS _qg")
    blocks = index._bounded(asked, 4).collect()
    stored = [r["line_id"] for b in blocks for r in unpacked(pa.scalar(bytes(b["packed_queries"])))["_qk"].to_pylist()]
    assert sorted(stored) == list(range(len(q)))
    assert max(len(b["regions"]) for b in blocks) > 1


@pytest.mark.parametrize("cells", [False, True])
def test_duplicate_query_rows_are_each_answered(spark, cells):
    train, queries, *_ = frames(spark)
    doubled = queries.unionByName(queries)
    opts = dict(max_broadcast_bytes=0, cell_rows=9, block_rows=5) if cells else {}
    packed = knn.knn_search(doubled, train, 2, **opts)
    assert packed.count() == 2 * queries.count()


def test_approximate_search(spark):
    train, queries, q, t, t_ids, _ = frames(spark, n_train=900, n_query=200, width=6, dup=False)
    exact = {(r["line_id"], r["neighbor_id"]) for r in knn.knn_join(queries, train, 3).collect()}
    # One cell is exact.
    assert {(r["line_id"], r["neighbor_id"]) for r in knn.knn_join_partitioned(queries, train, 3).collect()} == exact
    by_id = dict(zip(t_ids.tolist(), t))
    for cell_rows in (10, 60, 300):
        found = knn.knn_join_partitioned(queries, train, 3, cell_rows=cell_rows, block_rows=40).collect()
        assert len(found) == 600
        assert len({(r["line_id"], r["neighbor_id"]) for r in found} & exact) >= 0.9 * len(exact)
        for r in found:
            assert abs(np.linalg.norm(q[r["line_id"]] - by_id[r["neighbor_id"]]) - r["distance"]) < 1e-9


@pytest.mark.parametrize("width", [2, 40])
def test_search_in_reach_finds_all_neighbours_there(width):
    rng = np.random.default_rng(2)
    t, q, ids = rng.normal(size=(700, width)).round(1), rng.normal(size=(300, width)).round(1), np.arange(700)[::-1].copy()
    t[100:200] = q[0] = t[0]  # more equal rows than are ranked directly
    folds = (np.arange(300) % 3, np.arange(700) % 3)
    for groups in ((), folds):
        positions, dists = top_k(q, t, ids, 3, *groups)
        # Exactly as far as the third neighbour, and without a limit.
        for reach2 in (dists[:, -1], np.full(300, np.inf)):
            found = top_k_in_reach(q, t, ids, 3, reach2, *groups)
            assert (found[0] == positions).all() and np.allclose(found[1], dists)
    assert np.isinf(top_k_in_reach(q + 100, t, ids, 3, np.ones(300))[1]).all()


def test_queries_of_a_large_search_are_computed_once(spark):
    train, queries, *_ = frames(spark)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    asked = queries.selectExpr("line_id", "features", "line_id AS cells").mapInArrow(counted, "line_id bigint, features array<double>, cells bigint")
    found = knn.knn_search(asked, train, 2, max_broadcast_bytes=0, cell_rows=9, block_rows=5, drop_features=False)
    assert found.columns == ["line_id", "features", "cells", "nb_ids", "nb_dist2", "nb_labels"]
    assert found.count() == computed.value == queries.count()
