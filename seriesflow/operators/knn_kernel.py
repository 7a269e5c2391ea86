"""The distance work of the neighbour search on NumPy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

_QUERY_CHUNK = 256
_EXTRA_CANDIDATES = 8
# Queries with more rows in reach are ranked by `top_k`, which holds only a few of them at once.
_MANY_IN_REACH = 64

PACKED_FIELDS = [
    T.StructField("nb_ids", T.ArrayType(T.LongType(), True)),
    T.StructField("nb_dist2", T.ArrayType(T.DoubleType(), True)),
    T.StructField("nb_labels", T.ArrayType(T.DoubleType(), True)),
]


def matrix(col: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    if n == 0:
        return np.zeros((0, width or 0))
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(n, -1)


def numbers(col: pa.Array | pa.ChunkedArray, kind=np.int64) -> np.ndarray:
    return col.to_numpy(zero_copy_only=False).astype(kind) if isinstance(col, pa.Array) else col.to_numpy().astype(kind)


def top_k(
    queries: np.ndarray,
    train: np.ndarray,
    train_ids: np.ndarray,
    k: int,
    query_groups: np.ndarray | None = None,
    train_groups: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact squared distances of the k nearest training rows of every query row.

    Each row of the two results is ordered by (distance, id); places without a
    neighbour have an infinite distance. When group arrays are given, a training
    row is never a neighbour of a query in its own group.

    Candidates are found with the fast ``|q|^2 + |t|^2 - 2 q.t`` form and ranked
    by exactly computed distances, so ties resolve as in a brute-force scan.
    """
    nt = train.shape[0]
    kk = max(0, min(k, nt))
    positions = np.zeros((queries.shape[0], kk), np.int64)
    dists = np.full((queries.shape[0], kk), np.inf)
    if not kk:
        return positions, dists
    t_norm = np.einsum("ij,ij->i", train, train)
    m = min(nt, kk + _EXTRA_CANDIDATES)
    for start in range(0, queries.shape[0], _QUERY_CHUNK):
        part = slice(start, start + _QUERY_CHUNK)
        q = queries[part]
        q_norm = np.einsum("ij,ij->i", q, q)
        approx = q_norm[:, None] + t_norm[None, :] - 2.0 * (q @ train.T)
        if query_groups is not None:
            approx[query_groups[part][:, None] == train_groups[None, :]] = np.inf
        cand = np.argpartition(approx, m - 1, axis=1)[:, :m] if m < nt else np.tile(np.arange(nt), (q.shape[0], 1))
        near = np.take_along_axis(approx, cand, axis=1)
        diff = train[cand] - q[:, None, :]
        exact = np.where(np.isinf(near), np.inf, np.einsum("ijk,ijk->ij", diff, diff))
        order = np.lexsort((train_ids[cand], exact), axis=-1)[:, :kk]
        positions[part] = np.take_along_axis(cand, order, axis=1)
        dists[part] = np.take_along_axis(exact, order, axis=1)
        if m == nt:
            continue
        # Where rows beyond the candidates tie with the k-th, all that come near it are ranked.
        near.sort(axis=1)
        reach = near[:, kk - 1] + 2e-9 * (q_norm + float(t_norm.max()) + 1.0)
        for row in np.flatnonzero((near[:, -1] <= reach) & np.isfinite(near[:, kk - 1])):
            c = np.flatnonzero(approx[row] <= reach[row])
            diff = train[c] - q[row]
            exact = np.einsum("ij,ij->i", diff, diff)
            best = np.lexsort((train_ids[c], exact))[:kk]
            positions[start + row], dists[start + row] = c[best], exact[best]
    return positions, dists


def top_k_in_reach(
    queries: np.ndarray,
    train: np.ndarray,
    train_ids: np.ndarray,
    k: int,
    reach2: np.ndarray,
    query_groups: np.ndarray | None = None,
    train_groups: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """As `top_k` for queries whose neighbours lie no further than the squared distance `reach2`; rows beyond it may be missing.

    One product of matrices tells for each pair whether it can be in reach, so
    that exact distances are only needed for the few that are. It is taken in
    single precision where that loses little, with room for its rounding.
    """
    width = train.shape[1]
    t_norm, q_norm = np.einsum("ij,ij->i", train, train), np.einsum("ij,ij->i", queries, queries)
    kind = np.float32 if width >= 16 and max(t_norm.max(initial=0), q_norm.max(initial=0)) < 1e30 else np.float64
    slack = 2 * (width + 6) * np.finfo(kind).eps
    right = np.column_stack([train, (1 - slack) * t_norm, np.ones(len(train))]).astype(kind).T
    beyond = (1 - slack) * q_norm - (1 + slack + 1e-9) * np.minimum(reach2, 1e30 if kind is np.float32 else np.inf) - 1e-9
    left = np.column_stack([-2 * queries, np.ones(len(queries)), beyond]).astype(kind)
    kk = min(k, len(train))
    positions, dists = np.zeros((len(queries), kk), np.int64), np.full((len(queries), kk), np.inf)
    crowded = []
    for start in range(0, len(queries), _QUERY_CHUNK):
        # Not "<= 0", so that a pair without a number stays in.
        who, row = np.divmod(np.flatnonzero(~(left[start:start + _QUERY_CHUNK] @ right > 0)), len(train))
        who += start
        if query_groups is not None:
            other = query_groups[who] != train_groups[row]
            who, row = who[other], row[other]
        many = np.bincount(who - start) > _MANY_IN_REACH
        if many.any():
            crowded.append(start + np.flatnonzero(many))
            few = ~many[who - start]
            who, row = who[few], row[few]
        diff = train[row] - queries[who]
        exact = np.einsum("ij,ij->i", diff, diff)
        order = np.lexsort((train_ids[row], exact, who))
        who, row, exact = who[order], row[order], exact[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        best = rank < kk
        positions[who[best], rank[best]], dists[who[best], rank[best]] = row[best], exact[best]
    if crowded:
        at = np.concatenate(crowded)
        groups = () if query_groups is None else (query_groups[at], train_groups)
        positions[at], dists[at] = top_k(queries[at], train, train_ids, k, *groups)
    return positions, dists


def merge_nearest(positions: np.ndarray, dists: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  found: tuple[np.ndarray, np.ndarray]) -> None:
    """Put what `top_k` found for some `queries` among some `rows` into the nearest of all rows so far."""
    at, far = np.hstack([positions[queries], rows[found[0]]]), np.hstack([dists[queries], found[1]])
    order = np.lexsort((ids[at], far), axis=-1)[:, :positions.shape[1]]
    positions[queries], dists[queries] = np.take_along_axis(at, order, axis=1), np.take_along_axis(far, order, axis=1)


def packed_neighbors(positions: np.ndarray, dists: np.ndarray, train_ids: np.ndarray, train_labels: np.ndarray) -> list[pa.Array]:
    """The results of `top_k` as the three list columns of PACKED_FIELDS."""
    found = np.isfinite(dists)
    offsets = pa.array(np.concatenate([[0], np.cumsum(found.sum(axis=1))]), pa.int32())
    flat = positions[found]
    return [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (train_ids[flat], dists[found], train_labels[flat])]
