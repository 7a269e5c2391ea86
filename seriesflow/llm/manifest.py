"""A hash tree over a document table: one root for all rows, a proof for each, and versions for changed rows.

Every row is a leaf. The leaves of a group (a language) are ordered by id, and
every eight neighbours become one node until a single one, the subroot, is
left; the subroots become the root of the table in the same way.

The tree is built in aligned blocks of 4096 leaves, each by one task, and the
blocks' roots are the leaves of the next tier, so no task grows with the table.
A changed row starts a new version of the tree: only the ancestors of its leaf
are copied, first within its block and then along the tiers above; all other
nodes are shared with the first version.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.inputs import stored

FAN_OUT = 8
BLOCK_LEVELS = 4
PATH_ROWS = "tree string, place long, path array<string>, tops array<string>"
PROOF_ROWS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row's values: each is `-` if null, else its length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class VersionedTree:
    """The part of a hash tree above some neighbouring leaves. Changing a leaf leaves every stored node as it is."""

    def __init__(self, leaves: list[str], height: int):
        self.levels = [leaves]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([_digest("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])

    def path(self, leaf: int) -> list[str]:
        """For each level, the digests left of the leaf's ancestor in its run, and those right of it."""
        found = []
        for level in self.levels[:-1]:
            first = leaf - leaf % FAN_OUT
            found += ["".join(level[first:leaf]), "".join(level[leaf + 1:first + FAN_OUT])]
            leaf //= FAN_OUT
        return found


def copied_ancestors(leaf: str, path: list[str]) -> list[str]:
    """The nodes of a version in which `leaf` stands at the start of `path`: the leaf and new copies of its ancestors."""
    copies = [leaf]
    for left, right in zip(path[::2], path[1::2]):
        copies.append(_digest(left + copies[-1] + right))
    return copies


def _height(size: int, most: int) -> int:
    """Levels above the leaves of a tree within one block."""
    height = 0
    while size > 1 and height < most:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _ordered(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with the place of each in its tree, from 0, and the tree's size; no task sees a whole tree."""
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    # One row for each partition and tree.
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).selectExpr(
        "tree", "part", "sum(n) OVER (PARTITION BY tree ORDER BY part) - n - first AS shift",
        "sum(n) OVER (PARTITION BY tree) AS size")
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place DIV {FAN_OUT ** levels}"))


def _tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves (tree, place, size, digest), the roots of their blocks, and so on up to one node for each tree."""

    def shrink(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        tree = VersionedTree(rows["digest"].to_pylist(), _height(size, levels))
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "digest": tree.levels[-1],
                         "size": [-(-size // FAN_OUT ** levels)]})

    tiers, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        tiers.append(stored(_blocks(tiers[-1].select("tree", "place", "size", "digest"), levels).groupBy("tree", "block").applyInArrow(
            shrink, "tree string, place long, digest string, size long")))
        size = -(-size // FAN_OUT ** levels)
    return tiers


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int, describe: Callable, schema: str) -> DataFrame:
    """Rows that `describe` makes of a block's nodes, their paths to the table's root, and the tops these pass."""

    def extend(rows: pa.Table, over: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree = VersionedTree(rows["digest"].to_pylist(), _height(rows["size"][0].as_py(), levels))
        rest, tops = over["path"][0].as_py(), over["tops"][0].as_py()
        return describe(rows, [tree.path(i) + rest for i in range(len(rows))], tops)

    return _blocks(nodes, levels).groupBy("tree", "block").cogroup(
        above.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInArrow(extend, schema)


def _paths(rows: pa.Table, paths: list[list[str]], tops: list[str]) -> pa.Table:
    return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, pa.list_(pa.string())),
                     "tops": pa.array([tops] * len(rows), pa.list_(pa.string()))})


def _proofs(rows: pa.Table, paths: list[list[str]], tops: list[str]) -> pa.Table:
    folded = [copied_ancestors(leaf, path)[-1] for leaf, path in zip(rows["current"].to_pylist(), paths)]
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": [tops[0]] * len(rows), "root": [tops[1]] * len(rows),
        "proof_sha256": [_digest("".join(path)) for path in paths], "folded_root": folded,
        "verified": [root == tops[1] for root in folded]})


def verify_rows(rows: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of a table and check each row's present state against it.

    `rows` has doc_id, lang, `leaf` (the `row_digest` that the manifest records)
    and `current` (the digest of the row as it is found now). The result has,
    for each row: the leaf, its language's subroot and the root; the digest of
    all siblings on the way to the root; the root of the version that holds the
    current digest instead; and whether that is still the recorded root. Each
    task builds `levels` levels of the tree.

    Rows without a language form a group of their own, which comes first. Null
    ids come first in their group. Rows with equal ids are ordered by digest,
    so repeated rows get leaves side by side. An empty table gives no rows.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
                         F.col("leaf").alias("digest"), "current")
    # Stored first: dealing rows out by range reads them twice, and digests are dear.
    tiers = _tiers(stored(_ordered(stored(leaves), "doc_id", "digest", "current")), levels)
    tops = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top_tiers = _tiers(stored(_ordered(tops, "group")), levels)
    above = top_tiers[-1].select("tree", "place", F.array().cast("array<string>").alias("path"), F.array("digest").alias("tops"))
    for nodes in reversed(top_tiers[:-1]):
        above = _with_paths(nodes, above, levels, _paths, PATH_ROWS)
    groups = top_tiers[0].select("place", F.col("group"), "digest").join(above.drop("tree"), "place")
    above = groups.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                          F.concat(F.array("digest"), "tops").alias("tops"))
    for nodes in reversed(tiers[1:-1]):
        above = _with_paths(nodes, above, levels, _paths, PATH_ROWS)
    return _with_paths(tiers[0], above, levels, _proofs, PROOF_ROWS)
