"""The document manifest, against a tree built in memory."""

from hashlib import sha256

from pyspark.sql import functions as F

from seriesflow.llm.manifest import row_digest, verify_rows


def joined(text):
    return sha256(text.encode()).hexdigest()


def tree_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        first = at - at % 8
        yield level[first:at], level[at + 1:first + 8]
        at //= 8


def expected(rows):
    """For each (doc_id, lang, leaf, current): what the manifest says of it."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree_above([r[2] for r in group]) for group in groups.values()]
    top = tree_above([tree[-1][0] for tree in trees])
    for number, (tree, group) in enumerate(zip(trees, groups.values())):
        for at, (key, _, leaf, current) in enumerate(group):
            steps, folded = [*siblings(tree, at), *siblings(top, number)], current
            for left, right in steps:
                folded = joined("".join([*left, folded, *right]))
            proof = joined("".join("".join(left + right) for left, right in steps))
            yield key, leaf, tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def test_proofs_and_versions_match_a_tree_in_memory(spark):
    # 700 leaves need four levels, so that blocks of one level make several tiers; languages of 1, 8 and 9 rows; repeats.
    langs = ["en"] * 700 + ["de"] + ["é"] * 8 + ["z"] * 9 + [None] * 3 + [f"x{i}" for i in range(12)]
    rows = [(i * 7 % 733, lang, joined(f"{i}"), joined(f"{i}" if i % 3 else f"changed {i}")) for i, lang in enumerate(langs)]
    rows += [rows[5], rows[5], (None, "en", joined("a"), joined("b")), (None, None, joined("a"), joined("a"))]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, current string").withColumn("size", F.lit(1))
    for levels in (1, 4):
        found = [tuple(r) for r in verify_rows(frame, levels).collect()]
        assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def test_one_row_and_no_row(spark):
    frame = spark.createDataFrame([(4, "en", joined("a"), joined("b"))], "doc_id long, lang string, leaf string, current string")
    row = verify_rows(frame).first()
    assert (row["subroot"], row["root"], row["proof_sha256"], row["folded_root"], row["verified"]) == (
        joined("a"), joined("a"), joined(""), joined("b"), False)
    assert verify_rows(frame.limit(0)).collect() == []


def test_row_digest_marks_nulls_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "é:")], "a int, b string, c string").select(
        row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == joined("2:12-3:é:")
