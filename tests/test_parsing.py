"""Line, LIBSVM and literal parsing on small hand-made rows, odd ones included."""

from pyspark.sql import functions as F

from seriesflow.functions.parsing import decode_utf8, parse_labeled_line, split_tokens, unit_hash
from seriesflow.sources.series import scan_labeled_series

GOOD = "1," + ",".join(f"{i / 100:.2f}" for i in range(96))


def parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r["p"] for r in df.select(parse_labeled_line(F.col("value")).alias("p")).collect()]


def test_reasons_in_order(spark):
    rows = parse(spark, [
        GOOD,
        "  " + GOOD.replace(",", " , ") + "\r",
        "", "   \t", None,
        GOOD + ",",
        "1;" + ";".join(["0.5"] * 96),
        "label," + ",".join(f"v{i}" for i in range(96)),
        GOOD.replace("0.05", "--0.5"),
        GOOD.replace("0.05", "NaN"),
        GOOD.replace("0.05", "-Infinity"),
        GOOD.replace("0.05", "1e999"),
        GOOD.replace("0.05", "5.0e-2"),
        "-1" + GOOD[1:],
        "1.0" + GOOD[1:],
    ])
    reasons = [r["reason"] for r in rows]
    assert reasons == [None, None, "empty", "empty", "empty", "width", "width", "number", "number",
                       "non_finite", "non_finite", "non_finite", None, None, None]
    assert rows[0]["label"] == 1.0 and len(rows[0]["features"]) == 96
    assert rows[1]["features"] == rows[0]["features"]
    assert rows[12]["features"][5] == 0.05
    assert rows[13]["label"] == -1.0
    assert rows[14]["label"] == 1.0


def test_feed_tokens_and_utf8(spark):
    df = spark.createDataFrame([(bytearray(b" a  b\nc \n"),), (bytearray(b"\xff\xfe"),), (bytearray(b""),)], "body binary")
    out = df.select(decode_utf8(F.col("body")).alias("t")).select("t", split_tokens(F.col("t")).alias("k")).collect()
    assert out[0]["k"] == ["a", "b", "c"]
    assert out[1]["t"] is None and out[1]["k"] is None
    assert out[2]["t"] == "" and out[2]["k"] == []


def test_portable_hash(spark):
    row = spark.range(1).select(unit_hash(7, F.lit(12)).alias("h")).first()
    assert row["h"] == 3526241513


def test_a_filter_does_not_parse_lines_again(spark):
    lines = spark.createDataFrame([(1, "train", GOOD), (2, "train", "")], "line_id long, folder string, value string")
    found = scan_labeled_series(lines)
    assert [r["line_id"] for r in found.collect()] == [1]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
