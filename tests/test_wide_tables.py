"""Wide series tables: one column per field, from stored lines and from CSV files."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from seriesflow.plans import series_jobs
from seriesflow.sources import series
from seriesflow.streaming import feed_jobs

LINES = [(1, "1,0.5,2"), (2, "0,x,2"), (3, "?,1,2"), (4, "1,0.5"), (5, "1,1,2,3"), (6, "0,NaN,2"), (7, ""), (8, None)]


def cast(spark):
    return series.cast_columns(series.wide_from_lines(spark.createDataFrame(LINES, "line_id bigint, value string"), 2))


def test_only_the_bad_field_is_blank(spark):
    got = {r["line_id"]: (r["label"], r["features"]) for r in series.select_columns(cast(spark)).where("line_id != 6").collect()}
    blank = (None, [None, None])
    assert got == {1: (1.0, [0.5, 2.0]), 2: (0.0, [None, 2.0]), 3: (None, [1.0, 2.0]), 4: blank, 5: blank, 7: blank, 8: blank}


def test_rejected_rows_are_counted(spark):
    report = Observation()
    kept = series.assemble_features(cast(spark), ["_c1", "_c2"], "_c0", report=report).collect()
    assert {r["line_id"]: r["label"] for r in kept} == {1: 1.0, 3: None}
    assert report.get == {"read": 8, "rejected": 6}


def test_csv_files_with_short_and_long_lines(spark, tmp_path):
    (tmp_path / "series.csv").write_text("1,0.5,2\n0,1\n1,1,2,3\nlabel,1,2\n", encoding="utf-8")
    wide = series.cast_columns(series.read_wide_csv(spark, str(tmp_path), 2))
    got = sorted((tuple(r) for r in wide.select(*[F.col(c) for c in wide.columns]).collect()), key=repr)
    assert got == sorted([(1.0, 0.5, 2.0), (0.0, 1.0, None), (None, None, None), (None, 1.0, 2.0)], key=repr)


def test_rejected_rows_are_counted(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/landing_lines.parquet").filter("folder = 'vectors'")
    for job, source in ((series_jobs.scan_libsvm_points, series_jobs.sparse_lines(spark, sf001)),
                        (series_jobs.assemble_features, series_jobs.lines(spark, sf001)),
                        (feed_jobs.scan_vector_literals, landing)):
        report = Observation()
        kept = len(job(spark, sf001, report=report).collect())
        assert report.get["read"] - report.get["rejected"] == kept
        assert 0 < report.get["rejected"] < report.get["read"] <= source.count()
