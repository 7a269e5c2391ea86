"""Labelled series stored as text lines: parsing, quarantine and wide tables.

A good line is ``label,v1,...,v96``. Parsing is a single projection over the
scan, so Parquet column pruning and whole-stage code generation apply and
nothing leaves the JVM.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.functions.parsing import (
    SERIES_WIDTH,
    all_finite,
    parse_labeled_line,
    remap_label,
    report_rejects,
    is_number_token,
    split_fields,
)
from seriesflow.session import table_path

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"


def read_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "series_lines"))


def parse_series_lines(lines: DataFrame, width: int = SERIES_WIDTH) -> DataFrame:
    """Every line with its parse: columns of `lines` plus reason, label, features."""
    # As a generated row, so that a filter on the result does not parse the line again.
    parsed = lines.select("*", F.explode(F.array(parse_labeled_line(F.col("value"), width))).alias("_p"))
    return parsed.select(
        *[c for c in lines.columns],
        F.col("_p.reason").alias("reason"),
        F.col("_p.label").alias("label"),
        F.col("_p.features").alias("features"),
    )


def scan_labeled_series(lines: DataFrame, width: int = SERIES_WIDTH) -> DataFrame:
    """Valid lines as (line_id, folder, label, features); the label is as written."""
    return (
        parse_series_lines(lines.select("line_id", "folder", "value"), width)
        .filter(F.col("reason").isNull())
        .select("line_id", "folder", "label", "features")
    )


def quarantined_lines(lines: DataFrame, width: int = SERIES_WIDTH) -> DataFrame:
    """Rejected lines with the first failing check as reason."""
    return (
        parse_series_lines(lines.select("line_id", "file_name", "line_no", "value"), width)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "value", "reason")
    )


@dataclass
class QuarantineResult:
    good_path: str
    quarantine_path: str
    good_rows: int
    rejected_rows: int


def quarantine_series_lines(
    lines: DataFrame, good_path: str, quarantine_path: str, width: int = SERIES_WIDTH
) -> QuarantineResult:
    """Write parsed good rows and rejected lines as two Parquet tables.

    The input is parsed once and persisted so both outputs come from the
    same pass. Fails when no line is valid.
    """
    parsed = parse_series_lines(lines.select("line_id", "folder", "file_name", "line_no", "value"), width)
    parsed = parsed.persist()
    try:
        counts = parsed.agg(
            F.count_if(F.col("reason").isNull()).alias("good"),
            F.count_if(F.col("reason").isNotNull()).alias("bad"),
        ).first()
        if counts["good"] == 0:
            raise ValueError("no valid series line in the input")
        (parsed.filter(F.col("reason").isNull())
         .select("line_id", "folder", "label", "features")
         .write.mode("overwrite").parquet(good_path))
        (parsed.filter(F.col("reason").isNotNull())
         .select("line_id", "file_name", "line_no", "value", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        parsed.unpersist()
    log.info("series lines: %d good, %d quarantined", counts["good"], counts["bad"])
    return QuarantineResult(good_path, quarantine_path, counts["good"], counts["bad"])


def prepared_series(lines: DataFrame, width: int = SERIES_WIDTH) -> DataFrame:
    """Valid lines with label -1 mapped to 0: (line_id, folder, label, features)."""
    return scan_labeled_series(lines, width).withColumn("label", remap_label(F.col("label")))


def train_test_series(lines: DataFrame, width: int = SERIES_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Prepared training (folder train) and test (folder test) rows."""
    series = prepared_series(lines, width)
    train = series.filter(F.col("folder") == TRAIN).drop("folder")
    test = series.filter(F.col("folder") == TEST).drop("folder")
    return train, test


# ---------------------------------------------------------------------------
# Wide tables: one string column per field, as a headerless CSV reader gives.


def wide_column_names(width: int = SERIES_WIDTH) -> list[str]:
    return [f"_c{i}" for i in range(width + 1)]


def wide_from_lines(lines: DataFrame, width: int = SERIES_WIDTH, keep=("line_id",)) -> DataFrame:
    """Spread each line into string columns ``_c0.._c<width>``.

    A line whose field count differs from ``width + 1`` gets null in every
    column, as its fields have no known place. A field that is not a number
    is null itself and leaves the others as they are.
    """
    fields = split_fields(F.col("value"))
    numbers = F.transform(fields, lambda field: F.when(is_number_token(field), field))
    # Split and check once per line; the spread below only indexes the array.
    checked = lines.select(*keep, F.when(F.size(fields) == width + 1, numbers).alias("_fields"))
    return checked.select(
        *keep,
        *[F.col("_fields")[i].alias(name) for i, name in enumerate(wide_column_names(width))],
    )


def read_wide_csv(spark: SparkSession, path: str, width: int = SERIES_WIDTH) -> DataFrame:
    """Read headerless CSV files as string columns ``_c0.._c<width>``.

    Lines with more fields than expected are detected through an overflow
    column and blanked, like lines with too few; the cast step rejects both.
    """
    names = wide_column_names(width)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names + ["_overflow"]])
    raw = spark.read.schema(schema).option("mode", "PERMISSIVE").csv(path)
    ok = F.col("_overflow").isNull()
    return raw.select(*[F.when(ok, F.col(n)).alias(n) for n in names])


def cast_columns(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the given (default: all ``_c*``) columns to double in one projection.

    Text that does not cast becomes null instead of failing the job.
    """
    columns = columns or [c for c in wide.columns if c.startswith("_c")]
    targets = set(columns)
    return wide.select(*[F.col(c).try_cast("double").alias(c) if c in targets else F.col(c) for c in wide.columns])


def select_columns(wide: DataFrame, label_col: str = "_c0", id_col: str = "line_id") -> DataFrame:
    """Separate the label from the features by exact column name.

    Features are every other ``_c*`` column, in table order.
    """
    features = [c for c in wide.columns if c != label_col and c != id_col and c.startswith("_c")]
    return wide.select(id_col, F.col(label_col).alias("label"), F.array(*features).alias("features"))


def assemble_features(
    wide: DataFrame, feature_cols: list[str], label_col: str = "label", id_col: str = "line_id",
    report: Observation | None = None
) -> DataFrame:
    """Pack numeric columns into one array; rows with a null or non-finite value are dropped.

    `report` receives the number of rows read and rejected once the result has
    been computed; `assembly_rejects` returns the rejected rows themselves.
    """
    packed = report_rejects(_packed(wide, feature_cols, label_col, id_col), F.col("_ok"), report)
    return packed.filter(F.col("_ok")).drop("_ok")


def assembly_rejects(wide: DataFrame, feature_cols: list[str], label_col: str = "label", id_col: str = "line_id") -> DataFrame:
    packed = _packed(wide, feature_cols, label_col, id_col)
    return packed.filter(~F.col("_ok")).drop("_ok")


def _packed(wide: DataFrame, feature_cols, label_col, id_col, keep=()) -> DataFrame:
    arr = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return wide.select(id_col, *keep, F.col(label_col).alias("label"), arr.alias("features")).withColumn(
        "_ok", all_finite(F.col("features"))
    )


def wide_series(wide_cast: DataFrame, width: int = SERIES_WIDTH, id_col: str = "line_id", keep=()) -> DataFrame:
    """Cast wide rows into (id, label, features): all 97 fields finite, label -1 as 0."""
    names = wide_column_names(width)
    labelled = wide_cast.withColumnRenamed("_c0", "label")
    packed = _packed(labelled, names[1:], "label", id_col, keep).filter(F.col("_ok")).drop("_ok")
    return packed.filter(_finite_col(F.col("label"))).withColumn("label", remap_label(F.col("label")))


def _finite_col(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
