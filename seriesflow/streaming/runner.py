"""Running a table computation on every micro-batch of a stream.

Each micro-batch is handed to a function that returns result rows; the rows
are written under ``<out>/batch_id=<id>`` with overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding to it.
Together with the stream checkpoint this gives exactly-once results. Data
rows never pass through the driver; only the function's small aggregates
(if any) do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], "DataFrame | dict[str, DataFrame] | None"]


def batch_output_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Overwrite one batch's slice of a result table."""
    df.write.mode("overwrite").parquet(batch_output_path(out_dir, batch_id))


def start_per_batch(
    stream: DataFrame,
    fn: BatchFn,
    outputs: dict[str, str],
    checkpoint_dir: str,
    *,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start running `fn` on each micro-batch and return the query, which the caller can await or stop.

    `fn(batch_df, batch_id)` returns a DataFrame (written to ``outputs['main']``)
    or a dict of named DataFrames (each written to ``outputs[name]``). The
    default trigger looks for new input every 5 seconds until the query is
    stopped; starting again with the same `checkpoint_dir` resumes after the
    last committed batch.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        result = fn(batch_df, batch_id)
        if result is None:
            return
        named = result if isinstance(result, dict) else {"main": result}
        for name, df in named.items():
            write_batch(df, outputs[name], batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def run_per_batch(stream: DataFrame, fn: BatchFn, outputs: dict[str, str], checkpoint_dir: str) -> None:
    """As `start_per_batch`, but process the input that is there now and return when it is done."""
    query = start_per_batch(stream, fn, outputs, checkpoint_dir, trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None while nothing was written there. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_batches(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """All batch slices of a result table, with the batch_id column; empty when none were written."""
    found = spark.read.parquet(out_dir) if schema is None else read_if_written(spark, out_dir)
    if found is None:
        return spark.createDataFrame([], f"{schema}, batch_id bigint" if "batch_id" not in schema else schema)
    return found


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
