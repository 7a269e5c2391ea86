"""Running sums over ordered rows, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, value: str, keys: list[str], block: str, order: str, name: str = "running") -> DataFrame:
    """Add `name`: the sum of `value` over the rows with the same `keys` whose `order` is at most the row's own.

    `block` cuts the values of `order` into stretches that don't overlap and ascend
    with them. Each stretch is sorted by itself; only one row for each stretch takes
    part in the sums across them. Keys and `block` must not be null.
    """
    blocks = rows.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    # Without a frame of its own, an ordered window includes the rows that tie with the current one.
    within = F.sum(value).over(Window.partitionBy(*keys, block).orderBy(order))
    return rows.withColumn(name, within).join(before, [*keys, block]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")
