"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Aimed-at rows per slice; it sets how work is cut, never what comes out.
SLICE_ROWS = 1000


def with_total_before(rows: DataFrame, group: str, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that sort before by ``key``.

    ``key`` is a non-null bigint hash, so equal ranges of it hold about equally
    many rows.  Each group is cut into such ranges; the ranges' sums are
    accumulated first, then every range on its own, so a group holding a third
    of all rows is spread over many tasks.  Null is a group like any other.
    Rows with the same key follow each other in an arbitrary order.
    ``rows`` is read three times and should be a stored table.
    """
    bits = max(0, (max(1, rows.count()) // SLICE_ROWS).bit_length())
    sliced = rows.withColumn("_slice", F.shiftright(F.col(key), 64 - bits) if bits else F.lit(0).cast("long"))
    sums = sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    joined = sliced.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
    inside = Window.partitionBy("_group", "_of").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(name, total).drop("_slice", "_group", "_of", "_start")
