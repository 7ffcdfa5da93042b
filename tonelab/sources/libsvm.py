"""Labelled sparse vectors as text files in LIBSVM format.

A line is the label, then ``index:value`` pairs in ascending order, counted
from 1.  Other learning tools read these files, and MLlib loads them straight
into its own vectors.  Numbers are written in the shortest form that reads back
as the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(vectors: DataFrame, path: str) -> None:
    """Write ``vectors (label, indices, values)``; a vector without entries is a line with its label only."""
    pairs = F.zip_with("indices", "values", lambda i, v: F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string")))
    line = F.array_join(F.concat(F.array(F.col("label").cast("double").cast("string")), pairs), " ")
    vectors.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str) -> DataFrame:
    """``(label, indices, values)`` per line, in the file's order and with indices counted from 0 again."""
    fields = F.split("value", " ")
    pairs = F.transform(F.slice("fields", 2, F.size("fields")), lambda p: F.split(p, ":"))
    return (spark.read.text(path).select(fields.alias("fields"))
            .select(F.get("fields", F.lit(0)).cast("double").alias("label"), pairs.alias("pairs"))
            .select("label", F.transform("pairs", lambda p: F.get(p, F.lit(0)).cast("int") - 1).alias("indices"),
                    F.transform("pairs", lambda p: F.get(p, F.lit(1)).cast("double")).alias("values")))
