"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.session import scratch_path

#: A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD_CLASS = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet below the shared checkpoint folder and read them back.

    This cuts the lineage, survives lost executors, and gives Spark the real
    size of the table, by which it chooses between a broadcast and a shuffle.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(*columns: str) -> Column:
    """A 128-bit hash that stands for a row in joins."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *reversed(columns)).alias("b"))


ROW_KEY_TYPE = "struct<a:bigint,b:bigint>"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_CLASS + "++")), F.lit(0)).cast("long")
