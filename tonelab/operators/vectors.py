"""Packing long-form weights into one sparse vector per review.

Reviews with no kept stem still get a row, with empty indices and values, so
they count in training and scoring like the zero vectors they are.  A review's
entries are bounded by its own length, so collecting them per review is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.functions.vectors import sparse_vector


def pack_vectors(weights: DataFrame, reviews: DataFrame, size: int, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """``(doc_id, *keep, size, indices, values)`` with indices ascending."""
    entries = (weights.where(F.col("weight") != 0)
               .groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("_e")))
    joined = reviews.select("doc_id", *keep).join(entries, "doc_id", "left")
    empty = F.array().cast("array<struct<term_id:int,weight:double>>")
    e = F.coalesce(F.col("_e"), empty)
    return joined.select(
        "doc_id", *keep,
        F.lit(size).cast("int").alias("size"),
        F.transform(e, lambda x: x["term_id"]).alias("indices"),
        F.transform(e, lambda x: x["weight"]).alias("values"),
    )


def unpack_vectors(vectors: DataFrame, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """``(doc_id, *keep, term_id, weight)`` per entry of packed vectors.

    A packed review is one small row.  Choosing or joining reviews before
    unpacking them therefore costs far less than doing so per entry.
    """
    return vectors.select("doc_id", *keep, F.inline(F.arrays_zip("indices", "values")).alias("term_id", "weight"))


def with_ml_vector(vectors: DataFrame, name: str = "features") -> DataFrame:
    """Add a ``VectorUDT`` column for ``pyspark.ml`` estimators."""
    return vectors.withColumn(name, sparse_vector(F.col("size"), F.col("indices"), F.col("values")))
