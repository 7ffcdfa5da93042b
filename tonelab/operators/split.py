"""The hold-out split: a seeded hash of the review id decides train or test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.functions.hashing import holdout_hash, holdout_part


def holdout_split(labelled: DataFrame, seed: int = 11, fraction: float = 0.6) -> DataFrame:
    """``(doc_id, label, h, part)``; independent of row order and partitioning."""
    h = holdout_hash(F.col("doc_id"), seed)
    return (labelled.select("doc_id", "label", h.alias("h"))
            .withColumn("part", holdout_part(F.col("h"), fraction)))


def with_part(df: DataFrame, seed: int = 11, fraction: float = 0.6) -> DataFrame:
    """Add the ``part`` column to any frame keyed by ``doc_id``."""
    return df.withColumn("part", holdout_part(holdout_hash(F.col("doc_id"), seed), fraction))
