"""Seeded hash used for the hold-out split.

The hash is the first 8 hex digits of ``md5(seed || ':' || doc_id)`` read as an
unsigned 32-bit integer.  It depends only on the key, so the split does not
change with row order, partitioning or executor count, and SQL engines can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holdout_hash(doc_id: Column, seed: int = 11) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), doc_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_part(h: Column, fraction: float = 0.6) -> Column:
    return F.when(h / F.lit(float(2 ** 32)) < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))
