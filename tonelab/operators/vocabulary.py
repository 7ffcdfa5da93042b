"""The feature layout: stems of the stem table numbered alphabetically.

The vocabulary comes from the stem table, not from the corpus, so unused
stems and the ``NULL`` sentinel (which sorts before lower-case stems) still
take a place in every vector.  The stem table is a bounded side table, so the
global numbering runs as one small sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelab.sources.side_files import NULL_STEM


def build_vocabulary(stems: DataFrame) -> DataFrame:
    """``(term, term_id)`` with ids from 0 in code-point order of ``term``."""
    terms = stems.select(F.col("stem").alias("term")).distinct()
    return terms.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"))


def vocabulary_size(stems: DataFrame) -> DataFrame:
    """One row: ``n_terms`` distinct stems, whether ``NULL`` is one, ``n_words`` accepted words."""
    return stems.agg(
        F.count_distinct("stem").cast("int").alias("n_terms"),
        F.coalesce(F.max(F.col("stem") == NULL_STEM), F.lit(False)).alias("has_null_stem"),
        F.count(F.lit(1)).alias("n_words"),
    )
