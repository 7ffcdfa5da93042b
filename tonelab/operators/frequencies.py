"""Term and document frequencies.

``term_frequencies`` is the central table: one row per (review, stem).  It is
an aggregate over token occurrences keyed by ``(doc_id, term)``; every token of
a review comes from one input row, so the map-side partial aggregate already
collapses a review's repeats before the shuffle, and the shuffle carries at
most one row per distinct stem of a review.  Document frequencies aggregate
that table again by term; hot stems are combined map-side too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.operators.tokens import stem_terms, tokenize


def term_frequencies(reviews: DataFrame, stems: DataFrame) -> DataFrame:
    """``(doc_id, term, tf)`` with ``tf >= 1``; reviews with no kept stem have no rows."""
    return count_terms(stem_terms(tokenize(reviews), stems))


def count_terms(term_rows: DataFrame) -> DataFrame:
    """Occurrences of each term per review, with the ``term_id`` if the rows have one."""
    keys = [c for c in ("doc_id", "term", "term_id") if c in term_rows.columns]
    return term_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``(term, df)``: the number of reviews containing each stem."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def max_term_frequency(reviews: DataFrame, tf: DataFrame) -> DataFrame:
    """Per review: largest tf, distinct kept stems and kept occurrences (0 when none)."""
    per_doc = tf.groupBy("doc_id").agg(F.max("tf").alias("max_tf"), F.count(F.lit(1)).alias("n_terms"),
                                       F.sum("tf").alias("n_kept"))
    return (reviews.select("doc_id").join(per_doc, "doc_id", "left")
            .select("doc_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("max_tf", "n_terms", "n_kept")]))


def missing_doc_frequencies(tf: DataFrame, dfreq: DataFrame, freq_terms: DataFrame) -> DataFrame:
    """Stems used in reviews with no accepted document frequency.

    ``reason`` is ``rejected`` when some frequency line names the stem but all
    such lines were rejected, otherwise ``absent``.
    """
    used = tf.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    missing = used.join(dfreq.select("term"), "term", "left_anti")
    named = freq_terms.select("term", F.lit(True).alias("_named"))
    return (missing.join(named, "term", "left")
            .select("term", F.when(F.col("_named"), F.lit("rejected")).otherwise(F.lit("absent")).alias("reason"),
                    "n_docs"))


def unused_stems(vocab: DataFrame, stems: DataFrame, tf: DataFrame) -> DataFrame:
    """Vocabulary terms no review uses, with the number of words mapped to each."""
    used = tf.select("term").distinct()
    words = stems.groupBy(F.col("stem").alias("term")).agg(F.count(F.lit(1)).alias("n_words"))
    return vocab.join(used, "term", "left_anti").join(words, "term").select("term", "term_id", "n_words")

