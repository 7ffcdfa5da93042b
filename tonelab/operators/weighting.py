"""Term weighting schemes over ``term_frequencies``.

Every scheme returns long-form ``(doc_id, term_id, weight)``: absent stems
weigh 0 and have no row, and no scheme scales vectors to unit length.  Per-term
quantities (the IDF) are computed once per term on the small frequency table
and joined, never recomputed per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelab.session import materialised

DEFAULT_CORPUS_SIZE = 50000

SCHEMES = ("raw", "max", "augmented", "log", "tfidf", "tfidf_corpus")


def with_term_ids(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach each stem's vector index, unless the counts have it already."""
    return tf if "term_id" in tf.columns else tf.join(vocab, "term")


def log_or_zero(x):
    """0 for 0, otherwise the natural log."""
    return F.when(x == 0, F.lit(0.0)).otherwise(F.log(x))


def tf_raw(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    return with_term_ids(tf, vocab).select("doc_id", "term_id", F.col("tf").cast("double").alias("weight"))


def tf_max_normalized(tf: DataFrame, vocab: DataFrame, k: float = 0.0) -> DataFrame:
    """``k + (1 - k) * tf / max_tf`` with max_tf the review's largest count."""
    if not 0.0 <= k < 1.0:
        raise ValueError("k must lie in [0, 1)")
    max_tf = F.max("tf").over(Window.partitionBy("doc_id"))
    weight = F.lit(k) + F.lit(1.0 - k) * F.col("tf") / max_tf
    return with_term_ids(tf, vocab).select("doc_id", "term_id", weight.alias("weight"))


def tf_log(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """``1 + ln(tf)``: a single occurrence weighs 1."""
    return with_term_ids(tf, vocab).select("doc_id", "term_id", (F.lit(1.0) + log_or_zero(F.col("tf"))).alias("weight"))


def idf_table(dfreq: DataFrame, n_docs) -> DataFrame:
    """``(term, idf)`` with ``idf = ln(n_docs / (1 + df))``, negative values kept."""
    n = n_docs if hasattr(n_docs, "alias") else F.lit(float(n_docs))
    return dfreq.select("term", F.log(n / (F.lit(1.0) + F.col("df"))).alias("idf"))


def tf_idf(tf: DataFrame, vocab: DataFrame, dfreq: DataFrame, n_docs=DEFAULT_CORPUS_SIZE) -> DataFrame:
    """``(1 + ln(tf)) * ln(n_docs / (1 + df))``.

    The vocabulary and its IDF form one table, written once, so the counts are
    joined once and, while that table is small, never shuffled by term.
    A stem without a document frequency raises an error naming it when the
    rows are computed; jobs check :func:`first_missing_term` before writing.
    """
    terms = materialised(vocab.join(idf_table(dfreq, n_docs), "term", "left"), "term-idf")
    joined = with_term_ids(tf.drop("term_id"), terms)
    checked = F.when(F.col("idf").isNull(),
                     F.raise_error(F.concat(F.lit("no document frequency for stem: "), F.col("term"))))
    weight = (F.lit(1.0) + log_or_zero(F.col("tf"))) * F.coalesce(F.col("idf"), checked.cast("double"))
    return joined.select("doc_id", "term_id", weight.alias("weight"))


def first_missing_term(tf: DataFrame, dfreq: DataFrame) -> str | None:
    """A stem used in some review that has no document frequency, or None."""
    row = (tf.select("term").distinct().join(dfreq.select("term"), "term", "left_anti")
           .orderBy("term").limit(1).collect())
    return row[0][0] if row else None


def require_doc_frequencies(tf: DataFrame, dfreq: DataFrame) -> None:
    missing = first_missing_term(tf, dfreq)
    if missing is not None:
        raise ValueError(f"no document frequency for stem: {missing!r}")


def weigh(tf: DataFrame, vocab: DataFrame, scheme: str, dfreq: DataFrame | None = None,
          n_docs=DEFAULT_CORPUS_SIZE) -> DataFrame:
    """Dispatch on a scheme name: raw, max, augmented (k = 0.5), log, tfidf, tfidf_corpus."""
    if scheme == "raw":
        return tf_raw(tf, vocab)
    if scheme == "max":
        return tf_max_normalized(tf, vocab, 0.0)
    if scheme == "augmented":
        return tf_max_normalized(tf, vocab, 0.5)
    if scheme == "log":
        return tf_log(tf, vocab)
    if scheme in ("tfidf", "tfidf_corpus"):
        if dfreq is None:
            raise ValueError(f"scheme {scheme} needs document frequencies")
        return tf_idf(tf, vocab, dfreq, n_docs)
    raise ValueError(f"unknown weighting scheme: {scheme!r}")
