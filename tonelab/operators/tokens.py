"""Token streams of reviews: tokenisation, stemming by lookup and stop-word removal.

Token rows are ``(doc_id, pos, token)`` with ``pos`` counting from 0 within the
review.  Stemming is a lookup and a whitelist: a token survives only when it
equals an accepted stem-table word whose stem is not the ``NULL`` sentinel,
and it is then replaced by that stem.  The stem table and stop-word list are
bounded side tables, so Catalyst plans these joins as broadcast hash joins on
its size estimate and falls back to a shuffle join if they ever grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.functions.text import normalize, tokens
from tonelab.sources.side_files import NULL_STEM


def normalize_text(reviews: DataFrame) -> DataFrame:
    """``(doc_id, normalized)`` for every review."""
    return reviews.select("doc_id", normalize(F.col("text")).alias("normalized"))


def tokenize(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``(doc_id, pos, token)`` plus any ``keep`` columns."""
    return reviews.select("doc_id", *keep, F.posexplode(tokens(F.col("text"))).alias("pos", "token"))


def kept_stems(stems: DataFrame) -> DataFrame:
    """Accepted pairs whose stem is not the discard sentinel."""
    return stems.where(F.col("stem") != NULL_STEM)


def stem_terms(token_rows: DataFrame, stems: DataFrame) -> DataFrame:
    """Replace tokens by their stems, dropping unknown and discarded tokens.

    Extra columns of ``token_rows`` are carried along; ``token`` becomes ``term``.
    Stems that have a ``term_id`` pass it on.
    """
    lookup = kept_stems(stems).withColumnsRenamed({"word": "token", "stem": "term"})
    return token_rows.join(lookup, "token").drop("token")


def remove_stop_words(token_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word, compared exactly (no case folding or trimming)."""
    stop = stop_words.select(F.col("word").alias("token")).distinct()
    return token_rows.join(stop, "token", "left_anti")
