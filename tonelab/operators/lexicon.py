"""Lexicon operators: one entry per concept, mood-tag counts and stem-table pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.functions.text import tokens
from tonelab.operators.tokens import kept_stems

LEXICON_FIELDS = ["entry_id", "pleasantness", "attention", "sensitivity", "aptitude", "mood_tags",
                  "polarity", "intensity"]


def distinct_lexicon(lexicon: DataFrame) -> DataFrame:
    """One entry per exact concept text: the one with the smallest ``entry_id``, plus ``copies``."""
    survivor = F.min_by(F.struct(*LEXICON_FIELDS), F.col("entry_id"))
    grouped = lexicon.groupBy("text").agg(survivor.alias("e"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("text", *[F.col(f"e.{f}").alias(f) for f in LEXICON_FIELDS], "copies")


def lexicon_mood_tag_counts(concepts: DataFrame) -> DataFrame:
    """Concepts per (mood tag, polarity); concepts left with no tag count under ``(none)``."""
    tags = F.array_distinct(F.col("mood_tags"))
    tagged = concepts.select(
        "text", "polarity",
        F.explode(F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit("(none)")))).alias("mood_tag"))
    return tagged.groupBy("mood_tag", "polarity").agg(F.count_distinct("text").alias("n_concepts"))


def prune_stem_table(stems: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Accepted pairs whose unstemmed word is a concept of the lexicon, compared exactly."""
    return stems.join(lexicon.select(F.col("text").alias("word")), "word", "left_semi")


def strong_entries(lexicon: DataFrame, polarity: str | None = None, min_abs_intensity: float = 0.5) -> DataFrame:
    """Valid entries with ``|intensity| >= min_abs_intensity`` and, if given, that polarity."""
    keep = F.abs(F.col("intensity")) >= F.lit(min_abs_intensity)
    if polarity is not None:
        keep = keep & (F.col("polarity") == polarity)
    return lexicon.where(keep)


def prune_stem_table_filtered(stems: DataFrame, lexicon: DataFrame, polarity: str | None = None,
                              min_abs_intensity: float = 0.5) -> DataFrame:
    """Pairs matching an entry that passes the filter, with the entries' combined polarity."""
    entries = strong_entries(lexicon, polarity, min_abs_intensity)
    per_word = entries.groupBy(F.col("text").alias("word")).agg(
        F.min("polarity").alias("_lo"), F.max("polarity").alias("_hi"))
    combined = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit("mixed"))
    return stems.join(per_word, "word").select("word", "stem", combined.alias("polarity"))


def lexicon_polarity_of_stems(stems: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per stem: the lexicon concepts whose word maps to it, and their mean polarity and intensity.

    Each concept text counts once (its smallest-``entry_id`` entry).  Polarity
    counts +1 for ``positive`` and -1 for ``negative``; the ``NULL`` sentinel
    stem is not a stem and is left out.  Stems with no concept do not appear.
    """
    concepts = distinct_lexicon(lexicon).select(
        F.col("text").alias("word"),
        F.when(F.col("polarity") == "positive", F.lit(1.0)).otherwise(F.lit(-1.0)).alias("_sign"),
        F.col("intensity").cast("double").alias("_intensity"))
    return kept_stems(stems).select("word", "stem").join(concepts, "word").groupBy("stem").agg(
        F.count(F.lit(1)).alias("n_concepts"),
        F.count_if(F.col("_sign") > 0).alias("n_positive"),
        F.count_if(F.col("_sign") < 0).alias("n_negative"),
        F.avg("_sign").alias("mean_polarity"),
        F.avg("_intensity").alias("mean_intensity"))


def _word_groups(n: int) -> Column:
    """All runs of ``n`` neighbouring ``words``, joined like the words of a concept."""
    starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), "_"))


def classify_by_lexicon(reviews: DataFrame, concepts: DataFrame) -> DataFrame:
    """Label reviews by counting lexicon concepts: ``(doc_id, label, n_positive, n_negative, prediction)``.

    A concept occurs wherever its words are consecutive tokens of a review;
    overlapping occurrences all count.  Reviews are cut into word groups of the
    lengths that concepts have, and meet the lexicon in one join.
    """
    lengths = [r.n for r in concepts.select(F.size(F.split("text", "_")).alias("n")).distinct().orderBy("n").collect()]
    words = reviews.select("doc_id", tokens(F.col("text")).alias("words"))
    docs = reviews.select("doc_id", "label")
    zero = F.lit(0).cast("bigint")
    if not lengths:
        return docs.select("doc_id", "label", zero.alias("n_positive"), zero.alias("n_negative"), F.lit(0.0).alias("prediction"))
    # A few lengths at most, as concepts are short phrases.
    groups = words.select("doc_id", F.explode(F.concat(*[_word_groups(n) for n in lengths])).alias("text"))
    counts = groups.join(concepts.select("text", "polarity"), "text").groupBy("doc_id").agg(
        F.count_if(F.col("polarity") == "positive").alias("n_positive"),
        F.count_if(F.col("polarity") == "negative").alias("n_negative"))
    return docs.join(counts, "doc_id", "left").fillna(0, ["n_positive", "n_negative"]).withColumn(
        "prediction", F.when(F.col("n_positive") > F.col("n_negative"), 1.0).otherwise(0.0))
