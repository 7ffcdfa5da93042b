"""Corpus analytics: statistics, duplicates, token audits and cheap estimates.

All of these are aggregates over token occurrences or per-review summaries.
Per-review summaries come from array functions on the review row itself
(``size`` of the token array), so they need no shuffle of occurrences; token
counts are combined map-side before any shuffle by token, which keeps very
frequent tokens from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelab.functions.text import tokens
from tonelab.operators.tokens import tokenize
from tonelab.sources.side_files import NULL_STEM


CORPORA = ("pos", "neg", "test")


def _every_corpus(stats: DataFrame, counts: tuple[str, ...], corpora: tuple[str, ...] = CORPORA) -> DataFrame:
    """One row per corpus, also for one without reviews: its ``counts`` are 0 and other figures null."""
    names = stats.sparkSession.createDataFrame([(c,) for c in corpora], "corpus string")
    return names.join(stats, "corpus", "left").fillna(0, list(counts))


def review_lengths(reviews: DataFrame) -> DataFrame:
    """``(doc_id, corpus, text, n_tokens)`` with 0 for blank reviews."""
    return reviews.select("doc_id", "corpus", "text", F.size(tokens(F.col("text"))).cast("bigint").alias("n_tokens"))


def corpus_statistics(reviews: DataFrame) -> DataFrame:
    """Per corpus: reviews, blank reviews, token totals, longest and mean length, distinct texts.

    Equal texts meet by their SHA-256, so no text is shuffled.
    """
    lengths = review_lengths(reviews).withColumn("digest", F.sha2("text", 256))
    per_text = lengths.groupBy("corpus", "digest").agg(F.count(F.lit(1)).alias("n"), F.first("n_tokens").alias("tokens"))
    stats = per_text.groupBy("corpus").agg(
        F.sum("n").alias("n_docs"),
        F.sum(F.when(F.col("tokens") == 0, F.col("n")).otherwise(0)).alias("blank_docs"),
        F.sum(F.col("n") * F.col("tokens")).alias("n_tokens"),
        F.max("tokens").alias("max_tokens"),
        F.count(F.lit(1)).alias("distinct_texts"),
    )
    return _every_corpus(stats, ("n_docs", "blank_docs", "n_tokens", "distinct_texts")).select(
        "corpus", "n_docs", "blank_docs", "n_tokens", "max_tokens",
        F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs")).alias("mean_tokens"),
        "distinct_texts")


def conflicting_duplicate_reviews(lines: DataFrame) -> DataFrame:
    """Texts held by two or more labelled reviews, with counts per label.

    Texts meet by their SHA-256.  Counts and the smallest id combine map-side,
    so a text repeated very many times still reaches the shuffle as one partial
    row per input partition; only the repeated texts are fetched afterwards.
    """
    grouped = lines.where(F.size(tokens(F.col("text"))) > 0).groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.count_if(F.col("label") == 1.0).alias("n_pos"),
        F.count_if(F.col("label") == 0.0).alias("n_neg"),
        F.min("doc_id").alias("first_doc_id"))
    texts = lines.select(F.col("doc_id").alias("first_doc_id"), "text")
    return (grouped.where(F.col("n_pos") + F.col("n_neg") >= 2).join(texts, "first_doc_id")
            .select("text", "n_pos", "n_neg", ((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).alias("conflict"),
                    "first_doc_id"))


def token_counts(reviews: DataFrame) -> DataFrame:
    """``(token, n_tokens)`` over all reviews."""
    return tokenize(reviews).groupBy("token").agg(F.count(F.lit(1)).alias("n_tokens"))


def frequent_tokens(reviews: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token; a top-k report, so the limit is the feature."""
    top = token_counts(reviews).orderBy(F.desc("n_tokens"), F.asc("token")).limit(k)
    stop = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("_s")).distinct()
    ranked = top.join(stop, "token", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("n_tokens"), F.asc("token"))).cast("int")
    return ranked.select(rank.alias("rank"), "token", "n_tokens",
                         F.coalesce(F.col("_s"), F.lit(False)).alias("in_stop_list"))


def unknown_token_counts(reviews: DataFrame, stems: DataFrame, min_count: int = 5) -> DataFrame:
    """Tokens no accepted word equals, occurring at least ``min_count`` times."""
    known = stems.select(F.col("word").alias("token"))
    unknown = tokenize(reviews).join(known, "token", "left_anti")
    per_doc = unknown.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("n"))
    return (per_doc.groupBy("token").agg(F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_docs"))
            .where(F.col("n_tokens") >= min_count))


def stem_table_coverage(reviews: DataFrame, stems: DataFrame) -> DataFrame:
    """Per corpus: token occurrences kept, discarded as ``NULL`` or unknown to the stem table."""
    lookup = stems.select(F.col("word").alias("token"), F.col("stem"))
    occurrences = (reviews.select("doc_id", "corpus", F.explode_outer(tokens(F.col("text"))).alias("token"))
                   .join(lookup, "token", "left"))
    per_doc = occurrences.groupBy("doc_id", "corpus").agg(
        F.count("token").alias("n_tokens"),
        F.count_if(F.col("stem").isNotNull() & (F.col("stem") != NULL_STEM)).alias("kept"),
        F.count_if(F.col("stem") == NULL_STEM).alias("discarded"),
        F.count_if(F.col("token").isNotNull() & F.col("stem").isNull()).alias("unknown"))
    stats = per_doc.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("kept").alias("kept"),
        F.sum("discarded").alias("discarded"),
        F.sum("unknown").alias("unknown"),
        F.count_if(F.col("kept") == 0).alias("empty_docs"),
    )
    return _every_corpus(stats, tuple(stats.columns[1:])).select("corpus", "n_docs", "n_tokens", "kept", "discarded", "unknown",
             F.try_divide(F.col("kept").cast("double"), F.col("n_tokens")).alias("kept_share"), "empty_docs")


def stop_word_audit(stop_words: DataFrame, reviews: DataFrame, stems: DataFrame) -> DataFrame:
    """Per stop word: can it be a token, how often it occurs, and its stem if any."""
    stop = stop_words.select("word").distinct()
    occurrences = (tokenize(reviews).join(stop.select(F.col("word").alias("token")), "token", "left_semi")
                   .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n_tokens")))
    can_be_token = F.coalesce(tokens(F.col("word")) == F.array(F.col("word")), F.lit(False))
    return (stop.join(occurrences, "word", "left").join(stems, "word", "left")
            .select("word", can_be_token.alias("can_be_token"),
                    F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"), "stem"))


def approx_distinct_words(reviews: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per corpus and over all (``all``)."""
    rows = tokenize(reviews, keep=("corpus",))
    sketches = rows.rollup("corpus").agg(F.approx_count_distinct("token", rsd).alias("distinct_words"))
    return _every_corpus(sketches.fillna("all", ["corpus"]), ("distinct_words",), (*CORPORA, "all"))


def approx_review_length_quantiles(reviews: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate length quantiles per corpus (rank error about ``1 / accuracy``); null for an empty corpus."""
    lengths = review_lengths(reviews)
    est = lengths.groupBy("corpus").agg(F.percentile_approx("n_tokens", list(qs), accuracy).alias("_v"))
    none = F.array_repeat(F.lit(None).cast("bigint"), len(qs))
    return _every_corpus(est, ()).select("corpus", F.posexplode(F.coalesce("_v", none)).alias("_i", "tokens")).select(
        "corpus", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("tokens").cast("bigint").alias("tokens"))
