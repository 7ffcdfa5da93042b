"""The corpus operators applied to the tables of one data folder.

Each function takes ``(spark, folder)`` and returns one row per document or
page with the figures and digests that summarise what the operator did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.llm import (decontamination, filter_audit, langid, lattice, mixing, pii, quality, repeats, sharding, simhash,
                         url_rules, warc)
from tonelab.llm.tables import read_table
from tonelab.session import scratch_path

#: Number of shards of the published corpus.
SHARDS = 40
#: The crawl's URL policy: ``(host, path, verdict)``.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words the weighted mix takes of every document, beside its source's size and target."""
    return mixing.mix_amounts(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality ledger of every document: measures, failed rules as bits, and the current policy's verdict."""
    ledger = quality.quality_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("v1")).alias("base_failed"), quality.passes("v2").alias("kept"), "failures")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, written to WARC archives and read back from them."""
    pages = read_table(spark, folder, "pages")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "intact")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the certain spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "pii")

    def count(kind: str):
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("pii", lambda s: s["kind"].isin(*pii.CERTAIN))
    return found.select("doc_id", *[count(k) for k in pii.CERTAIN],
                        F.sha2(pii.span_list(certain).cast("binary"), 256).alias("base_sha256"),
                        pii.span_list(F.col("pii")).alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, and its shard if one more were added."""
    placed = sharding.shard_layout(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item's shingles found in it."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def in_fold_zero(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id, written as text, divisible by ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under models fitted on nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    return lattice.score_texts(docs, ~in_fold_zero(F.col("doc_id"), 10)).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from classifiers fitted on four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = langid.train(docs.where(~in_fold_zero(F.col("doc_id"), 5)))
    found = langid.identify(docs, model)
    return found.select("doc_id", in_fold_zero(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages that occur more than once, and a digest of what remains."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), lambda kept: [F.sha2(kept, 256).alias("kept_sha256")])


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL policy allows or blocks every page, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What every filter removes from each language, alone and after the others, in all orders."""
    outcomes = filter_audit.filter_outcomes(read_table(spark, folder, "documents"))
    return filter_audit.replay_orders(outcomes, read_table(spark, folder, "labels"))
