"""Parsers for the side files: stem pairs, document frequencies and word lists.

Side files arrive as raw numbered lines.  Each parser strips one trailing CR,
skips lines that are then empty, splits on single spaces and keeps the first
two fields.  Malformed lines and keys that appear with conflicting values are
quarantined with a reason instead of failing the whole job or silently keeping
one value; identical repeats collapse.  Keys are unique after parsing, so the
lookups never multiply rows when joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.functions.text import strip_one_cr

NULL_STEM = "NULL"


def _split_fields(raw: DataFrame, first: str, second: str) -> DataFrame:
    clean = strip_one_cr(F.col("line"))
    parts = F.split(F.col("_clean"), " ", -1)
    return (raw.select("line_no", "line", clean.alias("_clean"))
            .where(F.length("_clean") > 0)
            .select("line_no", "line", parts.getItem(0).alias(first), F.get(parts, 1).alias(second)))


def _with_conflicts(fields: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``conflict``, true for keys with several values; copies of a line combine before the shuffle."""
    several = fields.groupBy(key).agg((F.min(value) != F.max(value)).alias("conflict")).where("conflict")
    return fields.join(several, key, "left")


def _stem_line_status(raw: DataFrame) -> DataFrame:
    fields = _split_fields(raw, "word", "stem")
    missing = (F.col("word") == "") | F.col("stem").isNull() | (F.col("stem") == "")
    reason = (F.when(missing, F.lit("missing_field"))
              .when(F.col("conflict"), F.lit("conflict")))
    return _with_conflicts(fields.withColumn("_valid", F.when(~missing, F.col("stem"))), "word", "_valid").withColumn(
        "reason", reason)


def parse_stem_pairs(raw: DataFrame) -> DataFrame:
    """Accepted ``(word, stem)`` pairs, one per word; ``NULL`` stays an ordinary stem here."""
    return _stem_line_status(raw).where(F.col("reason").isNull()).select("word", "stem").distinct()


def stem_line_rejects(raw: DataFrame) -> DataFrame:
    """Rejected stem lines: ``missing_field`` or ``conflict`` (all lines of a conflicting word)."""
    return (_stem_line_status(raw).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def _freq_line_status(raw: DataFrame) -> DataFrame:
    fields = _split_fields(raw, "term", "count_text")
    missing = (F.col("term") == "") | F.col("count_text").isNull() | (F.col("count_text") == "")
    digits = F.col("count_text").rlike(r"^[0-9]+\z")
    df = F.when(~missing & digits, F.col("count_text").try_cast("bigint"))
    reason = (F.when(missing, F.lit("missing_field"))
              .when(F.col("df").isNull(), F.lit("bad_count"))
              .when(F.col("conflict"), F.lit("conflict")))
    return _with_conflicts(fields.withColumn("df", df), "term", "df").withColumn("reason", reason)


def parse_doc_frequencies(raw: DataFrame) -> DataFrame:
    """Accepted ``(term, df)`` pairs, one per term.  Counts above the corpus size are kept."""
    return _freq_line_status(raw).where(F.col("reason").isNull()).select("term", "df").distinct()


def freq_line_rejects(raw: DataFrame) -> DataFrame:
    """Rejected frequency lines: ``missing_field``, ``bad_count`` or ``conflict``."""
    return (_freq_line_status(raw).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def freq_line_terms(raw: DataFrame) -> DataFrame:
    """Every first field of a non-empty frequency line, accepted or not."""
    return _split_fields(raw, "term", "count_text").select("term").distinct()


def read_word_list(raw: DataFrame) -> DataFrame:
    """Distinct exact words with their number of copies; no trimming or case folding."""
    return raw.groupBy("word").agg(F.count(F.lit(1)).alias("copies"))
