"""Labelled review lines and unlabelled review files.

A labelled review is one line of a file under ``train/pos`` or ``train/neg``;
an unlabelled review is one whole file under ``test``.  Lines may be
delivered more than once; a redelivery has the same file and line number and
collapses into one review that remembers its first arrival and its delivery
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.functions.text import n_lines

LABEL_DIRS = ("pos", "neg")

REVIEW_COLUMNS = ["doc_id", "file_path", "line_no", "label", "text", "written_at",
                  "first_ingested_at", "deliveries"]


def review_line_doc_id(file_path, line_no):
    """``file_path#line_no``; the line number is a decimal bigint, so the id is unambiguous."""
    return F.concat(file_path, F.lit("#"), line_no.cast("string"))


def review_line_rejects(raw: DataFrame) -> DataFrame:
    """Delivered lines whose folder is neither ``pos`` nor ``neg``."""
    return raw.where(~F.coalesce(F.col("label_dir").isin(*LABEL_DIRS), F.lit(False)))


def read_review_lines(raw: DataFrame, fields: tuple[str, ...] = ("file_path", "line_no", "label", "text", "written_at")) -> DataFrame:
    """One row per distinct (file_path, line_no) with its label and delivery summary.

    One aggregate keeps each line's earliest delivery.  Copies of a line combine
    before the shuffle, however many there are, and every text moves once, to
    where all later aggregates by review find it.  With fewer ``fields``, only
    the columns behind them are read and moved.
    """
    label = F.when(F.col("label_dir") == "pos", F.lit(1.0)).otherwise(F.lit(0.0))
    row = F.struct(*[label.alias("label") if f == "label" else F.col(f) for f in fields])
    return (raw.where(F.col("label_dir").isin(*LABEL_DIRS))
            .groupBy(review_line_doc_id(F.col("file_path"), F.col("line_no")).alias("doc_id"))
            .agg(F.min_by(row, F.struct("ingested_at", "line_id")).alias("row"),
                 F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("deliveries"))
            .select("doc_id", "row.*", "first_ingested_at", "deliveries"))


def read_review_files(raw: DataFrame) -> DataFrame:
    """One row per unlabelled file, keyed by its stored path.

    A NULL text marks a file that could not be read: it becomes empty text
    with ``unreadable`` set, so every file still receives a label later.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return raw.select(
        F.col("file_path").alias("doc_id"),
        text.alias("text"),
        F.col("text").isNull().alias("unreadable"),
        n_lines(text).alias("n_lines"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """The files that could not be read, for reporting."""
    return files.where("unreadable").select("doc_id")


def labelled_reviews(lines: DataFrame) -> DataFrame:
    """Labelled reviews as ``(doc_id, corpus, label, text)``; corpus is pos or neg."""
    return lines.select(
        "doc_id",
        F.when(F.col("label") == 1.0, F.lit("pos")).otherwise(F.lit("neg")).alias("corpus"),
        "label", "text")


def unlabelled_reviews(files: DataFrame) -> DataFrame:
    """Files to label as ``(doc_id, corpus, label, text)``; corpus is test and the label null."""
    return files.select("doc_id", F.lit("test").alias("corpus"),
                        F.lit(None).cast("double").alias("label"), "text")
