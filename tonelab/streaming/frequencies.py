"""Keeping a document-frequency table current as review lines arrive.

The table starts from the frequencies of the unlabelled files.  Every run takes
the deliveries it is given, leaves out the reviews (distinct file and line)
that earlier runs counted, and merges the counts of the others into the stored
table by term, inserting new stems.  A review is thus counted once, on whatever
day it arrives, however often it is delivered, and however the deliveries are
cut into runs.

A run writes the ids it counts and the merged table to fresh folders, and then
a commit marker that names them.  Folders without a marker, left by a run that
stopped early, are never read, so a rerun neither misses reviews nor counts them
twice.  The table is vocabulary-sized; the record of counted ids grows with the
data and is only anti-joined against the deliveries.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.operators.frequencies import document_frequencies, term_frequencies
from tonelab.plans.corpus import Corpus
from tonelab.session import scratch_path
from tonelab.sources.reviews import LABEL_DIRS, read_review_files, review_line_doc_id
from tonelab.streaming.storage import list_names, touch


def committed_runs(spark: SparkSession, state: str) -> list[str]:
    """Names of all committed runs, oldest first."""
    return [n.removesuffix(".done") for n in list_names(spark, os.path.join(state, "commits")) if n.endswith(".done")]


def merge_counts(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Add ``increment`` to ``current`` by term; terms new to the table are inserted."""
    return (current.withColumnRenamed("df", "_a").join(increment.withColumnRenamed("df", "_b"), "term", "full")
            .select("term", (F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("bigint").alias("df")))


def read_table(spark: SparkSession, state: str) -> DataFrame:
    """The table as of the last committed run."""
    return spark.read.parquet(os.path.join(state, "versions", committed_runs(spark, state)[-1]))


def _next_run(runs: list[str]) -> str:
    return f"{len(runs):06d}-{uuid.uuid4().hex}"


def start_table(corpus: Corpus, state: str) -> None:
    """The first version: frequencies over the unlabelled files alone."""
    spark = corpus.spark
    if committed_runs(spark, state):
        return
    files = read_review_files(corpus.tables.review_files)
    name = _next_run([])
    document_frequencies(term_frequencies(files, corpus.stems)).write.parquet(os.path.join(state, "versions", name))
    touch(spark, os.path.join(state, "commits", f"{name}.done"))


def apply_deliveries(corpus: Corpus, state: str, deliveries: DataFrame) -> bool:
    """Count every delivered review that no earlier run counted; returns whether there was one."""
    spark = corpus.spark
    runs = committed_runs(spark, state)
    if not runs:
        raise RuntimeError("start the table before applying deliveries")
    valid = deliveries.where(F.col("label_dir").isin(*LABEL_DIRS))
    doc_id = review_line_doc_id(F.col("file_path"), F.col("line_no"))
    firsts = (valid.select(doc_id.alias("doc_id"), "line_id", "ingested_at").groupBy("doc_id")
              .agg(F.min_by("line_id", F.struct("ingested_at", "line_id")).alias("line_id")))
    counted = os.path.join(state, "counted")
    if len(runs) > 1:
        firsts = firsts.join(spark.read.parquet(*[os.path.join(counted, r) for r in runs[1:]]), "doc_id", "left_anti")
    name = _next_run(runs)
    firsts.write.parquet(os.path.join(counted, name))
    firsts = spark.read.parquet(os.path.join(counted, name))
    if firsts.isEmpty():
        return False
    reviews = valid.select("line_id", "text").join(firsts, "line_id").select("doc_id", "text")
    increment = document_frequencies(term_frequencies(reviews, corpus.stems))
    merge_counts(read_table(spark, state), increment).write.parquet(os.path.join(state, "versions", name))
    touch(spark, os.path.join(state, "commits", f"{name}.done"))
    return True


def update_document_frequencies(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Bring the table up to date with every delivery of ``folder`` and return it."""
    state = state or scratch_path(spark, "doc_frequency_state")
    corpus = Corpus(spark, folder)
    start_table(corpus, state)
    apply_deliveries(corpus, state, corpus.tables.review_lines)
    return read_table(spark, state)
