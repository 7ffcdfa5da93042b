"""Streaming ingestion of review-line deliveries into a deduplicated review table.

Deliveries are read as a stream with a fixed schema.  A micro-batch is reduced to
one row per line and appended as a part of its own; parts are merged when the
table is read.  When enough parts of one size have gathered, they become one part
of the next size, so every delivery is rewritten only a few times however old
the table is, and reading never meets many parts.

A batch that is repeated after a restart changes nothing.  A redelivery arriving
any number of days later raises the line's delivery count and can only move its
first arrival earlier, so late data is never dropped and never duplicated.
Superseded parts stay until someone removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.session import scratch_path
from tonelab.sources.reviews import LABEL_DIRS, REVIEW_COLUMNS, review_line_doc_id
from tonelab.streaming.storage import stream_source_path
from tonelab.streaming.versions import VersionedState
from tonelab.tables import REVIEW_LINES_SCHEMA, table_path

#: Parts of one size that are merged into one of the next.
FAN_IN = 16

PART = ("doc_id string, file_path string, line_no long, label double, text string, written_at timestamp, "
        "first_ingested_at timestamp, deliveries long, first_line_id long")


def partial_reviews(deliveries: DataFrame) -> DataFrame:
    """One row per line of a batch of deliveries: its earliest delivery and the batch's count."""
    valid = deliveries.where(F.col("label_dir").isin(*LABEL_DIRS))
    doc_id = review_line_doc_id(F.col("file_path"), F.col("line_no"))
    firsts = (valid.select(doc_id.alias("doc_id"), "line_id", "ingested_at")
              .groupBy("doc_id")
              .agg(F.min_by("line_id", F.struct("ingested_at", "line_id")).alias("line_id"),
                   F.min("ingested_at").alias("first_ingested_at"),
                   F.count(F.lit(1)).alias("deliveries")))
    rows = valid.select("line_id", "file_path", "line_no", "label_dir", "text", "written_at")
    return rows.join(firsts, "line_id").select(
        "doc_id", "file_path", "line_no",
        F.when(F.col("label_dir") == "pos", F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        "text", "written_at", "first_ingested_at", "deliveries", F.col("line_id").alias("first_line_id"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge rows by ``doc_id``: earliest arrival wins, ties broken by delivery id; delivery counts add up."""
    order = F.struct("first_ingested_at", "first_line_id")
    row = F.struct("file_path", "line_no", "label", "text", "written_at", "first_ingested_at", "first_line_id")
    merged = partials.groupBy("doc_id").agg(F.min_by(row, order).alias("_row"), F.sum("deliveries").alias("deliveries"))
    return merged.select("doc_id", "_row.*", "deliveries")


def upsert(batch: DataFrame, batch_id: int, table: str) -> None:
    """Add a batch of deliveries to the table; a batch that is already in it is skipped."""
    state = VersionedState(batch.sparkSession, table)
    if batch_id <= state.last:
        return
    rows, tier, parts = partial_reviews(batch), 0, {}
    while rows is not None:
        name = f"tier-{tier}"
        parts[name] = [*state.folders.get(name, []), state.write(name, rows)]
        rows = None
        if len(parts[name]) == FAN_IN:
            rows = merge_partials(state.read(name, PART, parts[name]))
            parts[name] = []
        tier += 1
    state.commit(batch_id, parts)


def read_review_table(spark: SparkSession, table: str) -> DataFrame:
    """The current review table, one row per line."""
    state = VersionedState(spark, table)
    rows = spark.createDataFrame([], PART)
    for tier in state.folders:
        rows = rows.unionByName(state.read(tier, PART))
    return merge_partials(rows).select(*REVIEW_COLUMNS)


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion stream from ``source`` (a folder of delivery files, or one file)."""
    reader = spark.readStream.schema(REVIEW_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, source))

    writer = stream.writeStream.foreachBatch(lambda batch, number: upsert(batch, number, table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_review_lines(spark: SparkSession, folder: str, table: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Consume every delivery available in ``folder``'s review lines and return the review table."""
    base = scratch_path(spark, "review_stream")
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    query = start_ingest(spark, table_path(folder, "review_lines"), table, checkpoint)
    query.awaitTermination()
    return read_review_table(spark, table)
