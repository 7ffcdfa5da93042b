"""The share of positive reviews hour by hour, from the stream of labelled lines.

A delivery belongs to the UTC hour in which its line was written, and is late
once it arrives 24 hours or more after that hour's end.  A review counts once,
by its earliest delivery.  Redeliveries repeat the time of writing, so those of
a closed hour are late as well.

Only hours that are still open keep the deliveries seen so far.  When a batch
shows that an hour is over for good, its counts are written and its deliveries
drop out of the state, so the work of a batch depends on the last day's reviews
and not on the age of the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.session import scratch_path
from tonelab.sources.reviews import LABEL_DIRS
from tonelab.streaming.storage import stream_source_path
from tonelab.streaming.versions import VersionedState
from tonelab.tables import REVIEW_LINES_SCHEMA, table_path

HOUR = 3600 * 1_000_000
#: Microseconds after an hour's end during which deliveries still count.
GRACE = 24 * HOUR

OPEN = "file_path string, line_no long, arrived long, line_id long, hour long, positive boolean"
CLOSED = "hour long, n_reviews long, n_positive long"
CLOCK = "arrived long"


def _earliest(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of every review."""
    row = F.min_by(F.struct("arrived", "line_id", "hour", "positive"), F.struct("arrived", "line_id"))
    return deliveries.groupBy("file_path", "line_no").agg(row.alias("_row")).select("file_path", "line_no", "_row.*")


def _counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("hour").agg(F.count("*").alias("n_reviews"), F.count_if("positive").alias("n_positive"))


def _follow(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch of deliveries to the open hours and close those that are over."""
    state = VersionedState(batch.sparkSession, path)
    if batch_id <= state.last:
        return
    arrived = F.unix_micros("ingested_at")
    hour = F.floor(F.unix_micros("written_at") / HOUR) * HOUR
    in_time = batch.where(F.col("label_dir").isin(*LABEL_DIRS) & (arrived < hour + HOUR + GRACE)).select(
        "file_path", "line_no", arrived.alias("arrived"), "line_id", hour.alias("hour"), (F.col("label_dir") == "pos").alias("positive"))
    clock = batch.select(arrived.alias("arrived")).union(state.read("clock", CLOCK)).agg(F.max("arrived").alias("arrived"))
    now = clock.first().arrived or 0
    seen = state.write("seen", _earliest(state.read("open", OPEN).unionByName(in_time)))
    rows = batch.sparkSession.read.schema(OPEN).parquet(os.path.join(path, "seen", seen))
    over = F.col("hour") + HOUR + GRACE <= now
    state.commit(batch_id, {
        "open": [state.write("open", rows.where(~over))], "clock": [state.write("clock", clock)],
        "closed": [*state.folders.get("closed", []), state.write("closed", _counts(rows.where(over)))]})


def start_following(spark: SparkSession, source: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start following ``source``, a folder of ``review_lines`` tables in order of arrival, or one of them."""
    reader = spark.readStream.schema(REVIEW_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_source_path(spark, source)).drop("text")
    return (lines.writeStream.foreachBatch(lambda batch, number: _follow(batch, number, state))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hours(spark: SparkSession, state: str) -> DataFrame:
    """``(hour, n_reviews, n_positive, positive_share)`` of all hours, open ones included."""
    now = VersionedState(spark, state)
    hours = now.read("closed", CLOSED).unionByName(_counts(now.read("open", OPEN)))
    return hours.select(F.timestamp_micros("hour").alias("hour"), "n_reviews", "n_positive",
                        (F.col("n_positive") / F.col("n_reviews")).alias("positive_share"))


def hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Follow all review lines of a data folder and return the hours."""
    base = scratch_path(spark, "hourly-sentiment")
    state = os.path.join(base, "state")
    start_following(spark, table_path(folder, "review_lines"), state, os.path.join(base, "checkpoint")).awaitTermination()
    return read_hours(spark, state)
