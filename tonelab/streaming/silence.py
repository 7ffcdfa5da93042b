"""An alarm for test batch folders that have received no file for a day.

The files' modification times are the only clock.  A folder falls silent with a
file that none follows within 24 hours, and the alarm is raised as soon as a
file of any folder shows that so much time has passed.

The state is one row per folder.  Files of one folder and 24-hour bucket are
counted together first: inside a bucket no gap can reach a day, so only gaps
between buckets are looked at, however many files a folder receives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelab.session import materialised, scratch_path
from tonelab.streaming.storage import stream_source_path
from tonelab.streaming.versions import VersionedState
from tonelab.tables import REVIEW_FILES_SCHEMA, table_path

#: Microseconds that may pass between two files of a folder.
PATIENCE = 24 * 3600 * 1_000_000

STATE = "folder string, first long, last long, n long, raised boolean"
ALARMS = "folder string, silent_since timestamp, n_files bigint"


def _watch(files: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch of files to the state and write the alarms it brings."""
    state = VersionedState(files.sparkSession, path)
    if batch_id <= state.last:
        return
    at = F.unix_micros("modified_at")
    folder = F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    fresh = (files.select(folder.alias("folder"), at.alias("at")).groupBy("folder", F.floor(F.col("at") / PATIENCE).alias("bucket"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n")).drop("bucket"))
    rows = state.read("folders", STATE).unionByName(fresh.withColumn("raised", F.lit(False)))
    order = Window.partitionBy("folder").orderBy("last", "first")
    rows = materialised(rows.select("*", F.lead("first").over(order).alias("next"), F.sum("n").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).alias("so_far")), "folder-activity")
    now = F.lit(rows.agg(F.max("last")).first()[0] or 0)
    silent = F.coalesce("next", now) - F.col("last") > PATIENCE
    alarms = rows.where(silent & ~F.col("raised")).select(
        "folder", F.timestamp_micros("last").alias("silent_since"), F.col("so_far").alias("n_files"))
    kept = rows.where("next is null").select("folder", "first", "last", F.col("so_far").alias("n"), (silent | F.col("raised")).alias("raised"))
    state.commit(batch_id, {"folders": [state.write("folders", kept)],
                            "alarms": [*state.folders.get("alarms", []), state.write("alarms", alarms)]})


def start_watch(spark: SparkSession, source: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start watching ``source``, a folder of ``review_files`` tables or one of them."""
    reader = spark.readStream.schema(REVIEW_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(stream_source_path(spark, source)).select("file_path", "modified_at")
    return (files.writeStream.foreachBatch(lambda batch, number: _watch(batch, number, state))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alarms(spark: SparkSession, state: str) -> DataFrame:
    """``(folder, silent_since, n_files)``: every alarm raised so far."""
    return VersionedState(spark, state).read("alarms", ALARMS)


def silent_folder_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Watch all review files of a data folder and return the alarms."""
    base = scratch_path(spark, "folder-watch")
    state = os.path.join(base, "state")
    start_watch(spark, table_path(folder, "review_files"), state, os.path.join(base, "checkpoint")).awaitTermination()
    return read_alarms(spark, state)
