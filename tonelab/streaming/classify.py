"""Labelling review files as they arrive, with a naive Bayes model trained once.

The model (log priors and the vocabulary-sized theta table) is trained on all
labelled reviews and written once next to the output; every micro-batch of
new files is tokenised, stemmed, weighted by log counts and scored against
that stored model.  Each batch's labels go to a fresh folder, which a marker
named by the batch then makes part of the output; a batch repeated after a
restart finds its marker and is skipped, so a file is labelled once even across
stops and restarts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.operators.frequencies import term_frequencies
from tonelab.operators.naive_bayes import NaiveBayesModel, naive_bayes_scores
from tonelab.operators.weighting import tf_log
from tonelab.plans.corpus import Corpus
from tonelab.plans.predict import FullFit
from tonelab.session import scratch_path, small_tasks
from tonelab.sources.reviews import read_review_files
from tonelab.streaming.storage import exists, read_marker, stream_source_path, touch
from tonelab.tables import REVIEW_FILES_SCHEMA, table_path


def store_model(corpus: Corpus, path: str) -> str:
    """Train naive Bayes on all labelled reviews, unless ``path`` has a model; returns the model's folder."""
    spark = corpus.spark
    marker = os.path.join(path, "current.txt")
    name = read_marker(spark, marker)
    if name is None:
        name = uuid.uuid4().hex
        model = FullFit(corpus, "log").naive_bayes()
        for part, table in (("table", model.table), ("class_stats", model.class_stats), ("vocab", corpus.vocab),
                            ("stems", corpus.numbered_stems)):
            table.write.parquet(os.path.join(path, name, part))
        touch(spark, marker, name)
    return os.path.join(path, name)


def score_files(files_raw: DataFrame, model: NaiveBayesModel, stems: DataFrame, vocab: DataFrame) -> DataFrame:
    files = read_review_files(files_raw)
    reviews = files.select("doc_id", F.lit("test").alias("corpus"), F.lit(None).cast("double").alias("label"), "text")
    weights = tf_log(term_frequencies(reviews, stems), vocab)
    return naive_bayes_scores(model, weights, files.select("doc_id"))


def start_classifier(spark: SparkSession, source: str, output: str, checkpoint: str, model_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    model = NaiveBayesModel(table=spark.read.parquet(os.path.join(model_path, "table")),
                            class_stats=spark.read.parquet(os.path.join(model_path, "class_stats")))
    stems = spark.read.parquet(os.path.join(model_path, "stems"))
    vocab = spark.read.parquet(os.path.join(model_path, "vocab"))
    reader = spark.readStream.schema(REVIEW_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, source))

    def label(batch: DataFrame, batch_id: int) -> None:
        marker = os.path.join(output, "commits", f"{batch_id:010d}.txt")
        if not exists(spark, marker):
            name = f"batch={batch_id}/run={uuid.uuid4().hex}"
            with small_tasks(batch.sparkSession):
                score_files(batch, model, stems, vocab).write.parquet(os.path.join(output, "batches", name))
            touch(spark, marker, name)

    writer = stream.writeStream.foreachBatch(label).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_labels(spark: SparkSession, output: str) -> DataFrame:
    """All labels written so far, one row per file (the first batch that labelled it wins)."""
    names = [r.value for r in spark.read.text(os.path.join(output, "commits")).collect()]
    base = os.path.join(output, "batches")
    rows = spark.read.option("basePath", base).parquet(*[os.path.join(base, n) for n in names])
    first = rows.groupBy("doc_id").agg(F.min("batch").alias("batch"))
    return rows.join(first, ["doc_id", "batch"]).select("doc_id", "score_0", "score_1", "prediction")


def classify_review_files(spark: SparkSession, folder: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    base = scratch_path(spark, "file_labels")
    output = output or os.path.join(base, "labels")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    model_path = store_model(Corpus(spark, folder), os.path.join(output, "model"))
    query = start_classifier(spark, table_path(folder, "review_files"), output, checkpoint, model_path)
    query.awaitTermination()
    return read_labels(spark, output)
