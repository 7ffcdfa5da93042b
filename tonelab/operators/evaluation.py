"""Held-out evaluation: accuracy, confusion matrices and the majority vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vote(predictions: DataFrame, limit: float = 1.0) -> DataFrame:
    """Sum the hard labels of several models per review; 1.0 when the sum is strictly above ``limit``.

    ``predictions`` holds ``(model, doc_id, prediction)``; one aggregate by
    review replaces chained joins of the per-model frames.
    """
    return (predictions.groupBy("doc_id").agg(F.sum("prediction").alias("score"))
            .withColumn("prediction", F.when(F.col("score") > limit, F.lit(1.0)).otherwise(F.lit(0.0))))


def accuracy(predictions: DataFrame, models: list[str]) -> DataFrame:
    """``(model, correct, total, accuracy)`` for each named model; accuracy is NULL over no rows."""
    spark = predictions.sparkSession
    names = spark.createDataFrame([(m,) for m in models], "model string")
    stats = predictions.groupBy("model").agg(
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.count(F.lit(1)).alias("total"))
    joined = names.join(stats, "model", "left")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return joined.select("model", correct.alias("correct"), total.alias("total"),
                         F.try_divide(correct.cast("double"), total).alias("accuracy"))


def confusion_matrix(predictions: DataFrame, models: list[str]) -> DataFrame:
    """``(model, label, prediction, n)`` with all four label/prediction cells per model."""
    spark = predictions.sparkSession
    cells = spark.createDataFrame([(m, l, p) for m in models for l in (0.0, 1.0) for p in (0.0, 1.0)],
                                  "model string, label double, prediction double")
    counts = predictions.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return (cells.join(counts, ["model", "label", "prediction"], "left")
            .select("model", "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def agreement(predictions: DataFrame, models: list[str]) -> DataFrame:
    """``(model_a, model_b, files, agreeing, share)`` for every pair of models, in list order.

    ``predictions`` holds ``(model, doc_id, prediction)``.  One aggregate per
    review puts each model's label in its own column, and a single global
    aggregate then counts, per pair, the reviews both models labelled and
    those they labelled alike, so no pairs of rows are ever formed.
    """
    wide = predictions.groupBy("doc_id").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(f"_m{i}") for i, m in enumerate(models)])
    pairs = [(i, j) for i in range(len(models)) for j in range(i + 1, len(models))]
    sums = []
    for k, (i, j) in enumerate(pairs):
        both = F.col(f"_m{i}").isNotNull() & F.col(f"_m{j}").isNotNull()
        sums += [F.count_if(both).alias(f"_n{k}"), F.count_if(both & (F.col(f"_m{i}") == F.col(f"_m{j}"))).alias(f"_a{k}")]
    if not pairs:
        return predictions.sparkSession.createDataFrame(
            [], "model_a string, model_b string, files bigint, agreeing bigint, share double")
    rows = F.inline(F.array(*[
        F.struct(F.lit(k).alias("_k"), F.lit(models[i]).alias("model_a"), F.lit(models[j]).alias("model_b"),
                 F.col(f"_n{k}").alias("files"), F.col(f"_a{k}").alias("agreeing"))
        for k, (i, j) in enumerate(pairs)]))
    return (wide.agg(*sums).select(rows).orderBy("_k")
            .select("model_a", "model_b", "files", "agreeing",
                    F.try_divide(F.col("agreeing").cast("double"), F.col("files")).alias("share")))


# Lower edges of the review-length bands, in tokens; the last band is open-ended.
LENGTH_BAND_EDGES = (0, 10, 25, 50, 100, 200, 400, 800)


def length_band(n_tokens, edges=LENGTH_BAND_EDGES):
    """The largest edge that is at most ``n_tokens``."""
    band = F.lit(edges[0]).cast("bigint")
    for edge in edges[1:]:
        band = F.when(n_tokens >= edge, F.lit(edge).cast("bigint")).otherwise(band)
    return band


def accuracy_by_length(predictions: DataFrame, lengths: DataFrame, models: list[str],
                       edges=LENGTH_BAND_EDGES) -> DataFrame:
    """``(model, band_low, band_high, correct, total, accuracy)`` for every model and length band.

    ``predictions`` holds ``(model, doc_id, label, prediction)`` and ``lengths``
    ``(doc_id, n_tokens)``.  ``band_high`` is exclusive and NULL for the last
    band; a band without reviews reports 0 of 0 and NULL accuracy.
    """
    spark = predictions.sparkSession
    highs = list(edges[1:]) + [None]
    grid = spark.createDataFrame([(m, lo, hi) for m in models for lo, hi in zip(edges, highs)],
                                 "model string, band_low bigint, band_high bigint")
    banded = predictions.join(lengths.select("doc_id", length_band(F.col("n_tokens"), edges).alias("band_low")),
                              "doc_id")
    stats = banded.groupBy("model", "band_low").agg(
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.count(F.lit(1)).alias("total"))
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return (grid.join(stats, ["model", "band_low"], "left")
            .select("model", "band_low", "band_high", correct.alias("correct"), total.alias("total"),
                    F.try_divide(correct.cast("double"), total).alias("accuracy"))
            .orderBy("model", "band_low"))
