"""A linear review classifier that is saved with all it needs, as a stage of an ML pipeline.

The stage holds one table: every known word, its stem, and what one unit of the
stem's log count adds to the margin (model weight times IDF).  It is a word list
in size, however many reviews the model was trained on, and labelling reads
nothing else.
"""

from __future__ import annotations

import os

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.functions.text import tokens
from tonelab.operators.tokens import kept_stems

#: Decimals to which margins are rounded before they are turned into probabilities.
LEVEL_DECIMALS = 9


class ReviewScorer(Transformer, MLWritable, MLReadable):
    """Adds ``margin``, ``prediction`` and ``level`` (the rounded margin) to rows with ``doc_id`` and ``text``."""

    def __init__(self, words: DataFrame | None = None):
        super().__init__()
        self.words = words

    @staticmethod
    def from_model(stems: DataFrame, vocab: DataFrame, idf: DataFrame, weights: DataFrame) -> ReviewScorer:
        """From stem pairs, vocabulary, ``(term, idf)`` and ``(term_id, weight)``; a stem without an IDF has no factor."""
        factors = vocab.join(weights, "term_id").join(idf, "term", "left").select(
            F.col("term").alias("stem"), (F.col("weight") * F.col("idf")).alias("factor"))
        return ReviewScorer(kept_stems(stems).select("word", "stem").join(factors, "stem").select("word", "stem", "factor"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Null texts count as empty; a review without a known stem has margin 0, one with a stem that lacks an IDF is an error."""
        counts = (dataset.select("doc_id", F.explode(tokens(F.col("text"))).alias("word")).join(self.words, "word")
                  .groupBy("doc_id", "stem", "factor").agg(F.count("*").alias("tf")))
        missing = F.raise_error(F.concat(F.lit("no document frequency for stem: "), F.col("stem"))).cast("double")
        factor = F.when(F.col("factor").isNull(), missing).otherwise(F.col("factor"))
        margins = counts.groupBy("doc_id").agg(F.sum((1 + F.log("tf")) * factor).alias("_margin"))
        margin = F.coalesce("_margin", F.lit(0.0))
        return (dataset.join(margins, "doc_id", "left").withColumn("margin", margin).drop("_margin")
                .withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
                .withColumn("level", F.round("margin", LEVEL_DECIMALS)))

    def write(self) -> MLWriter:
        return _ScorerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ScorerReader()


class _ScorerWriter(MLWriter):
    def __init__(self, scorer: ReviewScorer):
        super().__init__()
        self.scorer = scorer

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.scorer, path, self.sparkSession)
        self.scorer.words.write.parquet(os.path.join(path, "words"))


class _ScorerReader(MLReader):
    def load(self, path: str) -> ReviewScorer:
        DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return ReviewScorer(SparkSession.active().read.parquet(os.path.join(path, "words")))
