"""The predict job and its variants: train on all labelled reviews, label every file."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelab.operators.evaluation import agreement, vote
from tonelab.operators.linear_models import train_logistic_regression
from tonelab.operators.naive_bayes import NaiveBayesModel, naive_bayes_scores, train_naive_bayes
from tonelab.operators.review_scorer import ReviewScorer
from tonelab.operators.svm_sgd import SgdFit, fit_svm_sgd, predict_linear, train_svm_sgd, weights_frame
from tonelab.operators.validation import binary_report
from tonelab.operators.vectors import pack_vectors, unpack_vectors
from tonelab.operators.weighting import DEFAULT_CORPUS_SIZE, idf_table
from tonelab.plans.corpus import Corpus
from tonelab.plans.features import scheme_weights
from tonelab.session import materialised
from tonelab.sources.reviews import read_review_files
from tonelab.sources.side_files import parse_doc_frequencies


class FullFit:
    """All-review features under one scheme, with labelled training rows and files to label."""

    def __init__(self, corpus: Corpus, scheme: str, check_missing: bool = True):
        self.corpus = corpus
        self.scheme = scheme
        self.check_missing = check_missing
        self.files = corpus.files.select("doc_id")

    def _weights(self, reviews: DataFrame) -> DataFrame:
        return scheme_weights(self.corpus, self.scheme, reviews, check_missing=self.check_missing)

    @cached_property
    def file_weights(self) -> DataFrame:
        """Weights of the files to label, written once and shared by all models."""
        return materialised(self._weights(self.corpus.unlabelled), "file-weights")

    @cached_property
    def train_vectors(self) -> DataFrame:
        """Packed vectors of the labelled reviews, written once and shared by all models."""
        weights = self._weights(self.corpus.labelled)
        return materialised(pack_vectors(weights, self.corpus.labels, self.corpus.n_terms), "training-vectors")

    def svm(self, max_steps: int = 600, traced: bool = False) -> SgdFit:
        """The step-wise SVM; ``traced=True`` also records its steps and per-step trace."""
        fitter = train_svm_sgd if traced else fit_svm_sgd
        return fitter(self.train_vectors, self.corpus.n_terms, max_steps=max_steps)

    def svm_predictions(self, fit: SgdFit | None = None) -> DataFrame:
        fit = fit or self.svm()
        return predict_linear(fit.weight_table(self.corpus.spark), self.file_weights, self.files)

    def naive_bayes(self) -> NaiveBayesModel:
        train = self.train_vectors
        return train_naive_bayes(unpack_vectors(train), train.select("doc_id", "label"), self.corpus.vocab, self.corpus.n_terms)

    def naive_bayes_predictions(self) -> DataFrame:
        return naive_bayes_scores(self.naive_bayes(), self.file_weights, self.files)

    def logistic_predictions(self) -> DataFrame:
        w = train_logistic_regression(self.train_vectors)
        return predict_linear(weights_frame(self.corpus.spark, w), self.file_weights, self.files)


def classify_unlabeled(corpus: Corpus, scheme: str = "tfidf", max_steps: int = 600, check_missing: bool = True) -> DataFrame:
    """``(doc_id, prediction)`` per review file from the step-wise SVM on TF-IDF features."""
    fit = FullFit(corpus, scheme, check_missing)
    return fit.svm_predictions(fit.svm(max_steps)).select("doc_id", "prediction")


def classify_unlabeled_naive_bayes(corpus: Corpus) -> DataFrame:
    """``(doc_id, score_0, score_1, prediction)`` per review file from naive Bayes on log counts."""
    return FullFit(corpus, "log").naive_bayes_predictions()


ENSEMBLE_MODELS = ["naive_bayes", "svm_sgd", "logistic_regression"]


def file_predictions(corpus: Corpus, max_steps: int = 600) -> DataFrame:
    """``(doc_id, model, prediction)`` of the three models, trained on all labelled reviews, per review file.

    Each model's labels are written by themselves, so no task holds the joins of several models at once.
    """
    fit = FullFit(corpus, "log")
    nb = fit.naive_bayes_predictions().select("doc_id", F.lit("naive_bayes").alias("model"), "prediction")
    svm = fit.svm_predictions(fit.svm(max_steps)).select("doc_id", F.lit("svm_sgd").alias("model"), "prediction")
    lr = fit.logistic_predictions().select("doc_id", F.lit("logistic_regression").alias("model"), "prediction")
    nb, svm, lr = (materialised(labels, "file-predictions") for labels in (nb, svm, lr))
    return nb.unionByName(svm).unionByName(lr)


def ensemble_predictions(corpus: Corpus, max_steps: int = 600) -> DataFrame:
    """Per review file: the three models' labels and their strict-majority vote."""
    preds = file_predictions(corpus, max_steps)
    per_model = preds.groupBy("doc_id").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in ENSEMBLE_MODELS])
    return per_model.join(vote(preds), "doc_id")


def prediction_agreement(corpus: Corpus, max_steps: int = 600) -> DataFrame:
    """Per pair of models: review files both labelled, those labelled alike, and their share."""
    return agreement(file_predictions(corpus, max_steps), ENSEMBLE_MODELS)


def classify_unlabeled_logistic(corpus: Corpus) -> DataFrame:
    """``(doc_id, margin, prediction)`` per review file from logistic regression on log counts."""
    return FullFit(corpus, "log").logistic_predictions().select("doc_id", "margin", "prediction")


def explain_predictions(corpus: Corpus, k: int = 5, max_steps: int = 600) -> DataFrame:
    """The ``k`` stems of each review file that spoke most for its label, from the step-wise SVM on corpus TF-IDF.

    ``contribution`` is model weight times feature weight, turned so that a
    positive value speaks for the label given.
    """
    fit = FullFit(corpus.keep_counts(), "tfidf_corpus")
    model = fit.svm(max_steps).weight_table(corpus.spark)
    labels = predict_linear(model, fit.file_weights, fit.files)
    sign = F.when(F.col("prediction") == 1.0, 1.0).otherwise(-1.0)
    terms = materialised(corpus.vocab.join(model.withColumnRenamed("weight", "_w"), "term_id"), "model-terms")
    parts = (fit.file_weights.join(terms, "term_id").join(labels.select("doc_id", "prediction"), "doc_id")
             .withColumn("contribution", F.round(F.col("weight") * F.col("_w") * sign, 6)).where("contribution > 0"))
    order = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("contribution"), "term"))
    return (parts.withColumn("rank", order).where(F.col("rank") <= k)
            .join(corpus.term_frequencies(corpus.unlabelled), ["doc_id", "term"])
            .select("doc_id", "rank", "prediction", "term", "tf", "contribution"))


def scoring_stages(corpus: Corpus, max_steps: int = 600) -> list:
    """Stages of a pipeline that turns ``(doc_id, text)`` into a label and its probability.

    The SVM is that of the predict job with the full frequency file.  Where
    review files carry hand-given labels, an isotonic regression of these on
    the margin gives the probability.
    """
    labelled = corpus.tables.labelled_files.where(F.col("label").isin("pos", "neg"))
    corpus.loaded_doc_frequencies = parse_doc_frequencies(corpus.tables.full_freq_lines)
    corpus.keep_labelled_counts()
    model = FullFit(corpus, "tfidf").svm(max_steps).weight_table(corpus.spark)
    scorer = ReviewScorer.from_model(corpus.stems, corpus.vocab, idf_table(corpus.loaded_doc_frequencies, DEFAULT_CORPUS_SIZE), model)
    scorer.words = materialised(scorer.words, "scorer-words")
    scored = scorer.transform(labelled.select(F.col("file_path").alias("doc_id"), "text", (F.col("label") == "pos").cast("double").alias("y")))
    scored = materialised(scored.select("level", "y"), "calibration")
    if scored.isEmpty():
        return [scorer]
    return [scorer, IsotonicRegression(featuresCol="level", labelCol="y", predictionCol="probability").fit(scored)]


def evaluate_on_labelled_files(corpus: Corpus, max_steps: int = 600) -> DataFrame:
    """Confusion counts and ratios of the predict job's SVM and of naive Bayes on hand-labelled files."""
    checked = corpus.tables.labelled_files.where(F.col("label").isin("pos", "neg"))
    truth = checked.select(F.col("file_path").alias("doc_id"), F.when(F.col("label") == "pos", 1.0).otherwise(0.0).alias("label"))
    corpus.files = read_review_files(checked)
    corpus.loaded_doc_frequencies = parse_doc_frequencies(corpus.tables.full_freq_lines)
    corpus.keep_counts()
    by_svm = FullFit(corpus, "tfidf")
    svm = by_svm.svm_predictions(by_svm.svm(max_steps)).select(
        F.lit("svm_sgd").alias("model"), "doc_id", "prediction", F.col("margin").alias("score"))
    bayes = FullFit(corpus, "log").naive_bayes_predictions().select(
        F.lit("naive_bayes").alias("model"), "doc_id", "prediction", (F.col("score_1") - F.col("score_0")).alias("score"))
    scored = materialised(svm.unionByName(bayes).join(truth, "doc_id"), "checked-files")
    report = binary_report(scored)
    names = corpus.spark.createDataFrame([("svm_sgd",), ("naive_bayes",)], "model string")
    return names.join(report, "model", "left").fillna(0, ["tp", "fp", "tn", "fn"])
