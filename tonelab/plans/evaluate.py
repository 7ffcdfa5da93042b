"""The evaluate job and its variants: fit on the 60 % part, measure on the 40 % part."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.operators.analysis import review_lengths
from tonelab.operators.evaluation import accuracy, accuracy_by_length, vote
from tonelab.operators.linear_svc import train_exact_svm
from tonelab.operators.linear_models import train_logistic_regression
from tonelab.operators.naive_bayes import NaiveBayesModel, naive_bayes_scores, train_naive_bayes
from tonelab.operators.random_forest import predict_random_forest, term_importances, train_random_forest
from tonelab.operators.svm_sgd import SgdFit, fit_svm_sgd, predict_linear, train_svm_sgd, weights_frame
from tonelab.operators.vectors import pack_vectors, unpack_vectors
from tonelab.plans.corpus import Corpus
from tonelab.plans.features import labelled_split, scheme_weights
from tonelab.session import materialised

EVALUATE_MODELS = ["logistic_regression", "naive_bayes", "svm_sgd", "vote"]


@dataclass
class Holdout:
    """Packed vectors of the labelled reviews under one scheme, written once, and their split."""
    corpus: Corpus
    train_vectors: DataFrame  # (doc_id, label, size, indices, values)
    test_vectors: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.train_vectors.select("doc_id", "label")

    @property
    def test(self) -> DataFrame:
        return self.test_vectors.select("doc_id", "label")

    @property
    def train_weights(self) -> DataFrame:
        return unpack_vectors(self.train_vectors)

    @property
    def test_weights(self) -> DataFrame:
        return unpack_vectors(self.test_vectors, keep=())

    def naive_bayes(self) -> NaiveBayesModel:
        return train_naive_bayes(self.train_weights, self.train, self.corpus.vocab, self.corpus.n_terms)

    def naive_bayes_predictions(self, model: NaiveBayesModel | None = None) -> DataFrame:
        model = model or self.naive_bayes()
        return naive_bayes_scores(model, self.test_weights, self.test, keep=("label",))

    def svm(self, max_steps: int = 600, traced: bool = False) -> SgdFit:
        """The step-wise SVM; ``traced=True`` also records its steps and per-step trace."""
        fitter = train_svm_sgd if traced else fit_svm_sgd
        return fitter(self.train_vectors, self.corpus.n_terms, max_steps=max_steps)

    def svm_predictions(self, fit: SgdFit | None = None) -> DataFrame:
        fit = fit or self.svm()
        return predict_linear(fit.weight_table(self.corpus.spark), self.test_weights, self.test, keep=("label",))

    def logistic_predictions(self) -> DataFrame:
        w = train_logistic_regression(self.train_vectors)
        return predict_linear(weights_frame(self.corpus.spark, w), self.test_weights, self.test, keep=("label",))

    def exact_svm_predictions(self) -> DataFrame:
        fit = train_exact_svm(self.train_vectors, self.corpus.n_terms)
        return predict_linear(weights_frame(self.corpus.spark, fit.weights), self.test_weights, self.test,
                              keep=("label",))


def holdout(corpus: Corpus, scheme: str = "log", without_stop_words: bool = False,
            seed: int = 11, fraction: float = 0.6) -> Holdout:
    weights = scheme_weights(corpus, scheme, corpus.labelled, without_stop_words=without_stop_words)
    vectors = materialised(pack_vectors(weights, labelled_split(corpus, seed, fraction), corpus.n_terms, ("label", "part")), "vectors")
    return Holdout(corpus, *[vectors.where(F.col("part") == part).drop("part") for part in ("train", "test")])


def tagged(model: str, predictions: DataFrame) -> DataFrame:
    return predictions.select(F.lit(model).alias("model"), "doc_id", "label", "prediction")


def holdout_predictions(h: Holdout, max_steps: int = 600) -> DataFrame:
    """``(model, doc_id, label, prediction)`` of the three models and their vote on the test part."""
    preds = (tagged("logistic_regression", h.logistic_predictions())
             .unionByName(tagged("naive_bayes", h.naive_bayes_predictions()))
             .unionByName(tagged("svm_sgd", h.svm_predictions(h.svm(max_steps)))))
    preds = materialised(preds, "holdout-predictions")
    voted = vote(preds).join(h.test, "doc_id").select(F.lit("vote").alias("model"), "doc_id", "label", "prediction")
    return preds.unionByName(voted)


def evaluate_models(corpus: Corpus, scheme: str = "log", max_steps: int = 600) -> DataFrame:
    """Hold-out accuracy of logistic regression, naive Bayes, the step-wise SVM and their vote."""
    return accuracy(holdout_predictions(holdout(corpus, scheme), max_steps), EVALUATE_MODELS)


def review_length_accuracy(corpus: Corpus, scheme: str = "log", max_steps: int = 600) -> DataFrame:
    """Hold-out accuracy of each model and the vote per band of review length in tokens."""
    h = holdout(corpus, scheme)
    lengths = review_lengths(corpus.labelled.join(h.test.select("doc_id"), "doc_id", "left_semi"))
    return accuracy_by_length(holdout_predictions(h, max_steps), lengths.select("doc_id", "n_tokens"),
                              EVALUATE_MODELS)


def evaluate_exact_svm(corpus: Corpus, scheme: str = "log", max_steps: int = 600) -> DataFrame:
    """Hold-out accuracy of the step-wise SVM next to the exact minimiser of the same hinge objective."""
    h = holdout(corpus, scheme)
    preds = (tagged("svm_sgd", h.svm_predictions(h.svm(max_steps)))
             .unionByName(tagged("linear_svc", h.exact_svm_predictions())))
    return accuracy(preds, ["svm_sgd", "linear_svc"])


def evaluate_random_forest(corpus: Corpus, max_steps: int = 600, k: int = 20) -> DataFrame:
    """Hold-out accuracy of a random forest on stem counts beside the linear models, and the ``k`` stems it relies on most.

    ``top_terms`` is null for the other models.
    """
    h = holdout(corpus.keep_labelled_counts(), "raw")
    model = train_random_forest(h.train_vectors)
    found = predict_random_forest(model, h.test_vectors)
    best = term_importances(corpus.spark, model).join(corpus.vocab, "term_id").orderBy(F.desc("importance"), "term").limit(k)
    terms = best.agg(F.array_sort(F.collect_list(F.struct((-F.col("importance")).alias("i"), "term"))).alias("t"))
    terms = terms.select(F.transform("t", lambda t: F.struct(t["term"].alias("term"), (-t["i"]).alias("importance"))).alias("top_terms"))
    forest = accuracy(tagged("random_forest", found), ["random_forest"]).join(F.broadcast(terms.withColumn("model", F.lit("random_forest"))), "model")
    return forest.unionByName(evaluate_models(corpus, max_steps=max_steps), allowMissingColumns=True)


def evaluate_svm_tfidf(corpus: Corpus, max_steps: int = 600) -> DataFrame:
    """Hold-out accuracy of the step-wise SVM on corpus TF-IDF features."""
    h = holdout(corpus, "tfidf_corpus")
    return (accuracy(tagged("svm_sgd", h.svm_predictions(h.svm(max_steps))), ["svm_sgd"])
            .select("correct", "total", "accuracy"))


WEIGHTING_SCHEMES = ["raw", "max", "augmented", "log", "tfidf_corpus"]


def evaluate_weighting_schemes(corpus: Corpus, schemes: list[str] | None = None) -> DataFrame:
    """Hold-out naive Bayes accuracy per weighting scheme.

    Naive Bayes needs non-negative weights; a scheme with a negative training
    weight reports NULL correct and accuracy instead of a meaningless score.
    """
    rows = None
    corpus.keep_labelled_counts()
    for scheme in schemes or WEIGHTING_SCHEMES:
        h = holdout(corpus, scheme)
        negative = h.train_weights.where(F.col("weight") < 0).limit(1).count() > 0
        acc = accuracy(tagged(scheme, h.naive_bayes_predictions()), [scheme])
        if negative:
            acc = acc.select("model", F.lit(None).cast("bigint").alias("correct"), "total",
                             F.lit(None).cast("double").alias("accuracy"))
        acc = acc.withColumnRenamed("model", "scheme")
        rows = acc if rows is None else rows.unionByName(acc)
    return rows


def evaluate_stop_word_removal(corpus: Corpus) -> DataFrame:
    """Hold-out naive Bayes accuracy with stop words kept and removed before stemming."""
    kept = accuracy(tagged("kept", holdout(corpus, "log").naive_bayes_predictions()), ["kept"])
    removed = accuracy(tagged("removed", holdout(corpus, "log", without_stop_words=True).naive_bayes_predictions()),
                       ["removed"])
    return kept.unionByName(removed).withColumnRenamed("model", "variant")
