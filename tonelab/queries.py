"""Named queries over one data folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds its
plan from the folder's tables through :class:`tonelab.plans.corpus.Corpus`;
the jobs that must leave files behind (metrics tables, prediction lines,
side files) write them below the session's checkpoint folder and return the
written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.operators import analysis, dated, frequencies, lexicon, vocabulary
from tonelab.operators import tokens as tok
from tonelab.operators.evaluation import accuracy as accuracy_of
from tonelab.operators.evaluation import confusion_matrix as confusion_of
from tonelab.operators.evaluation import vote as vote_of
from tonelab.operators.linear_svc import train_exact_svm
from tonelab.operators.naive_bayes import top_terms_per_class as top_terms_of
from tonelab.operators.split import holdout_split as split_of
from tonelab.operators.svm_sgd import weights_frame
from tonelab.operators.vectors import pack_vectors
from tonelab.operators.weighting import (DEFAULT_CORPUS_SIZE, require_doc_frequencies, tf_idf as tf_idf_of,
                                         tf_log as tf_log_of, tf_max_normalized as tf_max_of, tf_raw as tf_raw_of)
from tonelab.plans import evaluate as ev
from tonelab.plans import jobs
from tonelab.plans import predict as pr
from tonelab.plans.corpus import Corpus
from tonelab.sources import lexicon as lexicon_source
from tonelab.sources import side_files


def _corpus(spark: SparkSession, folder: str) -> Corpus:
    return Corpus(spark, folder)


# Sources and parsers

def read_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled reviews with redeliveries collapsed, written as a table keyed by doc_id."""
    return jobs.store_review_lines(_corpus(spark, folder))


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled review files, one row each, with unreadable files flagged."""
    return jobs.store_review_files(_corpus(spark, folder))


def parse_stem_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted word-to-stem pairs; rejected lines are quarantined and the pairs written back."""
    return jobs.parse_stem_table(_corpus(spark, folder))


def stem_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return side_files.stem_line_rejects(_corpus(spark, folder).tables.stem_lines)


def parse_doc_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted document frequencies; rejected lines are quarantined."""
    return jobs.parse_frequency_file(_corpus(spark, folder))


def freq_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return side_files.freq_line_rejects(_corpus(spark, folder).tables.freq_lines)


def parse_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed lexicon entries; invalid ones are quarantined."""
    return jobs.parse_lexicon_entries(_corpus(spark, folder))


def lexicon_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_source.lexicon_rejects(_corpus(spark, folder).tables.lexicon_entries)


def export_training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled reviews' vectors, written as LIBSVM text files and read back from them."""
    return jobs.vector_export_job(_corpus(spark, folder))


def distinct_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.distinct_lexicon(_corpus(spark, folder).lexicon)


def lexicon_mood_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.lexicon_mood_tag_counts(lexicon.distinct_lexicon(_corpus(spark, folder).lexicon))


def read_word_list(spark: SparkSession, folder: str) -> DataFrame:
    return _corpus(spark, folder).word_list


# Text

def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return tok.normalize_text(_corpus(spark, folder).reviews)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return tok.tokenize(_corpus(spark, folder).reviews)


def stem_terms(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return tok.stem_terms(tok.tokenize(c.reviews), c.stems).select("doc_id", "pos", "term")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return tok.remove_stop_words(tok.tokenize(c.reviews), c.tables.stop_words).select("doc_id", "pos", "token")


# Words and dictionary


def build_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """English words used in all three corpora, written one per line."""
    return jobs.dictionary_job(_corpus(spark, folder))


def build_stem_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """A stem table built from the corpus words and the dictionary, written as pair lines."""
    return jobs.stem_pairs_job(_corpus(spark, folder))


def frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return analysis.frequent_tokens(c.reviews, c.tables.stop_words)


def unknown_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return analysis.unknown_token_counts(c.reviews, c.stems)


def stem_table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return analysis.stem_table_coverage(c.reviews, c.stems)


def stop_word_audit(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return analysis.stop_word_audit(c.tables.stop_words, c.reviews, c.stems)


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.corpus_statistics(_corpus(spark, folder).reviews)


def conflicting_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.conflicting_duplicate_reviews(_corpus(spark, folder).lines)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_words(_corpus(spark, folder).reviews)


def approx_review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_review_length_quantiles(_corpus(spark, folder).reviews)


def approx_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequencies of stems in at least 0.75 % of reviews.

    The counts are exact: they come from the same partially aggregated
    shuffle as ``document_frequencies``, whose output is vocabulary-sized, so
    an estimate would save nothing on the expensive part (tokenising).
    """
    c = _corpus(spark, folder)
    threshold = 0.0075 * c.n_reviews
    return (c.corpus_doc_frequencies.where(F.col("df") >= F.lit(threshold))
            .select("term", F.col("df").alias("df_estimate")))


# Frequencies and vocabulary

def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return _corpus(spark, folder).tf


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Stem document frequencies, also written as ``term count`` lines."""
    return jobs.doc_frequency_job(_corpus(spark, folder))


def max_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return frequencies.max_term_frequency(c.reviews, c.tf)


def missing_doc_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return frequencies.missing_doc_frequencies(c.tf, c.loaded_doc_frequencies,
                                               side_files.freq_line_terms(c.tables.freq_lines))


def unused_stems(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return frequencies.unused_stems(c.vocab, c.stems, c.tf)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _corpus(spark, folder).vocab


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.vocabulary_size(_corpus(spark, folder).stems)


# Weights and vectors

def tf_raw(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return tf_raw_of(c.tf, c.vocab)


def tf_max_normalized(spark: SparkSession, folder: str, k: float = 0.0) -> DataFrame:
    c = _corpus(spark, folder)
    return tf_max_of(c.tf, c.vocab, k)


def tf_log(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return tf_log_of(c.tf, c.vocab)


def tf_idf(spark: SparkSession, folder: str, n_docs: int = DEFAULT_CORPUS_SIZE) -> DataFrame:
    """Log-count times IDF from the loaded frequency file; fails naming a stem without one."""
    c = _corpus(spark, folder).keep_counts()
    require_doc_frequencies(c.tf, c.loaded_doc_frequencies)
    return tf_idf_of(c.tf, c.vocab, c.loaded_doc_frequencies, n_docs)


def tf_idf_corpus(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder).keep_counts()
    return tf_idf_of(c.tf, c.vocab, c.corpus_doc_frequencies, c.n_reviews)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return pack_vectors(tf_log_of(c.tf, c.vocab), c.reviews, c.n_terms)


def tf_idf_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of each labelled review by the document frequencies known when it was written."""
    c = _corpus(spark, folder)
    return dated.tf_idf_as_of(c.term_frequencies(c.labelled), c.dated_lines.select("doc_id", "day"))


def recent_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, about how many distinct words reviewers used in the last 7 and 30 days and so far."""
    return dated.recent_vocabulary(jobs.daily_words_job(_corpus(spark, folder)))


# Split, models and evaluation

def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_of(_corpus(spark, folder).labels)


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return ev.holdout(_corpus(spark, folder)).naive_bayes().table


def predict_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return ev.holdout(_corpus(spark, folder)).naive_bayes_predictions()


def top_terms_per_class(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    h = ev.holdout(c)
    return top_terms_of(h.naive_bayes(), c.vocab, h.train_weights, h.train)


def train_svm_sgd(spark: SparkSession, folder: str) -> DataFrame:
    h = ev.holdout(_corpus(spark, folder))
    fit = h.svm(traced=True)
    return fit.weight_table(spark).withColumn("steps", F.lit(fit.steps).cast("int"))


def svm_sgd_trace(spark: SparkSession, folder: str) -> DataFrame:
    return ev.holdout(_corpus(spark, folder)).svm(traced=True).trace_table(spark)


def predict_svm(spark: SparkSession, folder: str) -> DataFrame:
    return ev.holdout(_corpus(spark, folder)).svm_predictions().select("doc_id", "label", "margin", "prediction")


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression weights per vocabulary index, fitted on the training part."""
    from tonelab.operators.linear_models import train_logistic_regression as fit

    h = ev.holdout(_corpus(spark, folder))
    return weights_frame(spark, fit(h.train_vectors))


def train_linear_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Weights minimising the regularised hinge loss on the training part, with the attained objective."""
    h = ev.holdout(_corpus(spark, folder))
    fit = train_exact_svm(h.train_vectors, h.corpus.n_terms)
    return weights_frame(spark, fit.weights).withColumn("objective", F.lit(fit.objective))


def vote(spark: SparkSession, folder: str) -> DataFrame:
    h = ev.holdout(_corpus(spark, folder))
    preds = (ev.tagged("naive_bayes", h.naive_bayes_predictions())
             .unionByName(ev.tagged("svm_sgd", h.svm_predictions()))
             .unionByName(ev.tagged("logistic_regression", h.logistic_predictions())))
    return vote_of(preds)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    h = ev.holdout(_corpus(spark, folder))
    preds = (ev.tagged("naive_bayes", h.naive_bayes_predictions())
             .unionByName(ev.tagged("svm_sgd", h.svm_predictions())))
    return accuracy_of(preds, ["naive_bayes", "svm_sgd"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    h = ev.holdout(_corpus(spark, folder))
    preds = (ev.tagged("naive_bayes", h.naive_bayes_predictions())
             .unionByName(ev.tagged("svm_sgd", h.svm_predictions())))
    return confusion_of(preds, ["naive_bayes", "svm_sgd"])


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluate job: four hold-out accuracies, written as a metrics table."""
    return jobs.run(spark, "evaluate", folder)


def evaluate_svm_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluate_svm_tfidf(_corpus(spark, folder))


def evaluate_weighting_schemes(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluate_weighting_schemes(_corpus(spark, folder))


def evaluate_stop_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluate_stop_word_removal(_corpus(spark, folder))


def evaluate_exact_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the step-wise SVM and the exact SVM, to show what the step limit costs."""
    return ev.evaluate_exact_svm(_corpus(spark, folder))


def review_length_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of each model and the vote per band of review length."""
    return ev.review_length_accuracy(_corpus(spark, folder))


def tune_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy per smoothing; the model with the best one is written."""
    return jobs.tuning_job(_corpus(spark, folder))


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on each month's reviews of a model trained on the months before."""
    return jobs.backtest_report(_corpus(spark, folder))


def find_mislabelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled reviews that a model trained without them labels otherwise, for people to check."""
    return jobs.suspects_report(_corpus(spark, folder))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How hold-out accuracy grows with the number of training reviews."""
    return jobs.learning_curve_report(_corpus(spark, folder))


def evaluate_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of a random forest beside the linear models, and its most important stems."""
    return ev.evaluate_random_forest(_corpus(spark, folder))


# Prediction jobs

def classify_with_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Label every review file from a saved model, with the probability that it is positive."""
    return jobs.scoring_model_job(_corpus(spark, folder))


def classify_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """The predict job: step-wise SVM on loaded TF-IDF, prediction lines written sorted."""
    return jobs.run(spark, "predict", folder)


def classify_unlabeled_corpus_df(spark: SparkSession, folder: str) -> DataFrame:
    """The predict job with frequencies counted over the reviews themselves."""
    return jobs.run(spark, "predict_corpus_df", folder)


def classify_unlabeled_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return pr.classify_unlabeled_naive_bayes(_corpus(spark, folder))


def ensemble_predictions_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    return pr.ensemble_predictions(_corpus(spark, folder))


def classify_unlabeled_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression labels of every review file, trained on all labelled reviews."""
    return pr.classify_unlabeled_logistic(_corpus(spark, folder))


def prediction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of models gives a review file the same label."""
    return pr.prediction_agreement(_corpus(spark, folder))


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The five stems of each review file that spoke most for the label it got."""
    return pr.explain_predictions(_corpus(spark, folder))


def evaluate_on_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall and AUC of two models on hand-labelled files."""
    return pr.evaluate_on_labelled_files(_corpus(spark, folder))


def classify_by_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Labels from the sentiment lexicon alone, the baseline for trained models."""
    c = _corpus(spark, folder)
    return lexicon.classify_by_lexicon(c.reviews, lexicon.distinct_lexicon(c.lexicon))


def positive_share_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per test batch folder: files, files labelled positive by naive Bayes, and files with no known stem."""
    c = _corpus(spark, folder)
    preds = pr.classify_unlabeled_naive_bayes(c)
    known = c.tf.select("doc_id").distinct().withColumn("_known", F.lit(True))
    per_file = preds.join(known, "doc_id", "left").withColumn(
        "folder", F.regexp_extract(F.col("doc_id"), r"(?s)^(.*)/", 1))
    return per_file.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
        F.count_if(F.col("_known").isNull()).alias("unknown_files"),
    ).select("folder", "n_files", "n_positive",
             (F.col("n_positive") / F.col("n_files")).alias("positive_share"), "unknown_files")


def svm_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Largest positive and negative weights of the predict-job SVM on corpus TF-IDF."""
    from pyspark.sql import Window

    c = _corpus(spark, folder).keep_counts()
    fit = pr.FullFit(c, "tfidf_corpus").svm()
    named = fit.weight_table(spark).join(c.vocab, "term_id").select("term", "weight")
    pos = named.where(F.col("weight") > 0).orderBy(F.desc("weight"), F.asc("term")).limit(k) \
        .withColumn("side", F.lit("positive"))
    neg = named.where(F.col("weight") < 0).orderBy(F.asc("weight"), F.asc("term")).limit(k) \
        .withColumn("side", F.lit("negative"))
    order = F.when(F.col("side") == "positive", -F.col("weight")).otherwise(F.col("weight"))
    rank = F.row_number().over(Window.partitionBy("side").orderBy(order, F.asc("term"))).cast("int")
    return pos.unionByName(neg).select("side", rank.alias("rank"), "term", "weight")


# Lexicon pruning

def prune_stem_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stem pairs of lexicon words, written sorted as pair lines."""
    return jobs.prune_job(_corpus(spark, folder))


def prune_stem_table_filtered(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return lexicon.prune_stem_table_filtered(c.stems, c.lexicon)


def lexicon_polarity_of_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lexicon polarity and intensity of the words behind each stem, a prior for term weighting."""
    c = _corpus(spark, folder)
    return lexicon.lexicon_polarity_of_stems(c.stems, c.lexicon)


# Streams and incremental maintenance

def ingest_review_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    from tonelab.streaming.ingest import ingest_review_lines

    return ingest_review_lines(spark, folder)


def classify_review_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    from tonelab.streaming.classify import classify_review_files

    return classify_review_files(spark, folder)


def update_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    from tonelab.streaming.frequencies import update_document_frequencies as run

    return run(spark, folder)


def hourly_sentiment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and positive share per hour of writing, each hour closing a day after its end."""
    from tonelab.streaming.sentiment import hourly_sentiment

    return hourly_sentiment(spark, folder)


def silent_folder_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Test batch folders that received no file for a day."""
    from tonelab.streaming.silence import silent_folder_alarm as run

    return run(spark, folder)
