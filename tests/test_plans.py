"""Plan shape: featurisation stays in the JVM and side tables are broadcast."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from tests.fixtures import write_tables
from tonelab import queries
from tonelab.operators.naive_bayes import naive_bayes_scores, train_naive_bayes
from tonelab.operators.svm_sgd import predict_linear, weights_frame
from tonelab.operators.vectors import unpack_vectors
from tonelab.plans.corpus import Corpus
from tonelab.plans.evaluate import holdout
from tonelab.plans.features import scheme_weights
from tonelab.plans.predict import FullFit, explain_predictions, file_predictions
from tonelab.session import TASK_BYTES, small_tasks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_frequencies_plan(spark, data_dir):
    corpus = Corpus(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(corpus.tf)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scan = corpus.files.select("doc_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_path:string>" in scan


def test_review_text_is_shuffled_once(spark, data_dir):
    above, union, _ = _plan(Corpus(spark, os.path.join(data_dir, "sf0.01")).tf).partition("Union")
    assert union and "Exchange" not in above


def test_weighting_and_scoring_do_not_shuffle_reviews_by_term(spark, data_dir):
    corpus = Corpus(spark, os.path.join(data_dir, "sf0.01"))
    weights = scheme_weights(corpus, "tfidf_corpus")
    docs = corpus.lines.select("doc_id", "label")
    linear = predict_linear(weights_frame(spark, np.ones(corpus.n_terms)), weights, docs)
    bayes = naive_bayes_scores(train_naive_bayes(weights, docs, corpus.vocab, corpus.n_terms), weights, docs)
    for frame in (weights, linear, bayes):
        assert not re.search(r"hashpartitioning\(term", _plan(frame))


def test_naive_bayes_reads_the_weights_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    schema = "doc_id string, term_id int, weight double"
    weights = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("b", 1, 1.0)], schema).mapInArrow(counted, schema)
    docs = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "doc_id string, label double")
    vocab = spark.createDataFrame([("x", 0), ("y", 1)], "term string, term_id int")
    model = train_naive_bayes(weights, docs, vocab, 2)
    thetas = {(r.label, r.term_id): r.theta for r in model.table.collect()}
    assert np.allclose([thetas[1.0, 0], thetas[1.0, 1], thetas[0.0, 0], thetas[0.0, 1]], np.log([2 / 5, 3 / 5, 1 / 3, 2 / 3]))
    assert set(model.log_priors) == {0.0, 1.0}
    assert seen.value == 3


def test_files_are_scored_from_weights_restricted_once(spark, tmp_path):
    fit = FullFit(Corpus(spark, write_tables(spark, str(tmp_path))), "log")
    assert "Join" not in _plan(fit.file_weights)
    assert {r.doc_id for r in fit.file_weights.collect()} == {"test/batch-0/5.txt", "test/batch-0/6.txt"}


def test_each_model_labels_files_in_its_own_job(spark, tmp_path):
    labels = file_predictions(Corpus(spark, write_tables(spark, str(tmp_path))), max_steps=3)
    assert _plan(labels).count("FileScan parquet") == 3
    assert labels.count() == 6


def test_training_joins_no_single_weights(spark, tmp_path):
    corpus = Corpus(spark, write_tables(spark, str(tmp_path)))
    for weights in (unpack_vectors(FullFit(corpus, "log").train_vectors), holdout(corpus).train_weights):
        assert "Join" not in _plan(weights)
        assert weights.columns == ["doc_id", "label", "term_id", "weight"]


def test_jobs_cut_their_shuffles_into_small_tasks(spark):
    size, before = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(size, "77m")
    try:
        with small_tasks(spark):
            assert int(spark.conf.get(size)) == TASK_BYTES
            assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) == 4 * int(before)
        assert spark.conf.get(size) == "77m"
    finally:
        spark.conf.unset(size)


def test_rows_of_a_frequent_word_are_shared_out(spark):
    """Nearly all made-up reviews hold one word; joining them by word must not leave their rows to one task."""
    size, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(size, "-1")
    try:
        with small_tasks(spark):
            word = F.when(F.col("id") % 1000 == 0, "plot").otherwise("film")
            rows = spark.range(0, 800_000, 1, 8).select(word.alias("token"), F.sha2(F.col("id").cast("string"), 256).alias("doc_id"))
            stems = spark.createDataFrame([("film", "film"), ("plot", "plot")], "token string, term string")
            found = rows.join(stems, "token").groupBy("doc_id", "term").count().agg(F.sum("count"))
            assert found.collect()[0][0] == 800_000
            assert "skew=true" in _plan(found)
    finally:
        spark.conf.set(size, before)


def test_each_part_of_the_corpus_is_read_alone(spark, tmp_path):
    corpus = Corpus(spark, write_tables(spark, str(tmp_path)))
    for part, read, spared in ((corpus.unlabelled, "review_files", "review_lines"), (corpus.labelled, "review_lines", "review_files")):
        files = " ".join(part.inputFiles())
        assert read in files and spared not in files
    assert corpus.reviews.count() == corpus.labelled.count() + corpus.unlabelled.count()


def test_explanations_take_counts_from_files_only(spark, tmp_path):
    plan = _plan(explain_predictions(Corpus(spark, write_tables(spark, str(tmp_path))), max_steps=2))
    assert "file-counts" in plan and "labelled-counts" not in plan


def test_top_terms_of_the_svm_count_stems_once(spark, tmp_path, monkeypatch):
    fitted = []
    monkeypatch.setattr(queries.pr, "FullFit", lambda corpus, scheme: fitted.append(corpus) or FullFit(corpus, scheme))
    assert queries.svm_top_terms(spark, write_tables(spark, str(tmp_path))).count() > 0
    assert fitted[0].labelled_counts is not None and "min_by" not in _plan(fitted[0].tf)
