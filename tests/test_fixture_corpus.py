"""Every number of the six-review corpus, from tokens to model weights."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import VOCAB, write_tables
from tonelab.operators.frequencies import document_frequencies
from tonelab.operators.naive_bayes import naive_bayes_scores, train_naive_bayes
from tonelab.operators.svm_sgd import predict_linear, train_svm_sgd
from tonelab.operators.vectors import pack_vectors
from tonelab.operators.weighting import log_or_zero, tf_idf, tf_log, tf_max_normalized
from tonelab.plans.corpus import Corpus

DOC1 = "train/pos/a.txt#1"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return Corpus(spark, write_tables(spark, str(tmp_path_factory.mktemp("six"))))


def _dense(rows, doc_id, n=6):
    out = [0.0] * n
    for r in rows:
        if r["doc_id"] == doc_id:
            out[r["term_id"]] = r["weight"]
    return out


def test_vocabulary_and_counts(corpus):
    assert [r["term"] for r in corpus.vocab.orderBy("term_id").collect()] == VOCAB
    assert corpus.n_terms == 6
    counts = {(r["doc_id"], r["term"]): r["tf"] for r in corpus.tf.collect()}
    assert counts[(DOC1, "good")] == 2 and counts[(DOC1, "film")] == 1
    assert counts[("train/neg/b.txt#2", "bad")] == 2 and counts[("train/neg/b.txt#2", "bore")] == 1
    df = {r["term"]: r["df"] for r in document_frequencies(corpus.tf).collect()}
    assert [df[t] for t in VOCAB] == [3, 3, 5, 3, 2, 3]


def test_weighting_schemes(corpus, spark):
    assert _dense(tf_max_normalized(corpus.tf, corpus.vocab).collect(), DOC1) == [0, 0, 0.5, 1, 0, 0]
    assert _dense(tf_max_normalized(corpus.tf, corpus.vocab, 0.5).collect(), DOC1) == [0, 0, 0.75, 1, 0, 0]
    log = _dense(tf_log(corpus.tf, corpus.vocab).collect(), DOC1)
    assert log == pytest.approx([0, 0, 1, 1 + math.log(2), 0, 0])
    dfreq = document_frequencies(corpus.tf)
    six = _dense(tf_idf(corpus.tf, corpus.vocab, dfreq, 6).collect(), DOC1)
    assert six == pytest.approx([0, 0, 0, 0.686512, 0, 0], abs=1e-6)
    big = _dense(tf_idf(corpus.tf, corpus.vocab, dfreq, 50000).collect(), DOC1)
    assert big == pytest.approx([0, 0, 9.028019, 15.972277, 0, 0], abs=1e-6)


def test_log_or_zero(spark):
    row = spark.createDataFrame([(0, 1, 3)], "a int, b int, c int").select(*[log_or_zero(F.col(c)) for c in "abc"]).first()
    assert list(row) == pytest.approx([0, 0, math.log(3)])


def _training(corpus):
    docs = corpus.lines.select("doc_id", "label")
    weights = tf_log(corpus.tf, corpus.vocab).join(docs.select("doc_id"), "doc_id", "left_semi")
    return docs, weights


def test_naive_bayes(corpus):
    docs, weights = _training(corpus)
    model = train_naive_bayes(weights, docs, corpus.vocab, corpus.n_terms)
    rows = model.table.collect()
    theta = {(r["label"], r["term_id"]): r["theta"] for r in rows}
    assert [r["log_prior"] for r in rows] == pytest.approx([math.log(0.5)] * len(rows))
    assert [theta[(0.0, i)] for i in range(6)] == pytest.approx(
        [-1.234583, -1.442450, -1.847915, -2.541062, -2.541062, -1.847915], abs=1e-6)
    assert [theta[(1.0, i)] for i in range(6)] == pytest.approx(
        [-2.541062, -2.541062, -1.442450, -1.234583, -1.847915, -1.847915], abs=1e-6)
    files = corpus.files.select("doc_id")
    preds = {r["doc_id"]: r["prediction"] for r in
             naive_bayes_scores(model, tf_log(corpus.tf, corpus.vocab), files).collect()}
    assert preds == {"test/batch-0/5.txt": 1.0, "test/batch-0/6.txt": 0.0}


@pytest.mark.parametrize("steps,expected,taken", [
    (1, [-0.673287, -0.5, 0.25, 0.673287, 0.25, 0], 1),
    (3, [-0.840422, -0.669354, 0.215381, 0.809004, 0.391137, 0.144338], 3),
    (600, [-0.713148, -0.567987, 0.182763, 0.686488, 0.331903, 0.122479], 101),
])
def test_step_wise_svm(corpus, spark, steps, expected, taken):
    docs, weights = _training(corpus)
    fit = train_svm_sgd(pack_vectors(weights, docs, corpus.n_terms), corpus.n_terms, max_steps=steps)
    assert fit.steps == taken
    assert list(fit.weights) == pytest.approx(expected, abs=1e-6)
    assert len(fit.trace) == taken and fit.trace[-1][1] == pytest.approx(float(np.linalg.norm(fit.weights)))
    if steps == 600:
        files = corpus.files.select("doc_id")
        preds = {r["doc_id"]: r["prediction"] for r in
                 predict_linear(fit.weight_table(spark), tf_log(corpus.tf, corpus.vocab), files).collect()}
        assert preds == {"test/batch-0/5.txt": 1.0, "test/batch-0/6.txt": 0.0}


def test_zero_vectors_survive(corpus, spark):
    docs = corpus.reviews.select("doc_id", "label").unionByName(
        spark.createDataFrame([("empty", None)], "doc_id string, label double"))
    vectors = pack_vectors(tf_log(corpus.tf, corpus.vocab), docs, corpus.n_terms)
    empty = vectors.where(F.col("doc_id") == "empty").first()
    assert empty["indices"] == [] and empty["values"] == [] and empty["size"] == 6
    assert vectors.count() == 7


def test_sentinel_takes_first_id(spark, tmp_path):
    from tests.fixtures import STEM_LINES

    c = Corpus(spark, write_tables(spark, str(tmp_path), stem_lines=STEM_LINES + ["zzz NULL"]))
    assert [r["term"] for r in c.vocab.orderBy("term_id").collect()] == ["NULL"] + VOCAB
    assert c.n_terms == 7
    counts = {(r["doc_id"], r["term"]): r["tf"] for r in c.tf.collect()}
    assert ("train/neg/b.txt#2", "NULL") not in counts
