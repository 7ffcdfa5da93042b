"""Models that are saved, checked on reviews they were not trained on, or built from files of vectors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.plain_models import PlainCorpus, bayes_scores, naive_bayes, step_wise_svm
from tonelab import queries
from tonelab.functions.hashing import holdout_hash
from tonelab.plans import jobs
from tonelab.plans.corpus import Corpus
from tonelab.plans.predict import scoring_stages
from tonelab.sources.libsvm import read_libsvm, write_libsvm

VECTORS = "doc_id string, label double, size int, indices array<int>, values array<double>"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def plain(spark, folder):
    return PlainCorpus(Corpus(spark, folder))


def test_vectors_survive_the_libsvm_format(spark, folder, tmp_path):
    values = [5e-324, 1.7976931348623157e308, -0.1, 1 / 3, 1e-5, 12345678.9, 1 + 2 ** -52]
    rows = [("a", 1.0, 9, list(range(7)), values), ("b", 0.0, 9, [], []), ("c", 0.0, 9, [8], [2.0]), ("c", 0.0, 9, [8], [2.0])]
    write_libsvm(spark.createDataFrame(rows, VECTORS), str(tmp_path / "v"))
    key = [(r.label, r.indices, r.values) for r in read_libsvm(spark, str(tmp_path / "v")).collect()]
    assert sorted(key) == sorted((r[1], r[3], r[4]) for r in rows)
    found = queries.export_training_vectors(spark, folder)
    wanted = queries.feature_vectors(spark, folder).where("label is not null").select("label", "indices", "values")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def _isotonic(points):
    """Pool adjacent violators over ``(level, y)`` points; returns levels and values."""
    levels = sorted({x for x, _ in points})
    blocks = [[[x], [y for at, y in points if at == x]] for x in levels]
    at = 0
    while at + 1 < len(blocks):
        if np.mean(blocks[at][1]) >= np.mean(blocks[at + 1][1]):
            after = blocks.pop(at + 1)
            blocks[at] = [blocks[at][0] + after[0], blocks[at][1] + after[1]]
            at = max(at - 1, 0)
        else:
            at += 1
    return levels, [np.mean(ys) for xs, ys in blocks for _ in xs]


def test_saved_model_labels_files_with_calibrated_probability(spark, folder, plain, tmp_path):
    corpus = Corpus(spark, folder)
    found = {r.doc_id: r for r in jobs.scoring_model_job(corpus, str(tmp_path / "out"), max_steps=600).collect()}
    df = {r.term: r.df for r in corpus.loaded_doc_frequencies.collect()}

    def weigh(tf, term, _):
        return (1 + np.log(tf)) * np.log(50000 / (1 + df[term]))

    labelled = list(plain.label)
    w = step_wise_svm(plain.matrix(labelled, weigh), plain.labels(labelled))
    margins = plain.matrix(plain.files, weigh) @ w
    assert [found[d].margin for d in plain.files] == pytest.approx(margins.tolist(), abs=1e-8)
    checked = [r for r in corpus.tables.labelled_files.collect() if r.label in ("pos", "neg")]
    counts = {r.file_path: plain.count(r.text) for r in checked}
    levels = np.round(plain.matrix(list(counts), weigh, counts) @ w, 9)
    xs, ys = _isotonic(list(zip(levels.tolist(), [float(r.label == "pos") for r in checked], strict=True)))
    assert [found[d].probability for d in plain.files] == pytest.approx(np.interp(margins, xs, ys).tolist(), abs=1e-6)
    again = jobs.label_with_saved_model(spark, str(tmp_path / "out" / "model"), spark.createDataFrame(
        [("x", None), ("y", plain.text[plain.files[0]])], "doc_id string, text string"))
    rows = {r.doc_id: r for r in again.collect()}
    assert (rows["x"].margin, rows["x"].prediction) == (0.0, 0.0)
    assert rows["y"].margin == pytest.approx(found[plain.files[0]].margin)


def test_suspects_and_learning_curve(spark, folder, plain):
    docs = list(plain.label)
    x, y = plain.matrix(docs), plain.labels(docs)
    fold = {r[0]: r[1] for r in Corpus(spark, folder).lines.select("doc_id", holdout_hash(F.col("text"), 11) % 5).collect()}
    fold = np.array([fold[d] for d in docs])
    expected = {}
    for f in range(5):
        scores = bayes_scores(naive_bayes(x[fold != f], y[fold != f]), x)
        for i in np.flatnonzero((fold == f) & ((scores[:, 1] > scores[:, 0]) != (y == 1)) & (x.sum(1) > 0)):
            expected[docs[i]] = abs(scores[i, 1] - scores[i, 0])
    rows = queries.find_mislabelled_reviews(spark, folder).collect()
    assert {r.doc_id: r.certainty for r in rows} == pytest.approx(expected)
    assert all(r.label == plain.label[r.doc_id] and r.text == plain.text[r.doc_id] for r in rows)

    h = {r.doc_id: r.h / 2 ** 32 for r in queries.holdout_split(spark, folder).collect()}
    h = np.array([h[d] for d in docs])
    test = h >= 0.6
    for r in queries.learning_curve(spark, folder).collect():
        train = h < 0.6 * r.share
        scores = bayes_scores(naive_bayes(x[train], y[train]), x[test])
        right = int(((scores[:, 1] > scores[:, 0]) == (y[test] == 1)).sum())
        assert (r.n_train, r.correct, r.total) == (train.sum(), right, test.sum())


def test_training_the_saved_model_counts_no_files(spark, folder):
    corpus = Corpus(spark, folder)
    assert scoring_stages(corpus, max_steps=2)
    assert corpus.labelled_counts is not None and corpus.file_counts is None
