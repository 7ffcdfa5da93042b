import numpy as np
import pytest

from tests.fixtures import write_tables
from tonelab.operators.linear_svc import _settled, train_exact_svm
from tonelab.operators.vectors import pack_vectors
from tonelab.operators.weighting import tf_log
from tonelab.plans.corpus import Corpus


def _dual_cd(X, z, reg, passes=3000):
    """Plain dual coordinate descent on one machine, run to convergence, as the reference optimum."""
    n = len(z)
    C = 1.0 / (reg * n)
    a, w, q = np.zeros(n), np.zeros(X.shape[1]), (X * X).sum(1)
    for p in range(passes):
        for i in np.random.default_rng(p).permutation(n):
            if q[i] == 0:
                continue
            new = min(max(a[i] - (z[i] * (w @ X[i]) - 1) / q[i], 0.0), C)
            w += (new - a[i]) * z[i] * X[i]
            a[i] = new
    return w


@pytest.fixture(scope="module")
def problem(spark, tmp_path_factory):
    # Made-up reviews with overlapping words so that the classes are not separable.
    labelled = [("train/pos/a.txt", i + 1, "pos", t) for i, t in enumerate(
        ["good film", "good plot", "loved film bad", "good good", "plot", "bad film good"])] + \
        [("train/neg/b.txt", i + 1, "neg", t) for i, t in enumerate(
            ["bad film", "boring plot", "bad bad good", "boring", "film", "loved bad"])]
    corpus = Corpus(spark, write_tables(spark, str(tmp_path_factory.mktemp("svm")), labelled=labelled))
    docs = corpus.lines.select("doc_id", "label")
    vectors = pack_vectors(tf_log(corpus.tf, corpus.vocab), docs, corpus.n_terms)
    rows = vectors.collect()
    X = np.zeros((len(rows), corpus.n_terms))
    z = np.array([2 * r["label"] - 1 for r in rows])
    for i, r in enumerate(rows):
        X[i, r["indices"]] = r["values"]

    def objective(w):
        return float(np.mean(np.maximum(0, 1 - z * (X @ w))) + 0.005 * w @ w)

    return vectors, corpus.n_terms, objective, objective(_dual_cd(X, z, 0.01))


@pytest.mark.parametrize("block_rows", [1, 5, 65536])
def test_objective_within_a_tenth_of_a_percent(problem, block_rows):
    """Also with several blocks in one task."""
    vectors, n_terms, objective, best = problem
    fit = train_exact_svm(vectors, n_terms, block_rows=block_rows)
    assert abs(objective(fit.weights) - fit.objective) < 1e-9
    assert fit.objective <= best * 1.001


def test_an_unreached_gap_is_an_error(problem):
    with pytest.raises(RuntimeError, match="duality gap"):
        train_exact_svm(problem[0], problem[1], max_rounds=1)


def test_reviews_that_would_stay_at_their_bound_are_skipped():
    z, ptr, idx, val = np.array([1.0, 1.0, -1.0, -1.0, 1.0]), np.arange(6), np.zeros(5, int), np.array([2.0, 0.5, 0.5, -2.0, 1.0])
    assert _settled(z, ptr, idx, val, np.array([0.0, 0.0, 1.0, 1.0, 0.5]), np.ones(1)).tolist() == [True, False, True, False, False]
