"""Logistic regression weights against a NumPy Newton solve of the same likelihood."""

import numpy as np

from tonelab.operators.linear_models import train_logistic_regression


def _newton(x, y, steps=50):
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-x @ w))
        hessian = x.T @ (x * (p * (1 - p))[:, None])
        w = w - np.linalg.solve(hessian, x.T @ (p - y))
    return w


def test_logistic_regression_matches_newton(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 4))
    x[::7, 2] = 0.0                       # some rows without the third term
    y = (x @ np.array([1.0, -0.5, 0.25, 0.0]) + rng.normal(scale=1.5, size=120) > 0).astype(float)
    rows = []
    for i in range(len(y)):
        nz = np.flatnonzero(x[i])
        rows.append((f"d{i}", float(y[i]), 4, [int(j) for j in nz], [float(x[i, j]) for j in nz]))
    rows.append(("empty", 1.0, 4, [], []))  # a zero vector still counts as an example
    vectors = spark.createDataFrame(rows, "doc_id string, label double, size int, indices array<int>, "
                                          "values array<double>").repartition(6)
    got = train_logistic_regression(vectors)
    want = _newton(np.vstack([x, np.zeros(4)]), np.append(y, 1.0))
    assert np.allclose(got, want, atol=1e-4)


def test_jvm_and_traced_svm_fitters_agree(spark):
    from tonelab.operators.svm_sgd import fit_svm_sgd, train_svm_sgd

    rng = np.random.default_rng(9)
    rows = []
    for i in range(80):
        idx = sorted(rng.choice(6, size=int(rng.integers(1, 5)), replace=False).tolist())
        vals = [float(v) for v in rng.normal(size=len(idx))]
        label = float(sum(v for j, v in zip(idx, vals) if j < 3) > 0)
        rows.append((f"d{i}", label, 6, idx, vals))
    rows += [("empty", 0.0, 6, [], []), ("again", *rows[0][1:])]   # a zero vector and a repeated review
    vectors = spark.createDataFrame(rows, "doc_id string, label double, size int, indices array<int>, "
                                          "values array<double>").repartition(3)
    traced = train_svm_sgd(vectors, 6, max_steps=200)
    jvm = fit_svm_sgd(vectors, 6, max_steps=200)
    assert traced.steps is not None and jvm.steps is None
    assert np.allclose(traced.weights, jvm.weights, rtol=1e-9, atol=1e-12)
