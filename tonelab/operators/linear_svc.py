"""The exact linear SVM: minimise ``mean(hinge) + reg / 2 * |w|^2`` without intercept.

The hinge loss is not smooth, and quasi-Newton solvers stall well above its
minimum, so this solver works on the dual instead, distributed as in CoCoA+
(Ma et al., 2015): every partition keeps the dual variables of its own
reviews, runs local stochastic dual coordinate ascent passes against the
current weights, and sends back only its weight change, which the driver adds
up with a tree reduction (weights are vocabulary-sized).  However many blocks a
partition's reviews are cut into, they are visited one after another with the
same local weights, so the safe scale of a step depends on the number of
partitions only.  A pass skips reviews whose dual variable would stay at its
bound, mostly the majority; the next pass looks at them again.  The same pass
returns the partition's hinge and dual sums, so every round knows the
duality gap, an upper bound on the distance to the optimum; the solver stops
once the gap is below ``gap_tol`` times the objective.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tonelab.operators.svm_sgd import BLOCK_ROWS, solver_blocks
from tonelab.session import checkpoint_dir


@dataclass
class SvcFit:
    weights: np.ndarray
    objective: float
    gap: float
    rounds: int


def _settled(z, ptr, idx, val, za, w):
    """Reviews whose dual variable is at a bound and would stay there under the weights ``w``."""
    rows = np.repeat(np.arange(len(z)), np.diff(ptr))
    slack = 1.0 - z * np.bincount(rows, weights=val * w[idx], minlength=len(z))
    return ((za <= 0.0) & (slack <= 0.0)) | ((za >= 1.0) & (slack >= 0.0))


def _local_round(state, w, reg, n, sigma, passes, seed):
    """One CoCoA+ local solve on a partition: returns its weight change, sums and new duals."""
    local, dw = w.copy(), np.zeros_like(w)
    hinge_sum = dual_sum = 0.0
    scale = 1.0 / (reg * n)
    rng = np.random.default_rng(seed)
    out, work = [], []
    for block, za in state:
        z, ptr, idx, val = block
        za = za.copy()
        rows = np.repeat(np.arange(len(z)), np.diff(ptr))
        m = np.bincount(rows, weights=val * w[idx], minlength=len(z))
        sq = np.bincount(rows, weights=val * val, minlength=len(z))
        hinge_sum += float(np.maximum(0.0, 1.0 - z * m).sum())
        dual_sum += float(za.sum())
        za[sq == 0] = 1.0
        out.append((block, za))
        work.append((np.flatnonzero(sq), sigma * sq * scale))
    for _ in range(passes):
        for ((z, ptr, idx, val), za), (used, q) in zip(out, work, strict=True):
            for i in rng.permutation(used[~_settled(z, ptr, idx, val, za, local)[used]]):
                ii, vv = idx[ptr[i]:ptr[i + 1]], val[ptr[i]:ptr[i + 1]]
                new = min(1.0, max(0.0, za[i] + (1.0 - z[i] * float(vv @ local[ii])) / q[i]))
                if new != za[i]:
                    step = (new - za[i]) * z[i] * scale * vv
                    za[i] = new
                    local[ii] += sigma * step
                    dw[ii] += step
    return out, (dw, hinge_sum, dual_sum)


def train_exact_svm(vectors: DataFrame, n_features: int, reg: float = 0.01, gap_tol: float = 1e-4,
                    max_rounds: int = 500, passes: int = 5, seed: int = 7, block_rows: int = BLOCK_ROWS) -> SvcFit:
    """Fit on ``vectors (label, indices, values)`` until the relative duality gap is below ``gap_tol``.

    Raises an error if ``max_rounds`` do not suffice.  ``block_rows`` only sets
    how a task holds its reviews.
    """
    spark = vectors.sparkSession
    sc = spark.sparkContext
    checkpoint_dir(spark)
    blocks, n = solver_blocks(vectors, block_rows)
    w = np.zeros(n_features)
    if n == 0 or n_features == 0:
        return SvcFit(w, 1.0 if n else 0.0, 0.0, 0)
    state = blocks.map(lambda b: (b, np.zeros(len(b[0])))).persist(StorageLevel.MEMORY_AND_DISK)
    sigma = float(state.getNumPartitions())
    gap = float("inf")
    try:
        for r in range(max_rounds):
            shared = sc.broadcast(w)

            def solve(split, it, shared=shared, r=r):
                new, stats = _local_round(list(it), shared.value, reg, n, sigma, passes, seed * 100003 + r * 1009 + split)
                yield ("stats", stats)
                for item in new:
                    yield ("state", item)

            step = state.mapPartitionsWithIndex(solve).persist(StorageLevel.MEMORY_AND_DISK)
            if (r + 1) % 10 == 0:
                step.checkpoint()
            stats = step.filter(lambda kv: kv[0] == "stats").map(lambda kv: kv[1]).treeReduce(
                lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]))
            dw, hinge_sum, dual_sum = stats
            primal = hinge_sum / n + 0.5 * reg * float(w @ w)
            dual = dual_sum / n - 0.5 * reg * float(w @ w)
            gap = primal - dual
            shared.unpersist()
            if gap <= gap_tol * max(primal, 1e-12):
                step.unpersist()
                return SvcFit(w, primal, gap, r)
            old, state = state, step.filter(lambda kv: kv[0] == "state").map(lambda kv: kv[1]).persist(
                StorageLevel.MEMORY_AND_DISK)
            state.count()
            old.unpersist()
            step.unpersist()
            w = w + dw
        raise RuntimeError(f"the duality gap is still {gap:.3g} after {max_rounds} rounds")
    finally:
        state.unpersist()
