"""Linear SVM without intercept by full-batch subgradient descent.

From ``w = 0``, step ``t`` uses ``eta = 1 / sqrt(t)`` and
``w' = (1 - reg * eta) * w + (eta / n) * sum(z * x over rows with z * (w . x) < 1)``
with ``z = 2 * label - 1`` and ``reg = 0.01``.  From step 2 it stops after the
step where ``norm(w' - w) < tol * max(norm(w'), 1)``, or after ``max_steps``.

Two fitters compute the same weights.  :func:`fit_svm_sgd`, used by the
jobs, writes the vectors as LIBSVM files, which MLlib's ``SVMWithSGD`` loads,
caches and loops over in the JVM, so no training row ever becomes a Python object.  :func:`train_svm_sgd` runs the same steps itself and records
the number of steps and a per-step trace, which MLlib does not report: the
training vectors are cut once into per-partition CSR blocks (NumPy arrays)
that stay cached, the current weights (vocabulary-sized) are broadcast, every
partition returns its subgradient sum and violator count, and
``treeAggregate`` combines them.  Callers hand over vectors they have written
once, so several solvers share them and a lost executor rereads its rows
instead of rerunning featurisation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.session import scratch_path
from tonelab.sources.libsvm import write_libsvm

# Most training reviews in one block of NumPy arrays.
BLOCK_ROWS = 65536
# Training reviews per solver task: each step is one Spark job, so small
# inputs run in few tasks and large ones spread over as many as they need.
ROWS_PER_TASK = 200_000


@dataclass
class SgdFit:
    weights: np.ndarray
    steps: int | None        # None when the fitter does not report it
    trace: list[tuple[int, float, float, int]] = field(default_factory=list)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """``(term_id, weight)`` for every vector index."""
        return weights_frame(spark, self.weights)

    def trace_table(self, spark: SparkSession) -> DataFrame:
        schema = "step int, norm_w double, change double, violators bigint"
        return spark.createDataFrame(self.trace, schema)


def weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """A vocabulary-sized weight vector as ``(term_id, weight)`` rows.

    Built from Arrow, it is a local table whose size Spark knows, so scoring
    can broadcast it by Spark's own check instead of shuffling the reviews.
    """
    return spark.createDataFrame(pa.table({"term_id": np.arange(len(weights), dtype=np.int32),
                                           "weight": np.asarray(weights, dtype=np.float64)}))


def _blocks(rows, block_rows=BLOCK_ROWS):
    """Cut an iterator of ``(label, indices, values)`` rows into CSR blocks."""
    z, ptr, idx, val = [], [0], [], []

    def flush():
        return (np.asarray(z, dtype=np.float64), np.asarray(ptr, dtype=np.int64),
                np.asarray(idx, dtype=np.int32), np.asarray(val, dtype=np.float64))

    for label, indices, values in rows:
        z.append(2.0 * label - 1.0)
        idx.extend(indices)
        val.extend(values)
        ptr.append(len(idx))
        if len(z) >= block_rows:
            yield flush()
            z, ptr, idx, val = [], [0], [], []
    if z:
        yield flush()


def _block_gradient(block, w):
    """Subgradient sum ``sum(z * x)`` over the block's violators and their number."""
    z, ptr, idx, val = block
    rows = np.repeat(np.arange(len(z)), np.diff(ptr))
    margins = np.bincount(rows, weights=val * w[idx], minlength=len(z)) if len(idx) else np.zeros(len(z))
    violators = z * margins < 1.0
    hit = violators[rows]
    grad = np.bincount(idx[hit], weights=(z[rows] * val)[hit], minlength=len(w))
    return grad, int(violators.sum())


def _solver_rows(vectors: DataFrame):
    """``(label, indices, values)`` rows cut into tasks of about ``ROWS_PER_TASK`` reviews, and their number."""
    n = vectors.count()
    rows = vectors.select(F.col("label").cast("double"), "indices", "values").rdd
    wanted = max(1, -(-n // ROWS_PER_TASK))
    if rows.getNumPartitions() > wanted:
        rows = rows.coalesce(wanted)
    elif rows.getNumPartitions() < wanted:
        rows = rows.repartition(wanted)
    return rows, n


def solver_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS):
    """The rows as CSR blocks of NumPy arrays, and the number of reviews."""
    rows, n = _solver_rows(vectors)
    return rows.map(tuple).mapPartitions(lambda part: _blocks(part, block_rows)), n


def fit_svm_sgd(vectors: DataFrame, n_features: int, max_steps: int = 600, reg: float = 0.01,
                step_size: float = 1.0, tol: float = 0.001) -> SgdFit:
    """The same fit as :func:`train_svm_sgd`, run by MLlib in the JVM; reports no steps or trace."""
    n = vectors.count()
    if n == 0 or n_features == 0:
        return SgdFit(np.zeros(n_features, dtype=np.float64), None)
    spark, wanted = vectors.sparkSession, -(-n // ROWS_PER_TASK)
    path = scratch_path(spark, "svm-vectors")
    write_libsvm(vectors.repartition(wanted), path)
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext._jsc.sc()
    points = jvm.org.apache.spark.mllib.util.MLUtils.loadLibSVMFile(sc, path, n_features, wanted).toJavaRDD()
    start, regularised_by, intercept, validate = DenseVector(np.zeros(n_features)), "l2", False, True
    weights, _ = callMLlibFunc("trainSVMModelWithSGD", points, max_steps, step_size, reg, 1.0, start, regularised_by,
                               intercept, validate, tol)
    return SgdFit(weights.toArray().astype(np.float64), None)


def train_svm_sgd(vectors: DataFrame, n_features: int, max_steps: int = 600, reg: float = 0.01,
                  step_size: float = 1.0, tol: float = 0.001) -> SgdFit:
    """Fit on ``vectors (label, indices, values)``; returns weights, steps and the per-step trace."""
    sc = vectors.sparkSession.sparkContext
    blocks, n = solver_blocks(vectors)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = np.zeros(n_features, dtype=np.float64)
        trace: list[tuple[int, float, float, int]] = []
        if n == 0 or n_features == 0:
            return SgdFit(w, 0, trace)
        steps = 0
        for t in range(1, max_steps + 1):
            shared = sc.broadcast(w)

            def seq(acc, block, shared=shared):
                g, v = _block_gradient(block, shared.value)
                total = acc[0]
                total += g
                return total, acc[1] + v

            def comb(a, b):
                return a[0] + b[0], a[1] + b[1]

            zero = (np.zeros(n_features), 0)
            grad, violators = blocks.treeAggregate(zero, seq, comb)
            shared.unpersist()
            eta = step_size / np.sqrt(t)
            new_w = (1.0 - reg * eta) * w + (eta / n) * grad
            change = float(np.linalg.norm(new_w - w))
            norm_w = float(np.linalg.norm(new_w))
            trace.append((t, norm_w, change, int(violators)))
            w = new_w
            steps = t
            if t > 1 and change < tol * max(norm_w, 1.0):
                break
        return SgdFit(w, steps, trace)
    finally:
        blocks.unpersist()


def margins(weights: DataFrame, features: DataFrame, docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, *keep, margin)`` with ``margin = w . x``; reviews with no term get 0."""
    dots = (features.join(weights.withColumnRenamed("weight", "_w"), "term_id")
            .groupBy("doc_id").agg(F.sum(F.col("weight") * F.col("_w")).alias("_m")))
    return (docs.select("doc_id", *keep).join(dots, "doc_id", "left")
            .select("doc_id", *keep, F.coalesce(F.col("_m"), F.lit(0.0)).alias("margin")))


def predict_linear(weights: DataFrame, features: DataFrame, docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hard labels from a linear model: 1.0 when the margin is strictly above 0."""
    return margins(weights, features, docs, keep).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
