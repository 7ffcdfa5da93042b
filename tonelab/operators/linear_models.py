"""Logistic regression through ``pyspark.ml``.

The estimator runs L-BFGS in the JVM with ``treeAggregate``; we only hand it
sparse ``VectorUDT`` features and read back a vocabulary-sized coefficient
vector, which scoring joins like any other linear model.  As for the SVM
solvers, callers hand over vectors they have written once, and these are cut
into tasks of about
``ROWS_PER_TASK`` reviews, because every L-BFGS evaluation is one Spark job
and a job over many tiny tasks pays their scheduling on every iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.operators.svm_sgd import ROWS_PER_TASK
from tonelab.operators.vectors import with_ml_vector


def train_logistic_regression(vectors: DataFrame, max_iter: int = 100, tol: float = 1e-6) -> np.ndarray:
    """Unregularised two-class logistic regression without intercept; returns the weights."""
    est = LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False, regParam=0.0,
                             maxIter=max_iter, tol=tol, family="binomial")
    frozen = with_ml_vector(vectors).select(F.col("label").cast("double"), "features")
    wanted = max(1, -(-vectors.count() // ROWS_PER_TASK))
    parts = frozen.rdd.getNumPartitions()
    if parts > wanted:
        frozen = frozen.coalesce(wanted)
    elif parts < wanted:
        frozen = frozen.repartition(wanted)
    data = frozen.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return est.fit(data).coefficients.toArray()
    finally:
        data.unpersist()
