"""Sparse vectors for ``pyspark.ml`` estimators, built without a Python UDF.

``VectorUDT`` stores a sparse vector as ``struct<type tinyint, size int,
indices array<int>, values array<double>>`` with type 0.  A struct cannot be
cast to the UDT, but ``from_json`` with a UDT-typed field parses that layout, so
the conversion stays inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRAPPED = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """A ``VectorUDT`` sparse vector from a size and parallel index/value arrays."""
    raw = F.struct(F.lit(0).cast("tinyint").alias("type"), size.cast("int").alias("size"),
                   indices.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(raw.alias("v"))), _WRAPPED).getField("v")
