"""Small helpers for stream sources and idempotent batch folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, or an empty list if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, which appears under its name only when it is complete."""
    fs, hpath = _fs(spark, path)
    _, partial = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(partial, False)
    stream.writeBytes(text)
    stream.close()
    if not fs.rename(partial, hpath):
        raise OSError(f"cannot write {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None if there is none."""
    return spark.read.text(path, wholetext=True).first()[0] if exists(spark, path) else None


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob of itself."""
    if is_file(spark, path):
        head, name = os.path.split(path)
        return os.path.join(head, name[:-1] + "[" + name[-1] + "]")
    return path
