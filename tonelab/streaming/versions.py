"""Stream state kept as versioned tables: one version per batch, named by a commit file.

A batch writes its tables to a fresh folder and then a commit file that names
the folders in force.  A batch repeated after a restart finds its commit and
changes nothing, and folders of a batch that stopped early are never read.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tonelab.streaming.storage import list_names, read_marker, touch


class VersionedState:
    """The committed folders of a stream's tables below one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        names = [n for n in list_names(spark, os.path.join(path, "commits")) if n.endswith(".json")]
        self.last = int(names[-1].removesuffix(".json")) if names else -1
        commit = json.loads(read_marker(spark, os.path.join(path, "commits", names[-1]))) if names else {}
        #: Folder names of every table, oldest first.
        self.folders: dict[str, list[str]] = commit

    def read(self, table: str, schema, names: list[str] | None = None) -> DataFrame:
        """All rows of a table in force, or of the folders given by ``names``; none before its first version."""
        folders = [os.path.join(self.path, table, name) for name in (self.folders.get(table, []) if names is None else names)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows of a table to a fresh folder, which counts only once a commit names it."""
        name = uuid.uuid4().hex
        rows.write.parquet(os.path.join(self.path, table, name))
        return name

    def commit(self, batch_id: int, folders: dict[str, list[str]]) -> None:
        self.last, self.folders = batch_id, self.folders | folders
        touch(self.spark, os.path.join(self.path, "commits", f"{batch_id:010d}.json"), json.dumps(self.folders))
