"""From raw documents to sharded training data, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that returns the
documents it keeps; :func:`run` writes every stage's result to the shared
checkpoint folder and feeds it to the next, so a lost executor costs at most
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonelab.llm import decontamination, langid, mixing, sharding, simhash
from tonelab.llm.queries import SHARDS
from tonelab.llm.tables import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the corpus's languages; null texts, texts without a letter and gibberish go."""
    return langid.drop_unidentified(docs, langid.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark table."""
    return decontamination.drop_leaking(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut each source to its target share of the words."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard every document belongs to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
