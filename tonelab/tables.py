"""Loading the input tables of one data folder with fixed schemas.

A folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Schemas are fixed, never inferred, so a malformed file
fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tonelab.sources.sinks import read_numbered_lines

REVIEW_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("label_dir", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REVIEW_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

NUMBERED_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

LEXICON_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("about", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("pleasantness", T.StringType()),
    T.StructField("attention", T.StringType()),
    T.StructField("sensitivity", T.StringType()),
    T.StructField("aptitude", T.StringType()),
    T.StructField("moodtags", T.ArrayType(T.StringType())),
    T.StructField("polarity", T.StringType()),
    T.StructField("intensity", T.StringType()),
])

LABELLED_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "review_lines": REVIEW_LINES_SCHEMA,
    "review_files": REVIEW_FILES_SCHEMA,
    "stem_lines": NUMBERED_LINES_SCHEMA,
    "freq_lines": NUMBERED_LINES_SCHEMA,
    "english_words": WORDS_SCHEMA,
    "lexicon_entries": LEXICON_ENTRIES_SCHEMA,
    "stop_words": WORDS_SCHEMA,
    "full_freq_lines": NUMBERED_LINES_SCHEMA,
    "labelled_files": LABELLED_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The raw input tables of one folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def review_lines(self) -> DataFrame:
        return self.raw("review_lines")

    @property
    def review_files(self) -> DataFrame:
        return self.raw("review_files")

    @property
    def stem_lines(self) -> DataFrame:
        return self.raw("stem_lines")

    @property
    def freq_lines(self) -> DataFrame:
        return self.raw("freq_lines")

    @property
    def english_words(self) -> DataFrame:
        return self.raw("english_words")

    @property
    def lexicon_entries(self) -> DataFrame:
        return self.raw("lexicon_entries")

    @property
    def stop_words(self) -> DataFrame:
        return self.raw("stop_words")

    @property
    def full_freq_lines(self) -> DataFrame:
        return self.raw("full_freq_lines")

    @property
    def labelled_files(self) -> DataFrame:
        return self.raw("labelled_files")


class TextFileTables(Tables):
    """The side files of a folder of plain text files: ``stems.txt``, ``frequencies.txt`` and ``words.txt``."""

    def _lines(self, name: str) -> DataFrame:
        return read_numbered_lines(self.spark, os.path.join(self.folder, name))

    @property
    def stem_lines(self) -> DataFrame:
        return self._lines("stems.txt")

    @property
    def freq_lines(self) -> DataFrame:
        return self._lines("frequencies.txt")

    @property
    def english_words(self) -> DataFrame:
        """The word list, a word per line; lines end with LF, CR or CRLF and are taken as they are."""
        return self.spark.read.text(os.path.join(self.folder, "words.txt")).withColumnRenamed("value", "word")
