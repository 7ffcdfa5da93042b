import os

import pytest

from tonelab.sources import side_files
from tonelab.tables import NUMBERED_LINES_SCHEMA


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], NUMBERED_LINES_SCHEMA)


def test_stem_pairs_quarantine(spark):
    raw = _lines(spark, ["good good", "films film\r", "", "lonely", "x  y", "bad bad extra", "bad bad",
                         "dup one", "dup two", "Good Good", "zzz NULL", "nil null"])
    pairs = {tuple(r) for r in side_files.parse_stem_pairs(raw).collect()}
    assert pairs == {("good", "good"), ("films", "film"), ("bad", "bad"), ("Good", "Good"), ("zzz", "NULL"),
                     ("nil", "null")}
    rejects = {(r["line_no"], r["reason"]) for r in side_files.stem_line_rejects(raw).collect()}
    assert rejects == {(4, "missing_field"), (5, "missing_field"), (8, "conflict"), (9, "conflict")}


def test_doc_frequency_quarantine(spark):
    raw = _lines(spark, ["a 3", "b 12.5", "c n/a", "d -3", "e", "f 99999999999999999999", "g 5", "g 5",
                         "h 1", "h 2", "NULL 7", "big 60000\r", "i 7 extra"])
    got = {tuple(r) for r in side_files.parse_doc_frequencies(raw).collect()}
    assert got == {("a", 3), ("g", 5), ("NULL", 7), ("big", 60000), ("i", 7)}
    rejects = {(r["line_no"], r["reason"]) for r in side_files.freq_line_rejects(raw).collect()}
    assert rejects == {(2, "bad_count"), (3, "bad_count"), (4, "bad_count"), (5, "missing_field"),
                       (6, "bad_count"), (9, "conflict"), (10, "conflict")}


def test_word_list_counts_exact_copies(spark):
    raw = spark.createDataFrame([("good",), ("Good",), ("good ",), ("good",)], "word string")
    assert {tuple(r) for r in side_files.read_word_list(raw).collect()} == {("good", 2), ("Good", 1), ("good ", 1)}
