"""A six-review corpus small enough to check every number by hand.

The reviews are made up for the tests.  Reviews 1 to 4 are labelled lines,
5 and 6 are unlabelled files.
"""

from __future__ import annotations

import datetime as dt
import os

from tonelab.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

LABELLED = [
    ("train/pos/a.txt", 1, "pos", "Good, GOOD film!"),
    ("train/pos/a.txt", 2, "pos", "Loved the plot; good films."),
    ("train/neg/b.txt", 1, "neg", "Bad, boring film."),
    ("train/neg/b.txt", 2, "neg", "Bad bad plot... bored zzz"),
]
FILES = [
    ("test/batch-0/5.txt", "Good plot, loved the film"),
    ("test/batch-0/6.txt", "Boring and bad film"),
]
STEM_LINES = ["bad bad", "bored bore", "boring bore", "film film", "films film", "good good", "love love",
              "loved love", "plot plot"]

VOCAB = ["bad", "bore", "film", "good", "love", "plot"]


def write_tables(spark, folder: str, labelled=LABELLED, files=FILES, stem_lines=STEM_LINES,
                 freq_lines=(), words=(), lexicon=(), stop_words=()) -> str:
    """Write the tables of a small corpus into ``folder`` and return it."""
    lines = [(i + 1, path, no, label_dir, text, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=30))
             for i, (path, no, label_dir, text) in enumerate(labelled)]
    tables = {
        "review_lines": lines,
        "review_files": [(p, t, None if t is None else len(t.encode()), T0 + dt.timedelta(hours=i))
                         for i, (p, t) in enumerate(files)],
        "stem_lines": [(i + 1, line) for i, line in enumerate(stem_lines)],
        "freq_lines": [(i + 1, line) for i, line in enumerate(freq_lines)],
        "english_words": [(w,) for w in words],
        "lexicon_entries": list(lexicon),
        "stop_words": [(w,) for w in stop_words],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
