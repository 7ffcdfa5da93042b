"""Comparing a Spark query's rows with the rows of its DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("review_lines", "review_files", "stem_lines", "freq_lines", "english_words", "lexicon_entries",
          "stop_words")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def compare(spark_df, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same rows, as multisets, after rounding floats."""
    cols, expected = duckdb_rows(sql, folder)
    actual_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in actual_cols]:
        return False, f"columns differ: {actual_cols} vs {cols}"
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(expected, digits)
    if got == want:
        return True, f"{len(got)} rows"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
