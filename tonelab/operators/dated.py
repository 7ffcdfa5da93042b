"""Figures as they stood on a day: document frequencies known by then, and the words in use.

Days are UTC days, whatever the session's time zone.  Both figures come from
small daily summaries; running totals over these give the state of any day, so
no text is read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonelab.functions.text import tokens
from tonelab.session import materialised

#: Base-2 logarithm of a sketch's size; its estimates have a standard error of about 0.4 %.
SKETCH_BITS = 16


def utc_day(moment: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def tf_idf_as_of(tf: DataFrame, written: DataFrame) -> DataFrame:
    """``(doc_id, term, tf, df, n_docs, weight)``: TF-IDF by the reviews written on earlier days only.

    ``written`` has ``doc_id`` and ``day`` of every review, those without a kept
    stem included.  Reviews of the first day have no rows.  Every review meets
    the frequency table of its day in an equi-join, since the table is only
    built for stems and days that occur together.
    """
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    known = written.groupBy("day").agg(F.count("*").alias("n")).select("day", F.sum("n").over(before).alias("n_docs"))
    dated = materialised(tf.join(written.select("doc_id", "day"), "doc_id"), "dated-counts")
    earlier = Window.partitionBy("term").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = dated.groupBy("term", "day").agg(F.count("*").alias("n"))
    versions = daily.select("term", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("df"))
    versions = materialised(versions.join(known.where("n_docs is not null"), "day"), "frequencies-by-day")
    weight = (1 + F.log("tf")) * F.log(F.col("n_docs") / (1 + F.col("df")))
    return dated.join(versions, ["term", "day"]).select("doc_id", "term", "tf", "df", "n_docs", weight.alias("weight"))


def daily_words(reviews: DataFrame) -> DataFrame:
    """``(day, n_reviews, words)`` from reviews with ``day`` and ``text``; ``words`` is a sketch of the day's distinct tokens."""
    words = reviews.select("day", F.explode(tokens(F.col("text"))).alias("word"))
    sketches = words.groupBy("day").agg(F.hll_sketch_agg("word", F.lit(SKETCH_BITS)).alias("words"))
    return reviews.groupBy("day").agg(F.count("*").alias("n_reviews")).join(sketches, "day", "left")


def words_between(daily: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many distinct words reviewers used from ``first`` to ``last``, both included."""
    merged = daily.where(F.col("day").between(first, last)).agg(F.hll_union_agg("words").alias("words"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("words"), F.lit(0))).first()[0]


def recent_vocabulary(daily: DataFrame) -> DataFrame:
    """``(day, n_reviews, words_7, words_30, words_so_far)`` from the daily summaries; windows count calendar days."""
    number = F.unix_date("day")
    days = Window.orderBy(number)  # one row per day

    def within(window) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("words").over(window)), F.lit(0)).cast("long")

    return daily.select("day", "n_reviews", within(days.rangeBetween(-6, 0)).alias("words_7"),
                        within(days.rangeBetween(-29, 0)).alias("words_30"),
                        within(days.rangeBetween(Window.unboundedPreceding, 0)).alias("words_so_far"))
