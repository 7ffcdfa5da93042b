"""Mixing sources to target weights, cut at each source's exact word budget.

Every document gets a hash-random key.  Within a source the documents are
taken in key order until the source's budget is used up; the running word
totals that place the cut are computed over ranges of keys, so no source is
gathered in one task.  A budget above the source's size repeats the whole
source first and cuts in the last, partial epoch.

What a mix decides fits in one row per source (:func:`plan_mix`), so applying
it never moves the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonelab.llm.running import with_total_before
from tonelab.llm.tables import WORD_CLASS, stored, word_count

#: Weights given to the sources in code-point order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: A source is repeated at most so many times.
MAX_EPOCHS = 3


def mix_key(doc_id: Column, seed: int = 7) -> Column:
    """The hash-random key that orders documents within their source."""
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source, from one ``(source, source_size)`` row per source.

    The sources share the sum of all sizes by weight.  No target exceeds
    ``max_epochs`` times its source; what is cut off there is shared by weight
    among the others, until none is above.  That end state is a common level
    per unit of weight, ``min(cap, level * weight)``: sorted by cap per weight,
    the level is the largest share that remains after setting aside any number
    of leading sources at their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth.cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap)
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    later = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    level = rows.withColumn("share", left / F.sum("weight").over(later))
    target = F.least("cap", F.max("share").over(everything) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def plan_mix(measured: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source that says which documents the mix takes, from ``(source, size, key)`` rows.

    ``epochs`` whole passes, then every document with a key below ``cut_key``,
    then ``cut_share`` of the words at that key.  Documents with the same key
    (repeated ids) are cut together, each by the same share.
    """
    blocks = stored(measured.groupBy("source", "key").agg(F.sum("size").alias("block_size")), "mix-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_epochs), "mix-targets")
    budget = F.round("target").cast("long")
    goals = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size")))
                               .otherwise(F.lit(0)).cast("long"))
    goals = goals.withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    placed = with_total_before(blocks, "source", "key", "block_size", "before")
    goal = goals.select(F.col("source").alias("of"), "rest")
    cut = (placed.join(goal, F.col("source").eqNullSafe(F.col("of")))
           .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("block_size")))
           .select("of", F.col("key").alias("cut_key"),
                   ((F.col("rest") - F.col("before")) / F.col("block_size")).alias("cut_share")))
    return stored(goals.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"), "mix-plan")


def with_taken(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: the words the mix takes of each document, repeats counted."""
    of_source = plan.withColumnRenamed("source", "_source")
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share")).cast("long"))
            .otherwise(F.lit(0)))
    return (measured.join(of_source, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("epochs") * F.col("size") + part)
            .drop("_source", "epochs", "cut_key", "cut_share"))


def measure(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``(doc_id, source, size, key)`` per document; size is its number of words."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       mix_key(F.col("doc_id"), seed).alias("key"))


def mix_amounts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes: one row per document.

    Null and empty texts have size 0 and take nothing; a null source is a
    source of its own, sorted last.  An empty table gives no rows.
    """
    measured = stored(measure(docs, seed), "mix-sizes")
    return with_taken(measured, plan_mix(measured, weights, max_epochs))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus itself: documents repeated once per epoch, left out, or cut at the budget.

    Only the document on which a source's budget ends is shortened, to its
    first words with their white space; its ``n_chars`` follows.  Documents
    without a word carry nothing to a mix and are left out.
    """
    plan = plan_mix(stored(measure(docs, seed), "mix-sizes"), weights, max_epochs)
    names = docs.columns
    own = [F.col(f"`{c}`").alias(f"d_{c}") for c in names]
    rows = docs.select(*own, F.col("source"), word_count(F.col("text")).alias("size"),
                       mix_key(F.col("doc_id"), seed).alias("key"))
    taken = with_taken(rows, plan).where(F.col("taken") > 0)
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    last = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(last > 0, F.array(last)).otherwise(F.array().cast("array<int>")))
    each = taken.withColumn("_words", F.explode(copies))
    pieces = F.regexp_extract_all("d_text", F.lit(f"[\\x20\\x09-\\x0D]*+{WORD_CLASS}++"), F.lit(0))
    text = F.when(F.col("_words") == 0, F.col("d_text")).otherwise(
        F.array_join(F.slice(pieces, 1, F.greatest("_words", F.lit(1))), ""))
    out = each.withColumn("d_text", text)
    if "n_chars" in names:
        kind = dict(docs.dtypes)["n_chars"]
        out = out.withColumn("d_n_chars", F.when(F.col("_words") == 0, F.col("d_n_chars"))
                             .otherwise(F.char_length("d_text")).cast(kind))
    return out.select(*[F.col(f"`d_{c}`").alias(c) for c in names])
