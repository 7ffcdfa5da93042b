"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the figures the
rules looked at and one bit per failed rule, so a policy is only a set of bits:
applying another version, or asking what a single rule costs, reads the narrow
ledger and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words per window when looking for repeated passages inside one text.
WINDOW = 5
_SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\x0b\x0c\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
            "n_shouts", "n_stutters")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, upto = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, upto)
            upto = at + WINDOW
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    """The figures of :data:`MEASURES` for one text; all 0 for null."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    letters = sum(map(text.count, "abcdefghijklmnopqrstuvwxyz"))
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines), letters + capitals, capitals,
            text.count("!"), sum(map(eq, words, words[1:])))


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` is an SQL condition over the measures."""

    name: str
    fails: str


#: Bit i of the ledger belongs to rule i; new rules go to the end, so that stored ledgers keep their meaning.
RULES: tuple[Rule, ...] = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("shouting", "2 * n_shouts > n_words OR (n_letters > 100 AND 10 * n_capitals > 6 * n_letters)"),
    Rule("stuttering", "5 * n_stutters > 2 * n_words"),
)

#: Versioned policies: the rules each one enforces.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "v1": ("too_short", "repeated_passages"),
    "v2": ("too_short", "repeated_passages", "symbols", "duplicate_lines", "word_length", "shouting",
           "stuttering"),
}


def mask_of(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def quality_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the measures and ``failures`` (one bit per failed rule) of every document.

    Null and empty texts measure 0 everywhere.  Repeated rows are measured each.
    The texts are read once and never shuffled.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = [measure_text(text.as_py()) for text in batch.column(1)]
            columns = [pa.array(c, pa.int64()) for c in zip(*figures, strict=True)] if figures else [
                pa.array([], pa.int64())] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *MEASURES])

    measured = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules)]
    failures = F.lit(0)
    for bit in bits:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: str, failures: Column | None = None) -> Column:
    """Whether a ledger row passes a policy."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those only it removes.

    ``n_only`` is how many more documents the policy would keep without the
    rule.  The ledger is first counted by its distinct bit patterns, of which
    there are few, so the rest works on those counts.
    """
    enforced = F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy], rules)))
    patterns = ledger.groupBy(enforced.alias("pattern")).count()
    names = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(rules) if r.name in POLICIES[policy]])
    each = patterns.select("pattern", "count", F.inline(names))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"))
