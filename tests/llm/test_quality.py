import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import quality

TEXTS = [*ODD_TEXTS, *sentences(7, 60, ("a", "b", "#", "c|d"), 40), *sentences(8, 40, size=60),
         "same line here\n" * 6, "BUY NOW " * 20, "one two three four five six\n" * 2]


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_match_direct_count(spark):
    rows = quality.quality_ledger(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(TEXTS[r.doc_id])
        assert bool(r.failures & 1) == (r.n_words < 10)
        assert bool(r.failures & 2) == (100 * r.n_repeat_words > 20 * r.n_words)


def test_policies_read_the_bits(spark):
    ledger = quality.quality_ledger(documents(spark, TEXTS)).withColumn("kept", quality.passes("v2"))
    for r in ledger.collect():
        assert r.kept == (r.failures & quality.mask_of(quality.POLICIES["v2"]) == 0)


def test_ablation_matches_switching_a_rule_off(spark):
    ledger = quality.quality_ledger(documents(spark, TEXTS))
    failures = [r.failures for r in ledger.collect()]
    everything = quality.mask_of(quality.POLICIES["v2"])
    kept = sum(not f & everything for f in failures)
    found = {r.rule: r for r in quality.ablations(ledger, "v2").collect()}
    for name in quality.POLICIES["v2"]:
        bit = quality.mask_of([name])
        n_failed, n_only = (found[name].n_failed, found[name].n_only) if name in found else (0, 0)
        assert n_failed == sum(bool(f & bit) for f in failures)
        assert n_only == sum(not f & (everything ^ bit) for f in failures) - kept


def test_empty_table(spark):
    ledger = quality.quality_ledger(documents(spark, ["a"]).limit(0))
    assert ledger.count() == 0 and ledger.where(F.col("failures") > 0).count() == 0
