import pytest
from pyspark.sql import functions as F

from tonelab.operators.lexicon import distinct_lexicon, lexicon_mood_tag_counts, prune_stem_table
from tonelab.sources.lexicon import lexicon_rejects, paired_mood_tags, parse_lexicon
from tonelab.tables import LEXICON_ENTRIES_SCHEMA


def _entry(i, text, p="0.75", a="0.25", s="0", ap="0.5", tags=("#joy", "#interest"), pol="positive", inten="0.625"):
    return (i, f"urn:concept:{text}", text, p, a, s, ap, list(tags) if tags is not None else None, pol, inten)


@pytest.mark.parametrize("tags,expected", [
    (["#a"], []), (["#a#b"], ["#a", "#b"]), (["#a", "#b", "#c"], ["#a", "#b"]),
    (["#a", "#b#c", "#d"], ["#a", "#b", "#c", "#d"]), (None, []), ([], []),
])
def test_mood_tags_pair_up(spark, tags, expected):
    df = spark.createDataFrame([(tags,)], "m array<string>")
    assert df.select(paired_mood_tags(F.col("m"))).first()[0] == expected


def test_invalid_entries_are_quarantined(spark):
    rows = [_entry(1, "loved"), _entry(2, "bad", p="n/a"), _entry(3, "meh", pol="neutral"),
            _entry(4, "odd", pol="Positive"), _entry(5, "comma", inten="0,5"), _entry(6, "gap", a=None),
            _entry(7, "space", p=" -1 ", pol="negative"), _entry(8, "trail", pol="positive ")]
    raw = spark.createDataFrame(rows, LEXICON_ENTRIES_SCHEMA)
    valid = {r["text"]: r for r in parse_lexicon(raw).collect()}
    assert set(valid) == {"loved", "space"}
    assert valid["space"]["pleasantness"] == -1.0 and valid["loved"]["mood_tags"] == ["#joy", "#interest"]
    rejects = {r["entry_id"]: (r["field"], r["value"]) for r in lexicon_rejects(raw).collect()}
    assert rejects == {2: ("pleasantness", "n/a"), 3: ("polarity", "neutral"), 4: ("polarity", "Positive"),
                       5: ("intensity", "0,5"), 6: ("attention", None), 8: ("polarity", "positive ")}


def test_distinct_lexicon_and_pruning(spark):
    rows = [_entry(9, "loved", tags=("#joy",)), _entry(3, "loved", p="0.5"), _entry(4, "bad_film", pol="negative")]
    lex = parse_lexicon(spark.createDataFrame(rows, LEXICON_ENTRIES_SCHEMA))
    concepts = {r["text"]: r for r in distinct_lexicon(lex).collect()}
    assert concepts["loved"]["entry_id"] == 3 and concepts["loved"]["copies"] == 2
    counts = {(r["mood_tag"], r["polarity"]): r["n_concepts"] for r in lexicon_mood_tag_counts(distinct_lexicon(lex)).collect()}
    assert counts == {("#joy", "positive"): 1, ("#interest", "positive"): 1, ("#joy", "negative"): 1,
                      ("#interest", "negative"): 1}
    stems = spark.createDataFrame([("loved", "love"), ("love", "love"), ("bad", "bad")], "word string, stem string")
    assert [tuple(r) for r in prune_stem_table(stems, lex).collect()] == [("loved", "love")]
