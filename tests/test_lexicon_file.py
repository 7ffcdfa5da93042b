"""Reading the lexicon from an RDF/XML file."""

import os

from tonelab.plans import jobs

#: A made-up lexicon file with odd white space, orders, entities and faults.
LEXICON = """<?xml version="1.0" encoding="UTF-8"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#">
  <rdf:Description rdf:about="urn:concept:a_b">
    <text> a_b </text><pleasantness> 0.5 </pleasantness><attention>-1</attention><sensitivity>0</sensitivity><aptitude>.25</aptitude>
    <moodtag>#joy</moodtag><moodtag>#fear#anger</moodtag><polarity>positive</polarity><intensity>1</intensity>
  </rdf:Description>
  <rdf:Description rdf:about="urn:concept:&lt;&amp;&gt;">
    <intensity>1</intensity><polarity>negative</polarity><moodtag>#joy</moodtag><text>&lt;&amp;&gt;</text><aptitude>1</aptitude>
    <sensitivity>1</sensitivity><moodtag>#anger</moodtag><attention>1</attention><pleasantness>1</pleasantness>
  </rdf:Description>
  <rdf:Description rdf:about="urn:concept:bad"><text>bad</text><pleasantness>0,5</pleasantness><polarity>positive</polarity></rdf:Description>
  <rdf:Description rdf:about="urn:concept:none"><text>none</text><pleasantness>1</pleasantness><attention>1</attention>
    <sensitivity>1</sensitivity><aptitude>1</aptitude><intensity>1</intensity></rdf:Description>
  <rdf:Description rdf:about="urn:concept:broken"><text>oops</pleasantness></rdf:Description>
</rdf:RDF>
"""


def test_entries_and_quarantine(spark, tmp_path):
    path, out = tmp_path / "lexicon.xml", str(tmp_path / "out")
    path.write_text(LEXICON, encoding="utf-8")
    rows = {r.text: tuple(r)[1:] for r in jobs.read_lexicon_file(spark, str(path), out).collect()}
    assert rows == {" a_b ": (0.5, -1.0, 0.0, 0.25, ["#joy", "#fear"], "positive", 1.0),
                    "<&>": (1.0, 1.0, 1.0, 1.0, ["#joy", "#anger"], "negative", 1.0)}
    rejects = spark.read.parquet(os.path.join(out, "quarantine", "lexicon_entries")).collect()
    assert {(r.about, r.field, r.value) for r in rejects} == {
        ("urn:concept:bad", "pleasantness", "0,5"), ("urn:concept:none", "polarity", None)}
    (broken,) = spark.read.parquet(os.path.join(out, "quarantine", "broken_entries")).collect()
    assert "oops" in broken.broken
