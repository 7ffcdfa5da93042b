"""Model comparison operators checked against brute-force Python on small hand-built rows."""

import os

from tonelab.operators.evaluation import LENGTH_BAND_EDGES, accuracy_by_length, agreement
from tonelab.operators.lexicon import lexicon_polarity_of_stems
from tonelab.sources.lexicon import parse_lexicon
from tonelab.tables import LEXICON_ENTRIES_SCHEMA

MODELS = ["naive_bayes", "svm_sgd", "logistic_regression"]


def test_agreement_matches_brute_force(spark):
    labels = {
        "a.txt": {"naive_bayes": 1.0, "svm_sgd": 1.0, "logistic_regression": 0.0},
        "b.txt": {"naive_bayes": 0.0, "svm_sgd": 0.0, "logistic_regression": 0.0},
        "c.txt": {"naive_bayes": 1.0, "svm_sgd": 0.0, "logistic_regression": 1.0},
        "d.txt": {"naive_bayes": 1.0},                       # only one model labelled it
        "e.txt": {"svm_sgd": 0.0, "logistic_regression": 0.0},
    }
    rows = [(m, d, p) for d, per in labels.items() for m, p in per.items()]
    got = [tuple(r) for r in agreement(spark.createDataFrame(rows, "model string, doc_id string, prediction double"),
                                       MODELS).collect()]
    want = []
    for i, a in enumerate(MODELS):
        for b in MODELS[i + 1:]:
            both = [d for d, per in labels.items() if a in per and b in per]
            alike = sum(labels[d][a] == labels[d][b] for d in both)
            want.append((a, b, len(both), alike, alike / len(both)))
    assert got == want


def test_agreement_over_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "model string, doc_id string, prediction double")
    rows = agreement(empty, MODELS[:2]).collect()
    assert [tuple(r) for r in rows] == [("naive_bayes", "svm_sgd", 0, 0, None)]


def test_accuracy_by_length_matches_brute_force(spark):
    lengths = {"d0": 0, "d1": 9, "d2": 10, "d3": 24, "d4": 25, "d5": 799, "d6": 800, "d7": 5000}
    preds = [("svm_sgd", d, 1.0, 1.0 if n % 2 == 0 else 0.0) for d, n in lengths.items()]
    preds += [("naive_bayes", d, 0.0, 0.0) for d in ("d0", "d6")]
    got = {(r["model"], r["band_low"]): (r["band_high"], r["correct"], r["total"], r["accuracy"])
           for r in accuracy_by_length(
               spark.createDataFrame(preds, "model string, doc_id string, label double, prediction double"),
               spark.createDataFrame(list(lengths.items()), "doc_id string, n_tokens bigint"),
               ["svm_sgd", "naive_bayes"]).collect()}
    highs = list(LENGTH_BAND_EDGES[1:]) + [None]
    for model in ("svm_sgd", "naive_bayes"):
        for lo, hi in zip(LENGTH_BAND_EDGES, highs):
            inside = [p for p in preds if p[0] == model and lengths[p[1]] >= lo and (hi is None or lengths[p[1]] < hi)]
            correct = sum(p[2] == p[3] for p in inside)
            want = (hi, correct, len(inside), correct / len(inside) if inside else None)
            assert got[(model, lo)] == want


def _entry(i, text, pol, inten):
    return (i, f"urn:concept:{text}", text, "0.5", "0", "0", "0", ["#joy", "#interest"], pol, inten)


def test_lexicon_polarity_of_stems(spark):
    lexicon = parse_lexicon(spark.createDataFrame([
        _entry(1, "loved", "positive", "0.8"),
        _entry(2, "loving", "positive", "0.4"),
        _entry(3, "lovely", "negative", "-0.2"),
        _entry(4, "loved", "negative", "-0.9"),      # repeated concept: entry 1 is the one kept
        _entry(5, "awful", "negative", "-0.6"),
        _entry(6, "gone", "negative", "-0.1"),       # its stem is the discard sentinel
    ], LEXICON_ENTRIES_SCHEMA))
    stems = spark.createDataFrame([("loved", "love"), ("loving", "love"), ("lovely", "love"),
                                   ("awful", "aw"), ("gone", "NULL"), ("table", "tabl")], "word string, stem string")
    got = {r["stem"]: (r["n_concepts"], r["n_positive"], r["n_negative"],
                       round(r["mean_polarity"], 9), round(r["mean_intensity"], 6))
           for r in lexicon_polarity_of_stems(stems, lexicon).collect()}
    assert got == {"love": (3, 2, 1, round(1 / 3, 9), round((0.8 + 0.4 - 0.2) / 3, 6)),
                   "aw": (1, 0, 1, -1.0, -0.6)}


def test_length_bands_cover_every_held_out_review(spark, data_dir):
    from tonelab.plans.corpus import Corpus
    from tonelab.plans.evaluate import review_length_accuracy

    corpus = Corpus(spark, os.path.join(data_dir, "sf0.001"))
    rows = review_length_accuracy(corpus, max_steps=20).collect()
    per_model = {}
    for r in rows:
        per_model.setdefault(r["model"], 0)
        per_model[r["model"]] += r["total"]
    from tonelab.operators.split import with_part
    test_rows = with_part(corpus.lines.select("doc_id", "label"), 11, 0.6).where("part = 'test'").count()
    assert per_model == {m: test_rows for m in ("logistic_regression", "naive_bayes", "svm_sgd", "vote")}
