import datetime as dt

from tests.fixtures import write_tables
from tonelab.operators import analysis
from tonelab.plans.corpus import Corpus
from tonelab.sources.reviews import read_review_files, read_review_lines
from tonelab.tables import REVIEW_FILES_SCHEMA, REVIEW_LINES_SCHEMA

T = dt.datetime(2026, 2, 1)


def test_redeliveries_collapse(spark):
    rows = [
        (1, "train/pos/a b.txt", 1, "pos", "Same text", T, T + dt.timedelta(minutes=5)),
        (2, "train/pos/a b.txt", 1, "pos", "Same text", T, T + dt.timedelta(days=3)),
        (3, "train/pos/a b.txt", 1, "pos", "Same text", T, T + dt.timedelta(minutes=1)),
        (4, "train/neg/c.txt", 1, "neg", "Same text", T, T),
        (5, "train/neg/c.txt", 2, "neg", "   ", T, T),
        (6, "train/other/d.txt", 1, "other", "dropped", T, T),
    ]
    raw = spark.createDataFrame(rows, REVIEW_LINES_SCHEMA)
    got = {r["doc_id"]: r for r in read_review_lines(raw).collect()}
    assert set(got) == {"train/pos/a b.txt#1", "train/neg/c.txt#1", "train/neg/c.txt#2"}
    first = got["train/pos/a b.txt#1"]
    assert first["deliveries"] == 3 and first["first_ingested_at"] == T + dt.timedelta(minutes=1)
    assert first["label"] == 1.0 and got["train/neg/c.txt#1"]["label"] == 0.0
    assert got["train/neg/c.txt#2"]["text"] == "   "
    assert sum(r["deliveries"] for r in got.values()) == 5


def test_review_files_keep_unreadable(spark):
    rows = [("test/x (1)/é.txt", None, None, T), ("test/x/empty.txt", "", 0, T), ("test/x/two.txt", "a\r\nb\n", 5, T)]
    got = {r["doc_id"]: r for r in read_review_files(spark.createDataFrame(rows, REVIEW_FILES_SCHEMA)).collect()}
    assert got["test/x (1)/é.txt"]["unreadable"] and got["test/x (1)/é.txt"]["text"] == ""
    assert not got["test/x/empty.txt"]["unreadable"] and got["test/x/empty.txt"]["n_lines"] == 0
    assert got["test/x/two.txt"]["n_lines"] == 2


def test_every_corpus_has_its_row(spark, tmp_path):
    """Also one without any review: its counts are 0, other figures null."""
    folder = write_tables(spark, str(tmp_path), labelled=[("train/pos/a.txt", 1, "pos", "Good film")])
    corpus = Corpus(spark, folder)
    stats = {r.corpus: r for r in analysis.corpus_statistics(corpus.reviews).collect()}
    assert stats["neg"][1:] == (0, 0, 0, None, None, 0) and stats["pos"].n_tokens == 2
    coverage = {r.corpus: r for r in analysis.stem_table_coverage(corpus.reviews, corpus.stems).collect()}
    assert coverage["neg"][1:] == (0, 0, 0, 0, 0, None, 0) and coverage["pos"].kept == 2
    words = {r.corpus: r.distinct_words for r in analysis.approx_distinct_words(corpus.reviews).collect()}
    assert words["neg"] == 0 and words["pos"] == 2 and set(words) == {"pos", "neg", "test", "all"}
    lengths = {(r.corpus, r.q): r.tokens for r in analysis.approx_review_length_quantiles(corpus.reviews).collect()}
    assert len(lengths) == 9 and lengths["neg", 0.5] is None and lengths["pos", 0.5] == 2


def test_labels_are_read_without_texts(spark, tmp_path):
    corpus = Corpus(spark, write_tables(spark, str(tmp_path)))
    assert "text" not in corpus.labels._jdf.queryExecution().executedPlan().toString()
    assert set(corpus.labels.collect()) == set(corpus.lines.select("doc_id", "label").collect())
