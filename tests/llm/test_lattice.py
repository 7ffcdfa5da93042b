import base64
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import lattice


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "pieces.tiktoken"
    pieces = [bytes([b]) for b in range(256)] + [b" b", b" bl", b"ue", b"re", b"ed", b" red", b"ee", b"tr", b"tree", b"s", b"  "]
    pieces = list(dict.fromkeys(pieces))
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    return str(path)


def _sum_over_segmentations(word, model):
    score = {p: math.exp(s) for p, s in zip(model.pieces, model.scores, strict=True)}

    def rest(i):
        return 1.0 if i == len(word) else sum(score.get(word[i:j], 0.0) * rest(j) for j in range(i + 1, len(word) + 1))

    return math.log(rest(0))


def test_word_score_sums_all_segmentations(vocabulary):
    model = lattice.load_pieces(vocabulary)
    words = [b"blue", b"tree", b"reed", b"", b"\xc3\xa9t\xc3\xa9"]
    assert lattice.word_scores(words, model) == pytest.approx([_sum_over_segmentations(b" " + w, model) for w in words])


def test_long_words_follow_the_same_recursion(vocabulary, monkeypatch):
    model = lattice.load_pieces(vocabulary)
    words, times = [b"treeblue" * 5, b"reed"], np.array([2.0, 3.0])
    together, alone = np.zeros(len(model.pieces)), np.zeros(len(model.pieces))
    scores = lattice.word_scores(words, model, times, together)
    monkeypatch.setattr(lattice, "_SHORT", 0)
    assert lattice.word_scores(words, model, times, alone) == pytest.approx(scores)
    assert alone == pytest.approx(together)


def test_word_model_matches_direct_count(spark, vocabulary):
    texts = [*ODD_TEXTS, *sentences(1, 60)]
    found = lattice.score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0, vocabulary, block_bytes=500).collect()
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 4 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for r in found:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert -math.inf < r.score < 0


def test_familiar_text_scores_higher_than_noise(spark, vocabulary):
    texts = sentences(2, 80) + ["blue tree red sky", "bxue tzee rqd sjy"]
    scores = {r.doc_id: r.score for r in lattice.score_texts(documents(spark, texts), F.col("doc_id") < 80, vocabulary).collect()}
    assert scores[80] > scores[81]


def test_nothing_to_learn_from(spark, vocabulary):
    rows = documents(spark, ["a b", None])
    found = {r.doc_id: r for r in lattice.score_texts(rows, F.lit(False), vocabulary).collect()}
    assert found[0].n_known == found[1].n_known == found[0].train_tokens == 0
    assert found[0].score < found[1].score < 0
    assert lattice.score_texts(rows.limit(0), F.lit(True), vocabulary).count() == 0


def test_ids_of_any_type(spark, vocabulary):
    rows = documents(spark, ["a b", None]).withColumn("doc_id", F.col("doc_id").cast("decimal(9,2)"))
    assert lattice.score_texts(rows, F.lit(True), vocabulary).select("doc_id").dtypes == [("doc_id", "decimal(9,2)")]
    assert lattice.score_texts(rows, F.lit(True), vocabulary).count() == 2
