import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import mixing


def _targets(sizes, weights=(1, 2, 3), epochs=3):
    """Share by weight; cut at the cap; share the excess again until no source is above its cap."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    done, left = {}, float(sum(sizes.values()))
    while True:
        free = {s: w for s, w in weight.items() if s not in done}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in share if share[s] > epochs * sizes[s]]
        if not over:
            return done | share
        for s in over:
            done[s] = epochs * sizes[s]
            left -= done[s]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [*ODD_TEXTS, *sentences(5, 300)]
    source = ["big" if i % 3 == 0 else "tiny" if i % 50 == 7 else None if i % 5 == 0 else f"s{i % 4}" for i in range(len(texts))]
    return texts, source, documents(spark, texts, source=source)


def test_amounts_follow_targets(corpus):
    texts, source, rows = corpus
    found = {r.doc_id: r for r in mixing.mix_amounts(rows).collect()}
    sizes = {s: 0 for s in source}
    for text, s in zip(texts, source, strict=True):
        sizes[s] += len((text or "").encode().split())
    targets = _targets(sizes)
    taken = {s: 0 for s in source}
    for i, text in enumerate(texts):
        r = found[i]
        assert r.size == len((text or "").encode().split()) and r.source_size == sizes[source[i]]
        assert r.target == pytest.approx(targets[source[i]]) and 0 <= r.taken <= 3 * r.size
        taken[source[i]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in taken)


def test_reruns_agree_whatever_the_order(corpus):
    rows = corpus[2]
    first = {r.doc_id: r.taken for r in mixing.mix_amounts(rows).collect()}
    assert first == {r.doc_id: r.taken for r in mixing.mix_amounts(rows.orderBy(F.desc("doc_id")).repartition(5)).collect()}


def test_mixed_documents_carry_the_planned_words(corpus):
    rows = corpus[2]
    planned = {r.doc_id: r.taken for r in mixing.mix_amounts(rows).collect() if r.taken}
    mixed = mixing.mix_documents(rows)
    assert mixed.columns == rows.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.encode().split())
        assert r.n_chars == len(r.text)
    assert words == planned


def test_repeated_ids_null_ids_and_empty_tables(spark):
    rows = documents(spark, ["a b c", "a b c", "d", None], doc_id=[1, 1, None, None], source=["x", "x", "y", None])
    found = mixing.mix_amounts(rows).collect()
    assert len(found) == 4 and len({r.taken for r in found if r.doc_id == 1}) == 1
    assert mixing.mix_amounts(rows.limit(0)).count() == mixing.mix_documents(rows.limit(0)).count() == 0
    assert mixing.mix_amounts(documents(spark, [None, ""])).agg(F.sum("taken")).first()[0] == 0
