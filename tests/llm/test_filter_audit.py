from itertools import permutations

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def _words(text):
    return "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ")


def _failed(rows):
    """Failed filters of ``(doc_id, text)`` rows, as letters."""
    found = []
    for key, text in rows:
        text = text or ""
        words = [w for w in _words(text) if w]
        flags = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t in rows)}
        found.append({f for f, fails in flags.items() if fails})
    return found


def _audit(parts, failed, good, toxic):
    rows = {}
    for part in set(parts):
        docs = [(f, g, t) for p, f, g, t in zip(parts, failed, good, toxic, strict=True) if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                shapley[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in d[0] for d in docs) - len(gone), sum(d[0] == {letter} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def _rows():
    varied = [" ".join(f"w{i * j % 307}" for j in range(230)) for i in range(1, 6)]
    texts = ODD_TEXTS + sentences(1, 12, size=500) + varied + [varied[0], varied[0] + " #", varied[1].upper(), "é" * 33 + "A", "é" * 32 + "A"]
    ids = [*range(len(texts) - 2), None, 0]
    langs = [("en", "de", None, "")[i % 4] for i in range(len(texts))]
    return texts, ids, langs


def test_audit_matches_filtering_in_every_order(spark):
    texts, ids, langs = _rows()
    docs = documents(spark, texts, doc_id=ids, lang=langs).withColumn("failed", F.lit("x")).withColumn("digest", F.lit(1))
    marks = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, len(texts), 2)]
    labels = spark.createDataFrame([(i, int(g), int(t)) for i, g, t in marks] + [(2, None, 1), (None, 1, 1)], LABELS)
    good = {i for i, g, _ in marks if g}
    toxic = {i for i, _, t in marks if t} | {2}
    outcomes = filter_audit.filter_outcomes(docs)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.replay_orders(outcomes, labels).collect()}
    assert found == _audit([x or "" for x in langs], _failed(list(zip(ids, texts, strict=True))),
                           [i in good for i in ids], [i in toxic for i in ids])


def test_dictionary_gives_every_word_its_own_code(spark):
    docs = documents(spark, [*ODD_TEXTS, "a b c d e f", "f g h i j"])
    _, words, seed = filter_audit.encode_corpus(docs, bits=9)
    rows = words.collect()
    assert sorted(bytes(r.word).decode() for r in rows) == sorted({w for r in docs.collect() for w in _words(r.text) if w})
    assert len({r.code for r in rows}) == len(rows)
    code = {bytes(r.word): r.code for r in rows}
    (shard,) = filter_audit.matrix_shards([b"a b a", b"", b"c\tb"], filter_audit.Encoder(seed, 9))
    assert shard.row_sums().tolist() == [3, 0, 2] and shard.nonzeros().tolist() == [2, 0, 2]
    entries = list(zip(shard.codes.tolist(), shard.counts.tolist(), strict=True))
    assert entries == sorted([(code[b"a"], 2), (code[b"b"], 1)]) + sorted([(code[b"b"], 1), (code[b"c"], 1)])


def test_codes_survive_a_full_memory(monkeypatch):
    monkeypatch.setattr(filter_audit, "KNOWN_WORDS", 3)
    encoder = filter_audit.Encoder(0, 64)
    texts = [b"a b c d", b"a e", b"f a b", b"c d"]
    shards, new = [], {}
    for text in texts:
        shards += filter_audit.matrix_shards([text], encoder)
        new |= encoder.take_new()
    fresh = filter_audit.Encoder(0, 64)
    assert [s.codes.tolist() for s in shards] == [sorted(fresh[w] for w in t.split()) for t in texts]
    assert new == fresh


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    outcomes = filter_audit.filter_outcomes(docs)
    assert filter_audit.replay_orders(outcomes, spark.createDataFrame([], LABELS)).count() == 0
