from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import decontamination


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_finds_every_contained_item(spark):
    items = [None, "", "too short here", *sentences(21, 40, size=40), "a b c d e"]
    filler = sentences(22, 60, size=200)
    texts = [*ODD_TEXTS]
    for i, text in enumerate(filler):
        item = (items[3 + i % 40] or "").split()
        if i % 3 == 1:
            item[len(item) // 2:len(item) // 2 + 1] = ["changed"]
        texts.append(f"{text} {' '.join(item).upper() if i % 2 else ' '.join(item)}\n{filler[-i]}")
    expected = {}
    for d, text in enumerate(texts):
        own = _shingles(text)
        for i, item in enumerate(items):
            share = len(_shingles(item) & own) / len(_shingles(item)) if _shingles(item) else 0
            if share >= 0.8:
                expected[d, i] = share
    for block in (1 << 24, 500):  # in one block, and in several
        found = decontamination.find_leaks(documents(spark, texts), _items(spark, items), block_bytes=block).collect()
        assert {(r.doc_id, r.item_id): r.containment for r in found} == expected
    assert len(expected) > 30


def test_leaking_documents_go_and_others_stay(spark):
    item = "the quick brown fox jumps over the lazy dog"
    rows = documents(spark, [f"well {item} again", None, "", "clean text of some words only", item, item], doc_id=[1, 2, None, 4, 5, 5])
    kept = decontamination.drop_leaking(rows, _items(spark, [item]))
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {2, None, 4} and kept.count() == 3
    assert decontamination.drop_leaking(rows, _items(spark, [None])).count() == 6
    assert decontamination.drop_leaking(rows.limit(0), _items(spark, [item])).count() == 0


def test_copies_of_an_item_do_not_enlarge_a_block(spark, monkeypatch):
    sketch, blocks = decontamination._sketch, []

    def measured(rows, *args):
        blocks.append(sum(len(r.text) for r in rows))
        return sketch(rows, *args)

    monkeypatch.setattr(decontamination, "_sketch", measured)
    item = "the quick brown fox jumps over the lazy dog"
    found = decontamination.find_leaks(documents(spark, ["clean", f"well {item}"]), _items(spark, [item] * 50), block_bytes=100)
    assert sorted(tuple(r) for r in found.collect()) == [(1, i, 1.0) for i in range(50)]
    assert max(blocks) <= 100
