import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tonelab.llm.repeats import _RANGE, _judged, remove_repeats


def _expected(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + window] for b in data for i in range(len(b) - window + 1))
    for b in data:
        gone = [False] * len(b)
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(gone)))
        yield len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()


@pytest.mark.parametrize(("seed", "steps"), [(10, (4, 1)), (20, (7, 1)), (12, (1,))])
def test_removes_exactly_the_repeated_windows(spark, seed, steps):
    pick = random.Random(seed)

    def noise(n):
        return "".join(pick.choice("abcdé \n") for _ in range(n))

    base = noise(700)
    texts = [*ODD_TEXTS[:7], "", base, base, "a" * 300]
    for _ in range(30):
        text = noise(pick.randrange(200))
        for _ in range(pick.randrange(3)):
            start = pick.randrange(600)
            text += base[start:start + pick.randrange(20, 300)] + noise(pick.randrange(50))
        texts.append(text)
    found = remove_repeats(documents(spark, texts), lambda kept: [F.sha2(kept, 256)], 40, seed, steps).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(_expected(texts, 40)))


def test_passages_go_from_the_full_length_on(spark):
    pick = random.Random(2)
    words = ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    passages = {size: " ".join(words[at:at + 60])[:size] for at, size in ((0, 399), (100, 400), (200, 401))}
    texts = [f"{'xyz'[i]}{i} <{p}> {i}" for p in passages.values() for i in range(3)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeats(documents(spark, texts)).collect()}
    # The brackets repeat with the passage, which makes every repeated string two bytes longer.
    assert [found[i] for i in range(9)] == [(s + 4 if s else 0, 1 if s else 0) for s in (399, 400, 401) for _ in range(3)]


def test_repeated_rows_and_repeated_ids(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(500))
    rows = documents(spark, [text, text, "x" + text], doc_id=[7, 7, None])
    assert sorted((r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeats(rows).collect()) == [
        (500, 500, b""), (500, 500, b""), (501, 500, b"x")]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0


def test_text_goes_only_if_both_hashes_agree(spark):
    hashes = [(1, 8), (1, 9), (2, 9), (2, 7), (3, 6), (3, 6)]  # core and cover; cover 9 is a collision
    ranges = spark.createDataFrame([(key, 0, 0, 0, 1, *pair) for key, pair in enumerate(hashes)], _RANGE)
    assert {r.key for r in _judged(ranges, "collision").where("repeated").collect()} == {4, 5}
