import random

import pytest
import xxhash

from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import simhash


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(prints))]


def test_fingerprints_and_groups_match_direct_comparison(spark):
    texts = ODD_TEXTS + sentences(3, 150, size=6) + sentences(3, 20, size=6)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == _components(prints, 2)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("key_limit", [3, 64])
def test_links_connect_all_near_fingerprints(spark, distance, key_limit):
    pick = random.Random(distance)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:12]:
        for _ in range(12):  # chains and clouds around one fingerprint
            start ^= 1 << pick.randrange(64) if pick.random() < 0.5 else (1 << pick.randrange(64)) | (1 << pick.randrange(64))
            prints.add(start)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.fingerprint_links(rows, distance, key_limit).collect()
    place = {p: i for i, p in enumerate(signed)}
    assert all((prints[place[r.a]] ^ prints[place[r.b]]).bit_count() <= distance for r in links)
    joined = list(range(len(prints)))
    for _ in prints:
        for r in links:
            a, b = place[r.a], place[r.b]
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == _components(prints, distance)


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e", "A b c d e", None, "", "something else entirely here", "something else entirely here"]
    rows = documents(spark, texts, doc_id=[5, 3, 9, 8, None, 2])
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 8]
    assert simhash.drop_near_duplicates(rows.limit(0)).count() == 0
