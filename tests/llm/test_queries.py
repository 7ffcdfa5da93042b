"""Every corpus query over one small folder, held against plain Python."""

import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm import test_filter_audit, test_pii, test_quality, test_repeats, test_url_rules
from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import lattice, queries

FRENCH = ("le", "ciel", "est", "bleu", "et", "la", "mer", "aussi", "dans", "nous")
ITEM = "the quick brown fox jumps over nine lazy dogs near the old river bank"
PASSAGE = " ".join(f"p{i * i % 97}q{i}" for i in range(80))
TEXTS = [*ODD_TEXTS, *sentences(3, 60), *sentences(4, 60, FRENCH), f"so {ITEM} ends", f"A {PASSAGE} b", f"c {PASSAGE} D $",
         # Made up for the test.
         "write to ann@example.org or 10.0.0.1 or 4111 1111 1111 1111, call +49 (30) 1234-567"]
LANGS = [None] * len(ODD_TEXTS) + ["en"] * 60 + ["fr"] * 60 + ["en"] * 4
SOURCES = [("web", "books", None, "news", "web", "web")[i % 6] for i in range(len(TEXTS))]
PAGES = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\nWARC/1.0\r\n", "<p>one</p>", None]


def _held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    # A language that only held-out documents have can't be learned.
    langs = ["xx" if lang and _held_out(i, 5) else lang for i, lang in enumerate(LANGS)]
    tables = {
        "documents": documents(spark, TEXTS, lang=langs, source=SOURCES),
        "benchmark": spark.createDataFrame([(1, ITEM), (2, None), (3, "words that no document has at all")], "item_id long, text string"),
        "labels": spark.createDataFrame([(i, int(i % 4 == 0), int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)], test_filter_audit.LABELS),
        "pages": spark.createDataFrame([(i, test_url_rules.URLS[i + 3], html) for i, html in enumerate(PAGES)],
                                       "page_id long, url string, html string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def _by_id(rows, key="doc_id", expected=len(TEXTS)):
    found = {r[key]: r for r in rows.collect()}
    assert sorted(found) == list(range(expected)) and rows.count() == expected
    return found


def _targets(sizes):
    """Shares of all words by the weights 1, 2, 3 in turn, what exceeds three times a source shared anew."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, fixed = dict(weight), {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in left if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        for s in above:
            fixed[s] = 3 * sizes[s]
            del left[s]


def test_mix_sources(spark, folder):
    found = _by_id(queries.mix_sources(spark, folder))
    sizes, taken = Counter(), Counter()
    for i, r in found.items():
        assert r["size"] == len((TEXTS[i] or "").encode().split()) and 0 <= r.taken <= 3 * r["size"]
        sizes[SOURCES[i]] += r["size"]
        taken[SOURCES[i]] += r.taken
    targets = _targets(sizes)
    for i, r in found.items():
        assert r.source_size == sizes[SOURCES[i]] and r.target == pytest.approx(targets[SOURCES[i]])
    assert taken == {s: round(t) for s, t in targets.items()}


def test_quality_rules(spark, folder):
    for i, r in _by_id(queries.quality_rules(spark, folder)).items():
        measures = test_quality._measures(TEXTS[i])
        assert tuple(r)[1:6] == measures
        assert r.base_failed == (measures[0] < 10 or 100 * measures[4] > 20 * measures[0])
        assert not (r.base_failed and r.kept)


def test_archive_pages(spark, folder):
    last = {html or "": i for i, html in enumerate(PAGES)}
    for i, r in _by_id(queries.archive_pages(spark, folder), "page_id", len(PAGES)).items():
        payload = (PAGES[i] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = last[PAGES[i] or ""]
        assert tuple(r)[1:5] == (len(payload), digest, *(("response", None) if first == i else ("revisit", first)))


def test_personal_data(spark, folder):
    found = _by_id(queries.personal_data(spark, folder))
    for i, r in found.items():
        certain = test_pii._certain(TEXTS[i])
        kinds = Counter(kind for _, _, kind, _ in certain)
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in certain]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(","))
    assert found[len(TEXTS) - 1].n_card == 1


def test_shard_documents(spark, folder):
    slots = defaultdict(list)
    for i, r in _by_id(queries.shard_documents(spark, folder)).items():
        data = (TEXTS[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_benchmark_leaks(spark, folder):
    leaks = queries.benchmark_leaks(spark, folder).collect()
    assert [(r.doc_id, r.item_id) for r in leaks] == [(TEXTS.index(f"so {ITEM} ends"), 1)]


def _segmentations(word, score):
    """Every way to cut a word into pieces, as ``(probability, pieces)``."""
    if not word:
        yield 1.0, ()
    for size in range(1, len(word) + 1):
        if word[:size] in score:
            for chance, rest in _segmentations(word[size:], score):
                yield score[word[:size]] * chance, (word[:size], *rest)


def test_text_scores(spark, folder, tmp_path, monkeypatch):
    pieces = [bytes([b]) for b in range(256)] + [b" b", b" bl", b"ue", b"re", b"ed", b" red", b"ee", b"tr", b"tree", b"ng"]
    path = tmp_path / lattice.VOCABULARY_FILE
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    weight = {p: 1 / (rank + 10) for rank, p in enumerate(pieces)}
    score = {p: w / sum(weight.values()) for p, w in weight.items()}

    tokens = [(t or "").encode().lower().split() for t in TEXTS]
    learned = [words for i, words in enumerate(tokens) if not _held_out(i, 10)]
    counts, ends = Counter(w for words in learned for w in words), len(learned)
    used = {p: lattice.PRIOR_PIECES * s for p, s in score.items()}
    for word, times in counts.items():
        ways = list(_segmentations(b" " + word, score))
        for share, cut in ways:
            for piece in cut:
                used[piece] += times * share / sum(c for c, _ in ways)
    total = sum(used.values()) + ends + 1
    model = {p: u / total for p, u in used.items()}
    n, new = sum(counts.values()) + ends, len(counts) + 1

    def chance(times, unseen):
        return math.log10((times + new * unseen) / (n + new))

    own = {w: chance(counts[w], sum(c for c, _ in _segmentations(b" " + w, model))) for w in {w for words in tokens for w in words}}
    for i, r in _by_id(queries.text_scores(spark, folder)).items():
        base = [math.log10((c + 0.1) / (n + 0.1 * (new + 1))) for c in [*(counts[w] for w in tokens[i]), ends]]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (_held_out(i, 10), len(tokens[i]) + 1, n)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[i]) + 1
        assert r.base_score == pytest.approx(sum(base))
        assert r.score == pytest.approx(sum(own[w] for w in tokens[i]) + chance(ends, (ends + 1) / total))


def test_languages(spark, folder):
    found = _by_id(queries.languages(spark, folder))
    for i, r in found.items():
        assert r.held_out == _held_out(i, 5) and 0 <= r.score <= 1
        letters = any(c.isalpha() for c in TEXTS[i] or "")
        assert r.lang_pred in ("en", "fr") if letters else r.lang_pred == "und"
    long = [i for i, t in enumerate(TEXTS) if LANGS[i] and len(t) > 40]
    assert sum(found[i].lang_pred == LANGS[i] for i in long) > 0.95 * len(long)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder):
    prints = [_fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        now = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if now == group:
            break
        group = now
    found = _by_id(queries.near_duplicate_groups(spark, folder))
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(TEXTS))] == [
        (f"{p:016x}", g) for p, g in zip(prints, group, strict=True)]


def test_repeated_passages(spark, folder):
    texts = [t if t is None or len(t) < 10_000 else "" for t in TEXTS]  # the direct count is too slow for the longest
    expected = dict(enumerate(test_repeats._expected(texts, 400)))
    endless = next(i for i, t in enumerate(TEXTS) if t and len(t) > 10_000)  # repeats itself throughout
    expected[endless] = (len(TEXTS[endless]), len(TEXTS[endless]), 1, hashlib.sha256(b"").hexdigest())
    assert {i: tuple(r)[1:] for i, r in _by_id(queries.repeated_passages(spark, folder)).items()} == expected
    assert expected[TEXTS.index(f"A {PASSAGE} b")][1] > 400


def test_judge_pages(spark, folder):
    for i, r in _by_id(queries.judge_pages(spark, folder), "page_id", len(PAGES)).items():
        assert tuple(r)[1:] == test_url_rules._expected(test_url_rules.URLS[i + 3], test_url_rules.RULES)


def test_filter_interactions(spark, folder):
    langs = ["xx" if lang and _held_out(i, 5) else lang or "" for i, lang in enumerate(LANGS)]
    good, toxic = ([i % 2 == 0 and i % n == 0 for i in range(len(TEXTS))] for n in (4, 3))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    assert found == test_filter_audit._audit(langs, test_filter_audit._failed(list(enumerate(TEXTS))), good, toxic)
