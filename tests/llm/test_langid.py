import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from tonelab.llm import langid

# Syllables of made-up languages.
SYLLABLES = {"aa": "ka to mi ru se", "bb": "sch ung ein auf ver", "cc": "eau ois ement que ier", "dd": "ción ado ñe illa os"}


def _texts(seed, count, languages=tuple(SYLLABLES)):
    pick = random.Random(seed)
    for i in range(count):
        own = SYLLABLES[languages[i % len(languages)]].split()
        yield languages[i % len(languages)], " ".join("".join(pick.choice(own) for _ in range(pick.randrange(1, 4))) for _ in range(12))


def test_held_out_accuracy(spark):
    lang, texts = zip(*_texts(1, 400), strict=True)
    model = langid.train(documents(spark, texts, lang=lang))
    lang, texts = zip(*_texts(2, 200), strict=True)
    found = langid.identify(documents(spark, texts), model).collect()
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_are_unknown(spark):
    lang, texts = zip(*_texts(1, 80), strict=True)
    rows = documents(spark, [*texts, None], lang=[*lang, "aa"])
    model = langid.train(rows)
    found = {r.doc_id: r for r in langid.identify(documents(spark, ODD_TEXTS), model).collect()}
    letters = {i for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")}
    assert {i for i, r in found.items() if r.lang_pred != langid.UNKNOWN} == letters
    assert all(found[i].score == 0 for i in found if i not in letters)
    kept = langid.drop_unidentified(documents(spark, ODD_TEXTS), model)
    assert {r.doc_id for r in kept.collect()} == letters & {i for i, r in found.items() if r.score >= langid.MIN_SCORE}
    assert langid.drop_unidentified(documents(spark, ODD_TEXTS), model, 1.1).isEmpty()


def test_sample_ignores_how_often_a_text_repeats(spark):
    lang, texts = zip(*_texts(3, 200), strict=True)
    rows = documents(spark, [*texts, *[texts[0]] * 2000], lang=[*lang, *[lang[0]] * 2000])
    found = langid.identify(documents(spark, texts), langid.train(rows)).collect()
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in found]) > 0.97


def test_one_language_none_and_many(spark):
    one = langid.train(documents(spark, ["some text"], lang=["aa"]))
    assert langid.identify(documents(spark, ["x"]), one).first().lang_pred == "aa"
    none = langid.train(documents(spark, ["some text"]))
    assert langid.identify(documents(spark, ["x"]), none).first().lang_pred == langid.UNKNOWN
    for n in (2, 5, 6, 40):
        code = langid.codewords(n)
        assert len({tuple(word) for word in code}) == n


def test_a_wrong_bit_is_corrected():
    code = langid.codewords(5)
    margins = code * 2.0
    margins[:, 3] *= -0.5
    model = langid.LanguageModel(tuple("abcde"), code, np.zeros((1, code.shape[1])))
    assert langid.decode(model, margins)[0].tolist() == [0, 1, 2, 3, 4]
