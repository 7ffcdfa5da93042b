"""Small made-up tables with odd rows for the corpus operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Null, empty, white space only, punctuation only, repeated, accented and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "!!! ...", "one", "one", "Été à la plage", "long " * 30_000, "tab\tand\x0bbreaks\x0c", " no break "]


def documents(spark, texts, **columns):
    """A documents table from texts, or from lists of the other columns."""
    rows = [(columns.get("doc_id", range(len(texts)))[i], text, columns.get("lang", [None] * len(texts))[i],
             columns.get("source", [None] * len(texts))[i], None if text is None else len(text))
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentences(seed, count, words=("blue", "red", "green", "sky", "sea", "sun", "rain", "wind", "tree", "leaf"), size=30):
    pick = random.Random(seed)
    return [" ".join(pick.choice(words) for _ in range(pick.randrange(1, size))) for _ in range(count)]
