"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
hashed byte n-grams says which of the two sides a text is on; the language
whose codeword loses least against all of these margins wins.  Wrong single
bits are corrected by the distance between codewords, and a text about as near
to two codewords is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.llm import kernels

UNKNOWN = "und"
#: Hashed n-gram features per text.
BUCKETS = 2048
#: Labelled texts the classifiers are fitted on, at most about so many, shared evenly by the languages.
TRAINING_TEXTS = 2000
#: Scores below this are flagged as ambiguous.
AMBIGUOUS = 0.6

#: Scores below this mean that a text is in no language of the model.
MIN_SCORE = 0.3

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 or -1) and one weight column per bit; the last weight row is the bias."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One +-1 codeword per language: all distinct splits for up to 5 languages, else the best of random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
        return np.where(bits == 1, 1.0, -1.0)
    length = 10 * int(np.ceil(np.log2(languages)))
    random = np.random.default_rng(seed)
    best, apart = None, -1
    for _ in range(50):
        code = random.choice([-1.0, 1.0], (languages, length))
        least = int(((length - code @ code.T) / 2 + length * np.eye(languages)).min())
        if least > apart and (np.abs(code.sum(0)) < languages).all():
            best, apart = code, least
    return best


def features(column: pa.Array) -> np.ndarray:
    """Unit-length rows of square-rooted counts of hashed 2- and 3-byte n-grams, ASCII case folded, plus a bias."""
    rows = np.zeros((len(column), BUCKETS + 1), np.float32)
    for first, data, offsets in kernels.text_slices(column):
        low = kernels.lower_ascii(data).astype(np.uint32)
        if len(low) < 2:
            continue
        twos = low[:-1] * np.uint32(256) + low[1:]
        threes = twos[:-1] * np.uint32(256) + low[2:]
        shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
        twos = ((twos + np.uint32(1)) * np.uint32(2654435761)) >> shift
        threes = ((threes + np.uint32(1 << 25)) * np.uint32(2654435761)) >> shift
        for i in range(len(offsets) - 1):
            start, end = offsets[i], offsets[i + 1]
            if end - start > 1:
                seen = np.bincount(twos[start:end - 1], minlength=BUCKETS)
                if end - start > 2:
                    seen = seen + np.bincount(threes[start:end - 2], minlength=BUCKETS)
                rows[first + i, :BUCKETS] = np.sqrt(seen / seen.sum())
    rows[:, BUCKETS] = 1
    return rows


def _fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 8.0, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression for all bits at once by gradient steps with momentum."""
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        margin = np.clip(y * (x @ (weights + 0.9 * speed)), -30, 30)
        slope = -(x.T @ (y / (1 + np.exp(margin)))) / len(x) + decay * weights
        speed = 0.9 * speed - rate / 10 * slope
        weights = weights + speed
    return weights


def train(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit the bit classifiers on ``text`` and ``lang``; rows without either are left out.

    The sample takes about ``max_texts / languages`` different texts of every
    language, chosen by a hash of the text, and every text of rarer languages.
    Only their feature vectors reach the driver.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text", F.lit(3)).alias("place"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "place").distinct().groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    code = codewords(len(languages))
    if not languages:
        return LanguageModel((), code, np.zeros((BUCKETS + 1, 1), np.float32))
    share = max(1, max_texts // len(languages))
    chance = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(share / n)) for lang, n in counts.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [row.astype(np.float16).tobytes() for row in features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], names=["lang", "x"])

    sample = (rows.where(F.col("place") / F.lit(float(2 ** 64)) + 0.5 < chance).dropDuplicates(["lang", "place"])
              .select("lang", "text").mapInArrow(run, "lang string, x binary").collect())
    x = np.array([np.frombuffer(r.x, np.float16) for r in sample], np.float32)
    place_of = {lang: i for i, lang in enumerate(languages)}
    y = code[[place_of[r.lang] for r in sample]].astype(np.float32)
    return LanguageModel(languages, code, _fit_bits(x, y))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the codeword with the least logistic loss for each row of margins, and its share (0 to 1)."""
    loss = np.stack([np.logaddexp(0, -margins * word).sum(1) for word in model.codewords], 1)
    weight = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / weight.sum(1)


def _identified(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """``(row, lang_pred, score, ambiguous, has_letters)`` from ``(row, text)``."""
    schema = rows.select("row").schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("ambiguous", "boolean"), ("has_letters", "boolean")):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(1)
            letters = np.array([t.is_valid and _LETTER.search(t.as_py()) is not None for t in texts])
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if model.languages:
                for at in range(0, len(texts), 512):
                    best[at:at + 512], score[at:at + 512] = decode(model, features(texts.slice(at, 512)) @ model.weights)
            known = letters & bool(model.languages)
            labels = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels, pa.string()), pa.array(score),
                                              pa.array(score < AMBIGUOUS), pa.array(letters)], names=schema.names)

    return rows.select("row", "text").mapInArrow(run, schema)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous, has_letters)``: the language of every whole text, from the text alone.

    ``score`` lies between 0 and 1.  A null text and one without any letter is
    ``und`` with score 0; so is every text if the model has learned no language.
    Repeated rows each get a row.
    """
    return _identified(docs.select(F.col("doc_id").alias("row"), "text"), model).withColumnRenamed("row", "doc_id")


def drop_unidentified(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """Keep documents that are written in a language of the model; the others go.

    Those are null texts, texts without a letter, and texts whose nearest
    codeword scores below ``min_score``, such as tables and random strings.  The
    documents' columns stay as they are, whatever their names.
    """
    rows = docs.select(F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("row"), "text")
    return _identified(rows, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")
