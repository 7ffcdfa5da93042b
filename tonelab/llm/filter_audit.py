"""How corpus filters interact: what each removes alone, after others, and in every order.

Words are encoded by one dictionary for the whole corpus, and documents become
rows of a sparse document-term matrix, built shard by shard in CSR form.  A
row's sum is the document's number of words and its number of nonzeros that of
different words, which decide the first two filters; the other outcomes are
attached to the row.  Every order of the filters is then replayed on the counts
of outcome combinations, never on the documents.

A word's code is a seeded 64-bit hash, so tasks encode without a lookup in a
table of all words.  The dictionary holds every code with its word and proves
that no two words share one; should they, another seed is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.llm.tables import stored

#: Too few words, too few different words, too many capitals, a symbol, a copy of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
#: Words a task keeps the codes of; it starts anew beyond them.
KNOWN_WORDS = 1 << 20
#: Leading bits of a code by which the dictionary is spread over tasks.
BUCKET_BITS = 12
#: Nonzeros after which a shard is closed.
SHARD_NONZEROS = 1 << 18

_CAPITALS = bytes(range(65, 91))
_CONTINUATIONS = bytes(range(0x80, 0xC0))


class Encoder(dict[bytes, int]):
    """Codes of the words a task has met; ``new`` holds those the dictionary has yet to hear of."""

    def __init__(self, seed: int, bits: int):
        super().__init__()
        self.seed, self.shift = seed, 64 - bits
        self.new: dict[bytes, int] = {}

    def __missing__(self, word: bytes) -> int:
        code = self[word] = self.new[word] = xxhash.xxh64_intdigest(word, self.seed) >> self.shift
        return code

    def take_new(self) -> dict[bytes, int]:
        new, self.new = self.new, {}
        return new


@dataclass(frozen=True)
class Shard:
    """Rows of the document-term matrix in CSR form: row i has the entries ``indptr[i]`` to ``indptr[i + 1]``."""

    indptr: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.indptr])

    def nonzeros(self) -> np.ndarray:
        return np.diff(self.indptr)


def matrix_shards(texts: list[bytes], encoder: Encoder) -> Iterator[Shard]:
    """The matrix of ``texts``, in order, in shards of about ``SHARD_NONZEROS`` entries."""
    rows, size = [], 0
    for nth, text in enumerate(texts, 1):
        if len(encoder) > KNOWN_WORDS:
            encoder.clear()
        words = text.split()
        rows.append(np.unique(np.fromiter(map(encoder.__getitem__, words), np.uint64, len(words)), return_counts=True))
        size += len(rows[-1][0])
        if size >= SHARD_NONZEROS or nth == len(texts):
            codes, counts = zip(*rows, strict=True)
            yield Shard(np.cumsum([0, *map(len, codes)]), np.concatenate(codes), np.concatenate(counts))
            rows, size = [], 0


def _text_outcomes(texts: list[bytes], encoder: Encoder) -> np.ndarray:
    """Failed filters of each text as bits, for those that look at the text alone."""
    figures = [(s.row_sums(), s.nonzeros()) for s in matrix_shards(texts, encoder)]
    words, distinct = (np.concatenate(f) for f in zip(*figures, strict=True))
    capitals = np.array([len(t) - len(t.translate(None, _CAPITALS)) for t in texts])
    points = np.array([len(t.translate(None, _CONTINUATIONS)) for t in texts])
    symbols = np.array([len(t.translate(None, SYMBOLS)) < len(t) for t in texts])
    failed = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words, 100 * capitals > MAX_CAPITAL_PERCENT * points, symbols]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def _packed(new: dict[bytes, int], shift: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """One entry per bucket of codes: its number, the codes, and their words with a space between them."""
    codes, words = np.fromiter(new.values(), np.uint64, len(new)), list(new)
    order = np.argsort(codes)
    codes, words = codes[order], [words[i] for i in order.tolist()]
    buckets, starts = np.unique((codes >> np.uint64(shift)).astype(np.int32), return_index=True)
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(words)], strict=True)) if words else []
    return (pa.array(buckets), pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([b" ".join(words[a:b]) for a, b in spans], pa.binary()))


def _dictionary(packed: DataFrame, clashes_only: bool = False) -> DataFrame:
    """``(code, word)`` of all words, or only the words whose code another word had first."""

    def entries(found: dict[int, bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], names=["code", "word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known = None, {}
        for batch in batches:
            for bucket, codes, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != now:
                    if not clashes_only:
                        yield entries(known)
                    now, known = bucket, {}
                for code, word in zip(np.frombuffer(codes, np.int64).tolist(), words.split(b" "), strict=True):
                    if known.setdefault(code, word) != word:
                        yield entries({code: word})
        if not clashes_only:
            yield entries(known)

    spread = packed.select("bucket", "codes", "words").repartition("bucket").sortWithinPartitions("bucket")
    return spread.mapInArrow(run, "code long, word binary")


def _encoded(docs: DataFrame, part: str, seed: int, bits: int) -> DataFrame:
    """Per document a row with ``doc_id``, ``part``, ``digest`` and ``failed``; the others hold new ``words`` and their ``codes``.

    New words are packed by ranges of codes, several thousand to the dictionary, so few rows travel.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "part", "digest", "failed", "bucket", "codes", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(seed, bits)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(2).cast(pa.large_binary()).to_pylist()
            failed = _text_outcomes(texts, encoder)
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], digests, pa.array(failed),
                                              *[pa.nulls(len(texts), t) for t in (pa.int32(), pa.binary(), pa.binary())]], names=names)
            packed = _packed(encoder.take_new(), max(0, bits - BUCKET_BITS))
            blank = [pa.nulls(len(packed[0]), t) for t in (batch.column(0).type, batch.column(1).type, pa.binary(), pa.int32())]
            yield pa.RecordBatch.from_arrays([*blank, *packed], names=names)

    rows = docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {id_type}, part string, digest binary, failed int, bucket int, codes binary, words binary")


def encode_corpus(docs: DataFrame, part: str = "lang", bits: int = 64) -> tuple[DataFrame, DataFrame, int]:
    """Outcomes of the text filters per document, the dictionary ``(code, word)`` behind them, and the seed of its codes.

    No code stands for two words; should that happen, all is encoded anew with the next seed.
    """
    for seed in count():
        rows = stored(_encoded(docs, part, seed, bits), "encoded-corpus")
        packed = rows.where("words is not null")
        if _dictionary(packed, clashes_only=True).isEmpty():
            return rows.where("words is null").select("doc_id", "part", "digest", "failed"), _dictionary(packed), seed


def filter_outcomes(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``(doc_id, part, failed)`` per document; bit i of ``failed`` is set if filter i of ``FILTERS`` would remove it.

    A null text counts as empty and a null part as the empty string.  A document
    without an id is nobody's copy.  Repeated rows come back repeated.
    """
    rows = encode_corpus(docs, part)[0]
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return rows.join(first, "digest", "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def _steps() -> Column:
    """Every step of every order: its filter's bit and the bits of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for nth, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            steps.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(nth).alias("step"),
                                  F.lit(own).alias("own"), F.lit(before).alias("before")))
            before |= own
    return F.array(*steps)


def replay_orders(outcomes: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters does to each part of the corpus.

    ``outcomes`` is what :func:`filter_outcomes` returns and ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic if any
    of its labels says so.  Per part, order and step: documents ``kept`` so
    far, ``removed`` here, ``redundant`` (would fail here but are gone),
    ``unique_fails`` (fail this filter only), good and toxic ones among the
    removed, and ``shapley``: what the filter removes, summed over all orders.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.expr("coalesce(quality = 1, false)")).alias("good"),
                                         F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic"))
    cells = (outcomes.join(known, "doc_id", "left").groupBy("part", "failed")
             .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    own, before = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    steps = stored(cells, "filter-cells").select("*", F.inline(_steps())).groupBy("part", "filter_order", "step", "own").agg(
        total("n", ~own & ~before).alias("kept"), total("n", own & ~before).alias("removed"),
        total("n", own & before).alias("redundant"), total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", own & ~before).alias("good_lost"), total("toxic", own & ~before).alias("toxic_lost"))
    shapley = steps.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "own"]).drop("own")
