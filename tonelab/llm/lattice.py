"""Scoring texts by the marginal likelihood of all their subword segmentations.

An existing subword vocabulary gives the pieces and, through their ranks, a
first score for each.  Those scores weight all segmentations of the corpus's
words; the expected number of times each piece is used there, with the first
scores as a prior, gives the scores of the model.  The probability of a text is
the sum over all segmentations, computed by the forward recursion in log space.
A word known from training adds one more way through the lattice: an arc over
the whole word, which competes by its count with the pieces, whose weight is the
number of new words met in training.

Pieces never reach across white space, so a text's probability is the product
of those of its words and of one end token.  Every distinct word of the corpus
therefore goes through the recursion once.  Texts are read once: a block of
texts is turned into counts over the block's own list of words, and the lists,
not the texts, are what is shuffled to meet the corpus-wide figures.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tonelab.llm import kernels
from tonelab.llm.tables import stored

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text per block; it sets how work is cut, never what comes out.
BLOCK_BYTES = 32 << 20
#: Weight of the first scores, in pieces, when they are combined with the counts of the corpus.
PRIOR_PIECES = 10_000.0
#: Added to every word count of the word model.
WORD_SMOOTHING = 0.1

_FILTER_BITS = 20
_SHORT = 48  # words up to this length go through the recursion together
_GROUP_BYTES = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """Subword pieces sorted by hash, with natural log probabilities; every single byte is a piece."""

    pieces: tuple[bytes, ...]
    hashes: np.ndarray
    scores: np.ndarray
    member: np.ndarray
    lengths: tuple[int, ...]

    def rescored(self, scores: np.ndarray) -> Pieces:
        return Pieces(self.pieces, self.hashes, scores, self.member, self.lengths)


def _piece_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash of each row of an equal-length byte matrix, as :func:`kernels.range_hashes` has it for a range."""
    total = np.zeros(len(rows), np.uint64)
    powers = kernels.powers(rows.shape[1])
    for i in range(rows.shape[1]):
        total += (rows[:, i].astype(np.uint64) + np.uint64(1)) * powers[i]
    return kernels.mixed(total)


def load_pieces(path: str) -> Pieces:
    """Read a rank file (base64 piece and rank per line); a piece of rank r first scores as 1 / (r + 10).

    Pieces with white space after their first byte can't occur inside a word
    and are left out.
    """
    ranked = {}
    with open(path, "rb") as lines:
        for line in lines:
            piece, rank = line.split()
            piece = base64.b64decode(piece)
            if len(piece) == 1 or piece[1:].split() == [piece[1:]]:
                ranked[piece] = int(rank)
    for byte in range(256):
        ranked.setdefault(bytes([byte]), len(ranked))
    pieces = list(ranked)
    by_length = defaultdict(list)
    for i, piece in enumerate(pieces):
        by_length[len(piece)].append(i)
    hashes = np.zeros(len(pieces), np.uint64)
    for own in by_length.values():
        hashes[own] = _piece_hashes(np.array([list(pieces[i]) for i in own], np.uint8))
    order = np.argsort(hashes)
    weight = 1.0 / (np.array([ranked[pieces[i]] for i in order]) + 10.0)
    member = np.zeros(1 << _FILTER_BITS, bool)
    member[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Pieces(tuple(pieces[i] for i in order), hashes[order], np.log(weight / weight.sum()), member, tuple(sorted(by_length)))


def _edges(words: np.ndarray, model: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(start, end, rows, pieces)`` of all pieces found in equal-length words, by end."""
    length = words.shape[1]
    powers, back = kernels.powers(length), kernels.powers(length, inverse=True)
    prefix = np.zeros((length + 1, len(words)), np.uint64)
    np.cumsum((words.T.astype(np.uint64) + np.uint64(1)) * powers[:length, None], axis=0, out=prefix[1:])
    for end in range(1, length + 1):
        for size in model.lengths:
            if size > end:
                break
            start = end - size
            hashes = kernels.mixed((prefix[end] - prefix[start]) * back[start])
            rows = np.flatnonzero(model.member[hashes >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(model.hashes, hashes[rows]), len(model.hashes) - 1)
            good = model.hashes[at] == hashes[rows]
            if good.any():
                yield start, end, rows[good], at[good]


def _forward(words: np.ndarray, model: Pieces, times: np.ndarray | None, used: np.ndarray | None) -> np.ndarray:
    """Log probability of equal-length words; adds the expected uses of each piece to ``used`` if asked for."""
    edges = _edges(words, model)
    if used is not None:
        edges = list(edges)
    ahead = np.full((words.shape[1] + 1, len(words)), -np.inf)
    ahead[0] = 0
    for start, end, rows, at in edges:
        ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + model.scores[at])
    if used is not None:
        behind = np.full_like(ahead, -np.inf)
        behind[-1] = 0
        for start, end, rows, at in sorted(edges, key=lambda e: -e[0]):
            rest = behind[end, rows] + model.scores[at]
            behind[start, rows] = np.logaddexp(behind[start, rows], rest)
        for start, end, rows, at in edges:
            share = np.exp(ahead[start, rows] + model.scores[at] + behind[end, rows] - ahead[-1, rows])
            used += np.bincount(at, share * times[rows], len(used))
    return ahead[-1]


def word_scores(words: list[bytes], model: Pieces, times: np.ndarray | None = None, used: np.ndarray | None = None) -> np.ndarray:
    """Natural log of each word's probability, summed over all segmentations of the word after a space."""
    scores = np.zeros(len(words))
    by_length = defaultdict(list)
    for i, word in enumerate(words):
        by_length[len(word) + 1].append(i)
    for length, all_of_it in by_length.items():
        group = max(1, _GROUP_BYTES // length)
        for begin in range(0, len(all_of_it), group):
            own = all_of_it[begin:begin + group]
            part = np.frombuffer(b"".join(b" " + words[i] for i in own), np.uint8).reshape(len(own), length)
            if length <= _SHORT:
                scores[own] = _forward(part, model, None if times is None else times[own], used)
            else:
                for i, row in zip(own, part, strict=True):
                    scores[i] = _long_word(row.tobytes(), model, 1.0 if times is None else times[i], used)
    return scores


def _long_word(word: bytes, model: Pieces, times: float, used: np.ndarray | None) -> float:
    """The recursion for one long word, over the pieces that occur in it."""
    data = np.frombuffer(word, np.uint8)
    prefixes = kernels.prefix_hashes(data)
    edges = []
    for size in model.lengths:
        if size <= len(data):
            hashes = kernels.window_hashes(prefixes, size)
            start = np.flatnonzero(model.member[hashes >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(model.hashes, hashes[start]), len(model.hashes) - 1)
            good = model.hashes[at] == hashes[start]
            edges.append(np.stack([start[good], start[good] + size, at[good]], 1))
    found = np.concatenate(edges)
    ahead = [-math.inf] * (len(data) + 1)
    ahead[0] = 0.0
    steps = found[np.argsort(found[:, 1], kind="stable")].tolist()
    for start, end, at in steps:
        ahead[end] = _log_add(ahead[end], ahead[start] + model.scores[at])
    if used is not None:
        behind = [-math.inf] * (len(data) + 1)
        behind[-1] = 0.0
        for start, end, at in found[np.argsort(-found[:, 0], kind="stable")].tolist():
            behind[start] = _log_add(behind[start], behind[end] + model.scores[at])
        for start, end, at in steps:
            used[at] += times * math.exp(ahead[start] + model.scores[at] + behind[end] - ahead[-1])
    return ahead[-1]


def _log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def _counted(docs: DataFrame, learn: Column, id_type: str, block_bytes: int) -> DataFrame:
    """Blocks of texts: a row with the block's words and their training counts, and a row of word counts per text."""
    schema = (f"block long, doc_id {id_type}, learn boolean, words binary, times binary, "
              "vocabulary array<binary>, counts array<long>")

    pa_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def finish(block: int, rows: list, index: dict) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index), np.int64)
        for _, learned, words, times in rows:
            if learned:
                total[words] += times
        n = len(rows)
        lists = [pa.array([None] * n + [list(index)], pa.list_(pa.binary())),
                 pa.array([None] * n + [total], pa.list_(pa.int64()))]
        ids = pa.array([r[0] for r in rows] + [None], pa_type)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * (n + 1), pa.int64()), ids, pa.array([r[1] for r in rows] + [None], pa.bool_()),
             pa.array([r[2].tobytes() for r in rows] + [None], pa.binary()),
             pa.array([r[3].tobytes() for r in rows] + [None], pa.binary()), *lists],
            names=["block", "doc_id", "learn", "words", "times", "vocabulary", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        rows, size, index = [], 0, defaultdict()
        index.default_factory = index.__len__
        for batch in batches:
            for doc_id, learned, text in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                data = text.as_py()
                counts = Counter(data.lower().split())
                words = np.fromiter(map(index.__getitem__, counts), np.int32, len(counts))
                rows.append((doc_id.as_py(), learned.as_py(), words, np.fromiter(counts.values(), np.int32, len(counts))))
                size += len(data)
                if size >= block_bytes:
                    yield from finish(block, rows, index)
                    block, rows, size, index = block + 1, [], 0, defaultdict()
                    index.default_factory = index.__len__
        if rows:
            yield from finish(block, rows, index)

    return docs.select("doc_id", learn.alias("learn"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
                       ).mapInArrow(run, schema)


def _fit(words: DataFrame, first: Pieces, ends: int, prior: float) -> tuple[Pieces, float]:
    """Scores after one pass of expected counts over the distinct words, and the log probability of an end."""
    spark = words.sparkSession
    shared = spark.sparkContext.broadcast(first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        used = np.zeros(len(model.pieces))
        for batch in batches:
            word_scores(batch.column(0).to_pylist(), model, batch.column(1).to_numpy().astype(float), used)
        seen = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(used[seen])], names=["piece", "used"])

    learned = words.where("n > 0").select("word", "n").mapInArrow(run, "piece long, used double")
    used = prior * np.exp(first.scores)
    for row in learned.groupBy("piece").agg(F.sum("used").alias("used")).collect():  # one row per piece at most
        used[row.piece] += row.used
    total = used.sum() + ends + 1
    return first.rescored(np.log(used / total)), math.log((ends + 1) / total)


def score_texts(docs: DataFrame, learn: Column, vocabulary: str | None = None, block_bytes: int = BLOCK_BYTES,
                prior: float = PRIOR_PIECES) -> DataFrame:
    """Log10 probability of every whole text, under the subword lattice and under a smoothed word model.

    Both models learn from the rows for which ``learn`` is true.  ASCII letters
    are lower-cased; a text's tokens are its words and one end.  ``vocabulary``
    is the path of a rank file, by default the one named ``VOCABULARY_FILE`` in
    the folder of the environment variable ``TOKENIZER_DIR``.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.  A null or empty
    text is a single end token.  Repeated rows each get a row.  Without a
    training text the first scores stand; an empty table gives no rows.
    """
    spark = docs.sparkSession
    first = load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(_counted(docs, learn, id_type, block_bytes), "word-blocks")
    texts = blocks.where("vocabulary is null")
    lists = blocks.where("vocabulary is not null").select("block", F.posexplode(F.arrays_zip("vocabulary", "counts")))
    lists = lists.select("block", F.col("pos"), F.col("col.vocabulary").alias("word"), F.col("col.counts").alias("n"))
    words = stored(lists.groupBy("word").agg(F.sum("n").alias("n")), "corpus-words")
    known = words.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = texts.where("learn").count()
    tokens, distinct = known[1] + ends, known[0] + (ends > 0)
    model, end = _fit(words, first, ends, prior)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = word_scores(batch.column(0).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=["word", "n", "score"])

    scored = words.mapInArrow(score, "word binary, n long, score double")
    answers = lists.select("block", "pos", "word").join(scored, "word").select(
        F.col("block").alias("of"), "pos", "n", "score")
    fresh = max(1, distinct)
    last = math.log((ends + fresh * math.exp(end)) / (tokens + fresh))
    bottom = tokens + WORD_SMOOTHING * (distinct + 1)
    schema = f"doc_id {id_type}, learn boolean, n_tokens long, n_known long, base_score double, score double"

    def total(texts: pa.Table, answers: pa.Table) -> pa.Table:
        place = answers["pos"].to_numpy()
        n, score = np.zeros(len(place)), np.zeros(len(place))
        n[place], score[place] = answers["n"].to_numpy(), answers["score"].to_numpy()
        base = np.log10((n + WORD_SMOOTHING) / bottom)
        with np.errstate(divide="ignore"):
            score = np.logaddexp(np.log(n), math.log(fresh) + score) - math.log(tokens + fresh)
        rows = []
        for ids, times in zip(texts["words"], texts["times"], strict=True):
            own, k = np.frombuffer(ids.as_py(), np.int32), np.frombuffer(times.as_py(), np.int32)
            rows.append((k.sum() + 1, k[n[own] > 0].sum() + (ends > 0),
                         k @ base[own] + math.log10((ends + WORD_SMOOTHING) / bottom), (k @ score[own] + last) / math.log(10)))
        columns = [pa.array(np.array(c), t) for c, t in
                   zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
        return pa.Table.from_arrays([texts["doc_id"], texts["learn"], *columns],
                                    names=["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"])

    found = texts.select("block", "doc_id", "learn", "words", "times").groupBy("block").cogroup(
        answers.groupBy("of")).applyInArrow(total, schema)
    return found.withColumn("train_tokens", F.lit(tokens).cast("long"))
