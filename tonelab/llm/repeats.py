"""Removing long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts
somewhere else.  A suffix array would put equal strings side by side, but
sorting every suffix of a large corpus costs far more than finding the few that
matter, so no suffix is sorted; equal strings meet by grouping their hashes:

1. Every window of the corpus chooses one seed, the run of ``SEED`` bytes with
   the least hash in it.  Equal windows choose equal seeds, so windows are
   compared in ranges that share a seed, about one in a hundred bytes.
2. For a range of windows around a seed, the string that all of them share (the
   core) and the string that covers them all (the cover) are hashed, and equal
   hashes are counted over the corpus: a core found once means that no window of
   the range repeats, a cover found twice that all do.
3. What is left straddles the end of a common string.  It is cut into smaller
   ranges and searched again until single windows remain, like a binary search
   with more than two branches.

Bytes are not compared.  Cores have a polynomial hash and covers an independent
one, and both must agree before text is removed; equal covers have equal cores,
so this loses no match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.llm import kernels
from tonelab.llm.tables import stored

#: A repeated string counts from this many bytes on.
WINDOW = 400
#: Bytes of a seed; windows are compared at these only.
SEED = 100
#: Window starts per range in the second and the last search step.
STEPS = (20, 1)
#: Window starts looked at together in a very long text.
_STRETCH = 1 << 21

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)
_RANGE = "key long, at int, first int, last int, weight int, core long, cover long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full((-(-len(values) // width) + 1) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def _covers(data: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the bytes that the windows starting from ``first`` to ``last`` cover."""
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    return np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), (last + window).tolist(), strict=True)),
                       np.uint64, len(first))


def _seeded(data: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Ranges of window starts that choose the same seed: seed, first and last start, core and cover hash."""
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = kernels.window_hashes(kernels.prefix_hashes(data), seed)
    chosen = _least((hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), window - seed + 1)
    whole = np.ones(len(chosen), bool)
    for end in offsets[1:-1].tolist():
        whole[max(0, end - window + 1):end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (starts,) * 3 + (np.zeros(0, np.uint64),) * 2
    seeds = (chosen[starts] & _LOW).astype(np.int64)
    fresh = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last = starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1]
    return seeds[fresh], first, last, hashes[seeds[fresh]], _covers(data, first, last, window)


def _batch(keys: pa.Array, at: np.ndarray, first: np.ndarray, last: np.ndarray, weight: np.ndarray, core: np.ndarray,
           cover: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [keys, *[pa.array(x.astype(np.int32)) for x in (at, first, last, weight)], pa.array(core.view(np.int64)),
         pa.array(cover.view(np.int64))], names=["key", "at", "first", "last", "weight", "core", "cover"])


def _seed_ranges(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """The ranges of every text, one for each seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in kernels.text_slices(batch.column(1)):
                for begin in range(0, max(1, len(data)), _STRETCH):  # more than one turn for a single long text only
                    end = min(len(data), begin + _STRETCH + window - 1)
                    bounds = offsets if len(offsets) > 2 else np.array([0, end - begin])
                    at, first, last, core, cover = _seeded(data[begin:end], bounds, window, seed)
                    text = np.searchsorted(bounds, first, "right") - 1
                    base = bounds[text] - (begin if len(offsets) == 2 else 0)
                    yield _batch(batch.column(0).take(pa.array(text + row)), at - base, first - base, last - base,
                                 np.ones(len(at)), core, cover)
                    if len(offsets) > 2:
                        break

    return texts.select("key", "text").mapInArrow(run, _RANGE)


def _smaller_ranges(texts: DataFrame, width: int, window: int) -> DataFrame:
    """Cut the ``ranges`` of every text into ranges of ``width`` starts, counted from the seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8)
                at, first, last, weight = (x.to_numpy().astype(np.int64) for x in batch.column(2)[i].values.flatten())
                near, far = (at - last) // width, (at - first) // width
                parts = far - near + 1
                own = np.repeat(np.arange(len(at)), parts)
                nth = near[own] + np.arange(len(own)) - np.repeat(np.cumsum(parts) - parts, parts)
                high = at[own] - nth * width
                low = high - width + 1
                core = kernels.range_hashes(kernels.prefix_hashes(data), high, low + window)
                low, high = np.maximum(low, first[own]), np.minimum(high, last[own])
                yield _batch(pa.array(np.full(len(own), batch.column(0)[i].as_py(), np.int64)), at[own], low, high,
                             weight[own], core, _covers(data, low, high, window))

    return texts.select("key", F.col("text").cast("binary"), "ranges").mapInArrow(run, _RANGE)


def _judged(ranges: DataFrame, name: str) -> DataFrame:
    """Ranges of which some window may repeat; ``repeated`` says that all of them do.

    Of ranges with the same cover one stays as a witness (``weight`` 2) for
    ranges that share only a part of it; it needs no further answer itself.
    The counts are stored before they are joined, so that Spark can split the
    rows of a string that very many texts share over several tasks.
    """
    ranges = stored(ranges, f"{name}-ranges")
    cores = stored(ranges.groupBy("core").agg(F.sum("weight").alias("n"), F.min("weight").alias("least"))
                   .where("n > 1 and least = 1").select("core"), f"{name}-cores")
    live = stored(ranges.join(cores, "core", "left_semi"), f"{name}-live")
    covers = stored(live.groupBy("core", "cover")
                    .agg(F.sum("weight").alias("n"), F.min(F.struct("key", "first")).alias("witness"))
                    .where("n > 1").drop("n"), f"{name}-covers")
    judged = live.join(covers, ["core", "cover"], "left")
    return stored(judged.select("key", "at", "first", "last", "weight", F.col("witness").isNotNull().alias("repeated"),
                                (F.struct("key", "first") == F.col("witness")).alias("is_witness")), f"{name}-judged")


def _with_ranges(texts: DataFrame, judged: DataFrame) -> DataFrame:
    """Texts with the ranges that are still open, and their witnesses."""
    left = judged.where("not repeated or is_witness").select(
        "key", F.struct("at", "first", "last", F.when(F.col("repeated"), 2).otherwise(1).alias("weight")).alias("range"))
    return texts.join(left.groupBy("key").agg(F.collect_set("range").alias("ranges")), "key")


def _without(texts: DataFrame, id_type: str, window: int) -> DataFrame:
    """Cut the ``ranges`` of repeated windows out of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for i in range(batch.num_rows):
                data = batch.column(1)[i].as_py()
                pieces, upto, count, cut = [], 0, 0, -1
                for r in sorted(batch.column(2)[i].as_py() or [], key=lambda r: r["first"]):
                    if r["first"] > cut:
                        pieces.append(data[upto:r["first"]])
                        count += 1
                    cut = upto = max(upto, r["last"] + window)
                pieces.append(data[upto:])
                kept.append(b"".join(pieces))
                removed.append(len(data) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                names=["doc_id", "kept", "n_removed", "n_spans"])

    return texts.select("doc_id", F.col("text").cast("binary"), "repeats").mapInArrow(
        run, f"doc_id {id_type}, kept binary, n_removed long, n_spans long")


def remove_repeats(docs: DataFrame, result: Callable[[Column], Sequence[Column]] = lambda kept: [kept.alias("kept")],
                   window: int = WINDOW, seed: int = SEED, steps: Sequence[int] = STEPS) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are read as UTF-8 bytes; null counts as empty.  Strings are judged on
    the input, never reach into another document, and may overlap themselves.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and the columns that ``result`` makes of the remaining bytes; these are
    computed where the text lies, so a digest moves no text.  Repeated rows are
    copies of each other.  An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    judged = _judged(_seed_ranges(texts, window, seed), "seed")
    suspects = stored(texts.join(judged.select("key").distinct(), "key"), "repeat-suspects")
    found = [judged]
    for width in steps:
        judged = _judged(_smaller_ranges(_with_ranges(suspects, judged), width, window), f"step-{width}")
        found.append(judged)
    repeated = None
    for part in found:
        part = part.where("repeated and weight = 1").select("key", F.struct("first", "last").alias("range"))
        repeated = part if repeated is None else repeated.union(part)
    cut = _without(suspects.join(repeated.groupBy("key").agg(F.collect_set("range").alias("repeats")), "key", "left"),
                   id_type, window)
    kept = F.col("kept")
    touched = cut.select("doc_id", (F.octet_length(kept) + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
                         "n_spans", *result(kept))
    zero = F.lit(0).cast("long")
    whole = texts.select("key", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"),
                         zero.alias("n_spans"), *result(F.col("text").cast("binary")))
    return touched.union(whole.join(suspects.select("key").distinct(), "key", "left_anti").drop("key"))
