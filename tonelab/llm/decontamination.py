"""Benchmark decontamination by containment MinHash.

A short test item inside a long document has a tiny Jaccard similarity, so
signatures of whole documents cannot find it.  Here only the items are
sketched: an item's sketch is its smallest shingle hashes, and documents are
tested for membership of these.  Items are partitioned by size, and the size
sets the sketch length: an item of n shingles of which a share t or more lies
in a document shares one of any ``n - ceil(t n) + 1`` shingles with it, so no
contained item is missed.  Documents with a hit are verified by exact
containment of the item's word shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.llm import kernels
from tonelab.llm.tables import free_name, row_key, stored

#: Words per shingle and the least share of an item's distinct shingles that counts as contained.
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Bytes of distinct item text sent to the tasks at once; larger benchmarks are searched in blocks of this size.
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22


@dataclass(frozen=True)
class _Sketches:
    """A block of items: their shingles and, sorted by hash, the sketch entries of all of them."""

    ids: list
    shingles: list[frozenset[bytes]]
    hashes: np.ndarray
    owners: np.ndarray
    member: np.ndarray


def _shingles(text: bytes, size: int) -> set[bytes]:
    words = text.lower().split()
    return {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def _hashes(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingle hashes, row of each)`` per slice of a text column."""
    for first, data, offsets in kernels.text_slices(column):
        low = kernels.lower_ascii(data)
        starts, ends, first_words = kernels.word_bounds(low, offsets)
        words = kernels.range_hashes(kernels.prefix_hashes(low), starts, ends)
        hashes, at = kernels.shingle_hashes(words, first_words, size)
        yield first, hashes, np.searchsorted(first_words, at, "right") - 1


def _sketch(rows: list, size: int, containment: float) -> _Sketches | None:
    """Sketches of ``(digest, text)`` rows, made size class by size class; items without a shingle are left out."""
    shingles = [frozenset(_shingles((r[1] or "").encode("utf-8", "surrogatepass"), size)) for r in rows]
    of_item: dict[int, set[int]] = {}
    for first, hashes, row in _hashes(pa.array([r[1] or "" for r in rows], pa.string()), size):
        for h, i in zip(hashes.tolist(), (row + first).tolist(), strict=True):
            of_item.setdefault(i, set()).add(h)
    by_size: dict[int, list[int]] = {}
    for i, found in of_item.items():
        by_size.setdefault(len(found), []).append(i)
    pairs = []
    for n, items in by_size.items():
        length = n - math.ceil(containment * n) + 1
        pairs += [(h, i) for i in items for h in sorted(of_item[i])[:length]]
    if not pairs:
        return None
    pairs.sort()
    hashes = np.array([h for h, _ in pairs], np.uint64)
    member = np.zeros(1 << _FILTER_BITS, bool)
    member[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return _Sketches([r[0] for r in rows], shingles, hashes, np.array([i for _, i in pairs]), member)


def _search(docs: DataFrame, items: _Sketches, size: int, containment: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found: list[tuple] = []
            for first, hashes, row in _hashes(batch.column(1), size):
                maybe = np.flatnonzero(known.member[hashes >> np.uint64(64 - _FILTER_BITS)])
                begin = np.searchsorted(known.hashes, hashes[maybe], "left")
                end = np.searchsorted(known.hashes, hashes[maybe], "right")
                hit = np.flatnonzero(end > begin)
                candidates: dict[int, set[int]] = {}
                for r, b, e in zip((row[maybe[hit]] + first).tolist(), begin[hit].tolist(), end[hit].tolist(), strict=True):
                    candidates.setdefault(r, set()).update(known.owners[b:e].tolist())
                for r, owners in candidates.items():
                    own = _shingles(batch.column(1)[r].as_py().encode("utf-8", "surrogatepass"), size)
                    for i in sorted(owners):
                        share = len(known.shingles[i] & own) / len(known.shingles[i])
                        if share >= containment:
                            found.append((r, known.ids[i], share))
            if found:
                rows, ids, shares = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(ids), pa.array(shares)],
                                                 names=["doc_id", "digest", "containment"])

    return docs.select("doc_id", "text").mapInArrow(run, _found_schema(docs))


def _found_schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest string, containment double"


def _find_texts(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
                containment: float = MIN_CONTAINMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, digest, containment)`` for every item text contained in a document, however many items share it."""
    texts = benchmark.where("text is not null").select(F.sha2("text", 256).alias("digest"), "text").distinct()
    texts = stored(texts, "item-texts")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = docs.sparkSession.createDataFrame([], _found_schema(docs))
    for nth in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == nth).collect()
        sketches = _sketch(rows, shingle_words, containment)
        if sketches:
            found = found.union(_search(docs, sketches, shingle_words, containment))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
               containment: float = MIN_CONTAINMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item contained in a document.

    Words are compared with ASCII letters lower-cased.  Null and empty texts,
    and items of fewer than ``shingle_words`` words, contain and match nothing.
    Documents are read once per ``block_bytes`` of distinct benchmark text, and
    their texts are never shuffled.  Repeated rows give repeated results.
    """
    found = _find_texts(docs, benchmark, shingle_words, containment, block_bytes)
    items = benchmark.select(F.sha2("text", 256).alias("digest"), "item_id")
    return found.join(items, "digest").select("doc_id", "item_id", "containment")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leave out every document that contains a benchmark item; the others keep all their columns."""
    name = free_name(docs, "row_key")
    renamed = docs.select(row_key("doc_id", "text").alias("doc_id"), "text")
    leaking = stored(_find_texts(renamed, benchmark).select(F.col("doc_id").alias(name)).distinct(), "leaking")
    return docs.withColumn(name, row_key("doc_id", "text")).join(leaking, name, "left_anti").drop(name)
