"""Near-duplicates by SimHash, found with the generalised pigeonhole principle.

Two fingerprints that differ in at most t bits agree closely in some part of
them.  The bits are grouped into parts, correlated bits together, and each part
gets its own threshold; as long as thresholds plus one add up to t + 1, every
such pair comes within the threshold of at least one part.  A dynamic programme
picks the thresholds, and the number of parts, with the fewest estimated
candidates at the present number of fingerprints.  Candidates share a key of a
part; only verified links leave a key's group.

Keys with many fingerprints are not compared pairwise.  Their fingerprints are
grouped by the words one bit away instead: two fingerprints within two bits of
each other always share one, and at most 65 fingerprints surround any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.llm.components import connected_components
from tonelab.llm.tables import ROW_KEY_TYPE, free_name, row_key, stored

BITS = 64
#: Fingerprints looked at to choose parts and thresholds; the choice changes the cost, never the links.
PLAN_SAMPLE = 3000
#: Most fingerprints of one key that are compared with each other.
KEY_LIMIT = 64

_BIT_TABLE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in
                       zip((ends - lengths)[:1 - shingle_words or None].tolist(), ends[shingle_words - 1:].tolist(),
                           strict=True)], np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BIT_TABLE).ravel()
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``row_key`` (128 bits of id and text) and the 64-bit ``fingerprint`` of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "row_key", "fingerprint"])

    return docs.select("doc_id", row_key("doc_id", "text"), "text").mapInArrow(
        run, f"doc_id {id_type}, row_key {ROW_KEY_TYPE}, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint and how many of them may differ: 0 or 1."""

    bits: tuple[int, ...]
    threshold: int


def _grouped_bits(sample: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut the bits into equal groups, each grown around one bit by correlation."""
    spread = sample - sample.mean(0)
    norm = np.sqrt((spread ** 2).sum(0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(norm, norm)
    left, groups = list(range(BITS)), []
    for nth in range(parts):
        size = len(left) // (parts - nth)
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(1)))))
        groups.append(np.array(sorted(group)))
    return groups


def plan_parts(sample: list[int], total: int, distance: int) -> list[Part]:
    """Parts and thresholds with the least estimated work for ``total`` fingerprints.

    The cost of a part is the keys it emits plus the pairs that share one.
    Pairs are estimated from the sample, and from the bits' frequencies where
    the sample has no such pair.  Parts with threshold -1 emit nothing.
    """
    bits = ((np.array(sample or [0], np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    best: tuple[float, list[Part]] = (np.inf, [])
    ones = bits.mean(0)
    agree = ones ** 2 + (1 - ones) ** 2
    pairs = max(1.0, len(bits) * (len(bits) - 1) / 2)
    for parts in range(2, distance + 3):
        groups = _grouped_bits(bits, parts)
        costs = np.zeros((parts, 3))  # by threshold + 1
        for i, group in enumerate(groups):
            own = bits[:, group]
            _, times = np.unique(own, axis=0, return_counts=True)
            alike = max((times * (times - 1) / 2).sum() / pairs, float(np.prod(agree[group])))
            width = len(group)
            costs[i, 1] = total + alike * total ** 2 / 2
            costs[i, 2] = total * (1 + width) + alike * (1 + width) ** 2 * total ** 2 / 2
        need = distance + 1
        table = {0: (0.0, ())}
        for i in range(parts):
            grown: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, chosen) in table.items():
                for units in range(3):
                    now = cost + costs[i, units], (*chosen, units)
                    if used + units <= need and now[0] < grown.get(used + units, (np.inf, ()))[0]:
                        grown[used + units] = now
            table = grown
        if need in table and table[need][0] < best[0]:
            best = table[need][0], [Part(tuple(int(b) for b in g), u - 1)
                                    for g, u in zip(groups, table[need][1], strict=True) if u]
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _key_rows(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """``(part, key, fingerprint)``: what each fingerprint is looked up by."""
    value = F.col("fingerprint")
    keys = []
    for nth, part in enumerate(parts):
        flips = [0] + [1 << b for b in part.bits] * part.threshold
        own = value.bitwiseAND(F.lit(_signed(sum(1 << b for b in part.bits))))
        keys += [F.struct(F.lit(nth).alias("part"), own.bitwiseXOR(F.lit(_signed(f))).alias("key")) for f in flips]
    return prints.select("fingerprint", F.inline(F.array(*keys)))


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(prints: DataFrame, distance: int = 2, key_limit: int = KEY_LIMIT) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` (0 to 2) bits of each other.

    Every link joins two fingerprints within the distance, and any two such
    fingerprints are connected through the links returned.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the distance must be 0, 1 or 2 bits")
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).collect()
    parts = plan_parts([r.fingerprint % (1 << 64) for r in sample], prints.count(), distance)
    keys = stored(_key_rows(prints, parts), "fingerprint-keys")
    crowded = stored(keys.groupBy("part", "key").count().where(F.col("count") > key_limit).drop("count"), "crowded-keys")
    groups = (keys.join(crowded, ["part", "key"], "left_anti").groupBy("part", "key")
              .agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    verified = F.flatten(F.transform("near", lambda a: F.transform(
        F.filter("near", lambda b: (a > b) & (_differing(a, b) <= distance)),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    sparse = groups.select(F.inline(verified))
    members = keys.join(crowded, ["part", "key"], "left_semi").select("fingerprint").distinct()
    value = F.col("fingerprint")
    around = F.array(value, *[value.bitwiseXOR(F.lit(_signed(1 << b))) for b in range(BITS)])
    rings = (members.select("fingerprint", F.explode(around).alias("centre")).groupBy("centre")
             .agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    if distance == 2:  # all that surround a centre are within two bits of each other
        dense = rings.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")
    else:
        dense = rings.select(F.inline(verified))
    return sparse.union(dense).distinct()


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with ``group``: the smallest fingerprint it is connected to."""
    distinct = stored(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    parts = stored(connected_components(fingerprint_links(distinct, distance)), "fingerprint-groups")
    return (prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("group", F.coalesce("component", "fingerprint")).drop("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable through links.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows come back repeated.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-ids")
    grouped = _grouped(distinct, distance)
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id; rows keep their columns."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    distinct = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-ids")
    kept = _grouped(distinct, distance).groupBy("group").agg(F.min("first").alias("first"))
    name = free_name(docs, "row_key")
    keys = stored(kept.select(F.col("first.row_key").alias(name)), "kept-documents")
    rows = docs.withColumn(name, row_key("doc_id", "text")).join(keys, name, "left_semi")
    # Only rows that occur several times have to meet each other; the rest stay where they are.
    again = stored(prints.groupBy(F.col("row_key").alias(name)).count().where("count > 1").select(name), "repeated-documents")
    once = rows.join(again, name, "left_anti")
    return once.unionByName(rows.join(again, name, "left_semi").dropDuplicates([name])).drop(name)
