"""The prefix trie of all conversations: what they share and what sharing saves.

A node is a distinct sequence of first turns.  Its digest is a sum of hashes of
``(position, role, text)``, so digests of all prefixes are running totals and a
conversation may be cut anywhere.  Figures of subtrees are accumulated in shards
of paths.  A shard gives every prefix digest a slot by a minimal perfect hash
whose hits are checked against the full digest, scatters the counts into flat
arrays, and adds each slot to its parent's, deepest first.  Every node's own
figures enter one shard only, along the path of its smallest member, so sums
over shards are the figures of the whole trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonelab.llm import kernels
from tonelab.llm.tables import stored

#: Path rows per shard, and turns after which a path is cut; they set how work is cut, never what comes out.
SHARD_ROWS = 1 << 18
PIECE_TURNS = 1 << 12

_LANES = ("l0", "l1", "l2", "l3")
_KEY = ("a", "b")


class SlotTable:
    """Minimal perfect hash: each of n distinct 128-bit keys gets its own slot from 0 to n - 1.

    Keys alone in their place of a bit array take it, the others go on to the
    next, smaller array; a slot is the number of taken places before.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = np.arange(len(a)), 0
        while len(left):
            place = self._places(a[left], b[left], len(self._levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self._levels.append((alone, np.cumsum(alone) - 1 + taken))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self._a, self._b = np.zeros(len(a), np.uint64), np.zeros(len(a), np.uint64)
        slots = self._slots(a, b)
        self._a[slots], self._b[slots] = a, b

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (kernels.mixed(kernels.mixed(a + np.uint64(level)) + b) % np.uint64(size)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(a), -1), np.arange(len(a))
        for level, (taken, ranks) in enumerate(self._levels):
            place = self._places(a[left], b[left], level, len(taken))
            here = taken[place]
            slots[left[here]] = ranks[place[here]]
            left = left[~here]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of every key, -1 for keys that are not in the table."""
        slots = self._slots(a, b)
        return np.where((slots >= 0) & (self._a[slots] == a) & (self._b[slots] == b), slots, -1)


def _halves(*parts: Column) -> list[Column]:
    value = F.xxhash64(*parts)
    return [value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)]


def _key(lanes: list[Column], prefix: str = "") -> list[Column]:
    return [F.xxhash64(*lanes).alias(f"{prefix}a"), F.xxhash64(F.lit(1), *reversed(lanes)).alias(f"{prefix}b")]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, 0 included: the node there, its parent, and the length of its last text.

    Turns are sorted by ranges, so a conversation of any length is spread over
    slices; where one began in an earlier slice, the totals of that slice are added.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"), F.xxhash64(text, role).alias("x"),
        F.xxhash64(role, F.lit(1), text).alias("y"), F.char_length(text).cast("long").alias("chars"))
    rows = stored(rows, "turns")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    rows = rows.unionByName(ids.distinct().withColumn("kind", F.lit(0)), allowMissingColumns=True)
    order = ["conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "x", "y"]
    rows = stored(rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "turn-slices")

    slices = rows.groupBy("conv_id", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begun = slices.select("conv_id", "slice", F.sum("n").over(earlier).alias("begun")).where("begun is not null")
    inside = Window.partitionBy("conv_id", "slice").orderBy(*order[1:])
    depth = F.coalesce("begun", F.lit(0)) + F.row_number().over(inside) - 1
    rows = rows.join(begun, ["conv_id", "slice"], "left").withColumn("depth", depth)
    for name, lane in zip(_LANES, _halves("depth", "x", "y") + _halves("y", "depth", "x"), strict=True):
        rows = rows.withColumn(f"own_{name}", F.when(F.col("depth") > 0, lane).otherwise(0))
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = stored(rows.select("conv_id", "slice", "depth", F.coalesce("chars", F.lit(0)).alias("chars"), *[f"own_{n}" for n in _LANES],
                              *[F.sum(f"own_{n}").over(upto).alias(n) for n in _LANES]), "turn-totals")

    cut = rows.join(begun.select("conv_id").distinct(), "conv_id", "left_semi")
    sums = cut.groupBy("conv_id", "slice").agg(*[F.sum(f"own_{n}").alias(n) for n in _LANES])
    starts = sums.select("conv_id", "slice", *[F.sum(n).over(earlier).alias(f"start_{n}") for n in _LANES])
    lanes = [F.col(n) + F.coalesce(f"start_{n}", F.lit(0)) for n in _LANES]
    above = [lane - F.col(f"own_{n}") for lane, n in zip(lanes, _LANES, strict=True)]
    return rows.join(starts, ["conv_id", "slice"], "left").select("conv_id", "depth", "chars", *_key(lanes), *_key(above, "parent_"))


def _shard_sums(paths: DataFrame) -> DataFrame:
    """``(a, b, n_leaves, saved)``: the figures that the paths of each shard add to a node's subtree."""
    names = ["a", "b", "n_leaves", "saved"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, taken)
        if not len(rows):
            return
        a, b, above_a, above_b, level, leaf, saved = (c.to_numpy() for c in rows.columns)
        a, b, above_a, above_b = (x.view(np.uint64) for x in (a, b, above_a, above_b))
        order = np.lexsort((b, a))
        new = np.ones(len(a), bool)
        new[1:] = (a[order[1:]] != a[order[:-1]]) | (b[order[1:]] != b[order[:-1]])
        nodes = order[new]
        table = SlotTable(a[nodes], b[nodes])
        slots = table.find(a, b)
        totals = np.zeros((len(nodes), 2), np.int64)
        np.add.at(totals, slots, np.stack([leaf, saved], 1))
        of_slot = np.empty(len(nodes), np.int64)
        of_slot[slots[nodes]] = nodes
        parent = table.find(above_a[of_slot], above_b[of_slot])
        depth = level[of_slot]
        deepest = np.argsort(-depth, kind="stable")
        for now in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
            if depth[now[0]] > 0:
                np.add.at(totals, parent[now], totals[now])
        yield pa.RecordBatch.from_arrays([pa.array(a[of_slot].view(np.int64)), pa.array(b[of_slot].view(np.int64)),
                                          pa.array(totals[:, 0]), pa.array(totals[:, 1])], names=names)

    taken = pa.schema([(n, pa.int64()) for n in (*_KEY, "parent_a", "parent_b", "level", "leaf", "own_saved")])
    shards = paths.count() // SHARD_ROWS + 1
    spread = paths.repartition(shards, "conv_id", "piece").select(taken.names)
    return spread.mapInArrow(run, ", ".join(f"{n} long" for n in names)).groupBy(*_KEY).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


@dataclass(frozen=True)
class Trie:
    """``nodes`` by digest ``(a, b)``, and for every conversation the node it ``ends`` at."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns (conv_id, turn, role, text)``.

    ``conversations`` may list further ``conv_id``; those without turns end at
    the root.  Turns are ordered by number, null first; turns with the same
    number by role, then by a hash of the text, and repeated rows are turns of
    their own.  Null role and text count as empty.  Turns without a ``conv_id``
    belong to no conversation.  Without any conversation there is no node.

    Nodes have ``conv_id`` (their smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved``: summed over the subtree, the characters of last turns that
    conversations after the first need not store again.
    """
    paths = stored(_paths(turns, conversations), "trie-paths")
    nodes = stored(paths.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[
        F.min(n).alias(n) for n in ("depth", "chars", "parent_a", "parent_b")]), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, list(_KEY), "left").fillna(0, ["n_children"]), "trie-nodes")

    own = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"))
    piece = F.floor(F.col("depth") / PIECE_TURNS)
    valued = paths.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaf", "own_saved"]).withColumn("piece", piece)
    valued = stored(valued.withColumn("level", F.col("depth") % PIECE_TURNS), "trie-values")
    # What lies below the end of a piece is added there, as the pieces of a path may be in different shards.
    long = valued.join(valued.where("piece > 0").select("conv_id").distinct(), "conv_id", "left_semi")
    later = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    below = long.groupBy("conv_id", "piece").agg(F.sum("leaf").alias("leaf"), F.sum("own_saved").alias("own_saved")).select(
        "conv_id", "piece", F.lit(PIECE_TURNS - 1).cast("long").alias("level"), F.sum("leaf").over(later).alias("more_leaf"),
        F.sum("own_saved").over(later).alias("more_saved"))
    valued = valued.join(below, ["conv_id", "piece", "level"], "left").fillna(0, ["more_leaf", "more_saved"])
    valued = valued.withColumn("leaf", F.col("leaf") + F.col("more_leaf")).withColumn("own_saved", F.col("own_saved") + F.col("more_saved"))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    parents = nodes.where("depth > 0").select(*_KEY, "parent_a", "parent_b").join(parents, ["parent_a", "parent_b"]).drop("parent_a", "parent_b")
    figures = nodes.join(_shard_sums(valued), list(_KEY)).join(parents, list(_KEY), "left")
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("end")).select("conv_id", "end.*")
    return Trie(figures.select(*_KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"), ends)


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: the SHA-256 of the ids that end there, ascending and comma-joined.

    Ids pass through the hash one by one in sorted order, so a node at which very many end needs no more memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == key:
                    digest.update(f",{conv}".encode())
                    continue
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(str(conv).encode())
            yield _digest_batch(done)
        if key is not None:
            yield _digest_batch([(*key, digest.hexdigest())])

    ordered = trie.ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
    digests = ordered.select(*_KEY, "conv_id").mapInArrow(run, "a long, b long, ends_sha256 string")
    return trie.nodes.join(digests, list(_KEY), "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                      names=["a", "b", "ends_sha256"])
