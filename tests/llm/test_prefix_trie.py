import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonelab.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _expected(conversations):
    """Nodes of a trie from ``{id: ((role, text), ...)}``, by brute force."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = set()
    for path, found in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(path))))
        children = [p for p in below if len(p) == len(path) + 1]
        rows.add((min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children),
                  sum(not any(q[:-1] == p for q in members if q) for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _found(turns, ids=None):
    nodes = prefix_trie.with_end_digests(prefix_trie.build_trie(turns, ids))
    rows = [tuple(r)[2:] for r in nodes.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("piece, shard", [(1 << 12, 1 << 18), (3, 20)])
def test_nodes_match_brute_force(spark, monkeypatch, piece, shard):
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", piece)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard)
    pick = random.Random(piece)
    # Made-up conversations: shared openings, exact copies, one that is a prefix of others, a long one, odd texts.
    made = {7 * i: tuple((pick.choice(["user", "assistant"]), pick.choice(["hi", "", "é!"])) for _ in range(pick.randrange(1, 7)))
            for i in range(60)}
    made |= {1000 + i: (("user", "same"),) * 5 for i in range(30)}
    made |= {2000: tuple(("user", str(i)) for i in range(200)), 2001: tuple(("user", str(i)) for i in range(150)), 2002: (("", "long " * 20_000),)}
    rows = [(c, i, r or None, t or None) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody")], TURNS).withColumn("depth", F.lit("x")).repartition(3)
    ids = spark.createDataFrame([(7,), (5000,), (5000,), (None,)], "conv_id long")
    assert _found(turns, ids) == _expected(made | {5000: ()})


def test_turns_without_number_come_first_and_repeated_turns_count(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "b"), (2, 6, "user", "b")]
    made = {1: (("user", "a"), ("user", "b")), 2: (("user", "a"), ("user", "b"), ("user", "b"))}
    assert _found(spark.createDataFrame(rows, TURNS)) == _expected(made)
    assert _found(spark.createDataFrame([], TURNS)) == set()


def test_slots_are_minimal_and_reject_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (2, 5000), np.uint64)
    keys[0, :50] = keys[0, 50]
    table = prefix_trie.SlotTable(*keys)
    assert sorted(table.find(*keys)) == list(range(5000))
    assert (table.find(keys[0], keys[1] + np.uint64(1)) == -1).all()
    assert len(prefix_trie.SlotTable(keys[0, :0], keys[1, :0]).find(*keys[:, :0])) == 0
