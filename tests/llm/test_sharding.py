import random
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from tonelab.llm import sharding


def _jump(key, shards):
    """Jump consistent hashing as published, on unsigned 64-bit integers."""
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        following = int((at + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_matches_the_published_loop(spark):
    pick = random.Random(4)
    keys = [0, -1, 1, 2 ** 63 - 1, -2 ** 63, *[pick.getrandbits(64) - 2 ** 63 for _ in range(300)]]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 40, 1000):
        found = rows.select("key", sharding.jump_hash(F.col("key"), shards).alias("shard")).collect()
        assert all(r.shard == _jump(r.key % 2 ** 64, shards) for r in found)


def test_layout(spark):
    texts = [*ODD_TEXTS, *sentences(9, 400)]
    rows = sharding.shard_layout(documents(spark, texts), 8).collect()
    assert len(rows) == len(texts)
    slots = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 8 for r in rows) < len(rows) / 4


def test_repeated_null_and_no_keys(spark):
    rows = documents(spark, ["a", "a", "b", "c"], doc_id=[1, 1, None, None])
    found = sharding.shard_layout(rows, 3).collect()
    assert len({r.shard for r in found if r.doc_id == 1}) == len({r.shard for r in found if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in found}) == 4
    assert sharding.shard_layout(rows.limit(0), 3).count() == 0
    assert sharding.assign_shards(rows, 3).columns == [*rows.columns, "shard"]
