"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with
no table of ring positions.  Going from n to n + 1 shards moves one document
in n + 1, all of them into the new shard.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.llm.running import with_total_before
from tonelab.llm.tables import free_name, stored

#: Multiplier of the 64-bit linear congruential generator of jump consistent hashing.
_MULTIPLIER = 2862933555777941757
#: Jumps tried before the rare rest; a key needs about ln(shards) of them.
_FIRST_JUMPS = 48


def jump_hash(key: Column, shards: int) -> Column:
    """Jump consistent hash of a bigint key (read as unsigned) onto ``0 .. shards - 1``.

    The generator's products exceed 64 bits, so its state is kept as a decimal.
    """
    modulus = F.lit(Decimal(2 ** 64)).cast("decimal(20,0)")
    unsigned = key.cast("decimal(20,0)") + F.when(key < 0, modulus).otherwise(F.lit(0).cast("decimal(20,0)"))
    start = F.struct(unsigned.cast("decimal(20,0)").alias("state"), F.lit(-1).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("next"))

    def jump(now: Column, _: Column) -> Column:
        state = ((now["state"] * F.lit(Decimal(_MULTIPLIER)).cast("decimal(19,0)") + 1) % modulus).cast("decimal(20,0)")
        top = F.floor(state / F.lit(Decimal(2 ** 33)).cast("decimal(10,0)")).cast("double")
        ahead = F.floor((now["next"] + 1).cast("double") * (F.lit(float(2 ** 31)) / (top + 1.0))).cast("long")
        return F.when(now["next"] < shards, F.struct(state.alias("state"), now["next"].alias("shard"),
                                                     ahead.alias("next"))).otherwise(now)

    def run(begin: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), begin, jump)

    done = run(start, min(shards, _FIRST_JUMPS))
    if shards > _FIRST_JUMPS:
        done = F.when(done["next"] >= shards, done).otherwise(run(done, shards - _FIRST_JUMPS))
    return done["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` to every row of ``docs``; the row's other columns stay as they are.

    If the rows have a column of that name, the new one is called ``shard_``.
    Rows with equal keys share a shard; null is a key like any other.
    """
    return docs.withColumn(free_name(docs, "shard"), jump_hash(F.xxhash64(F.col(key)), shards))


def shard_layout(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: shard, its place there, and its shard if one more were added.

    ``slot`` numbers the documents of a shard from 0 without gaps, in hash
    order.  ``size`` is the text's UTF-8 length plus 16 bytes of framing.
    A null text counts as empty.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    hashed = F.xxhash64("doc_id")
    rows = rows.select("*", jump_hash(hashed, shards).alias("shard"), jump_hash(hashed, shards + 1).alias("grown_shard"),
                       F.xxhash64("doc_id", "text_crc32", "size").alias("order"), F.lit(1).cast("long").alias("one"))
    placed = with_total_before(stored(rows, "shard-rows"), "shard", "order", "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
