"""Placing documents on shards through one lookup table.

Every shard has its own preferred order of the slots of a prime-sized table. The shards take turns, each
claiming the first slot of its order that is still free, until the table is full. All shards then own
equally many slots (one more at most), and when a shard comes or goes few other slots change hands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
"""A prime well above the number of shards; it also bounds the broadcast table."""
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _is_prime(number: int) -> bool:
    return number > 1 and all(number % i for i in range(2, int(number ** 0.5) + 1))


def claim_slots(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The owner of each slot. The order in which ``shards`` are listed does not matter."""
    shards = sorted(set(shards))
    if not shards or not _is_prime(slots) or slots < len(shards):
        raise ValueError("needs at least one shard and a prime number of slots, no fewer than shards")
    digests = [hashlib.sha256(shard.encode()).digest() for shard in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owners: list[str | None] = [None] * slots
    left = slots
    while left:
        for i, shard in enumerate(shards[:left] if left < len(shards) else shards):
            while owners[place[i]] is not None:
                place[i] = (place[i] + step[i]) % slots
            owners[place[i]] = shard
            left -= 1
    return owners


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """The rows with ``slot`` and ``shard`` (replacing columns of these names), by a hash of ``key``.

    Rows with equal keys share a shard; rows without a key share one too.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(enumerate(claim_slots(shards, slots))), "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    placed = docs.withColumn("slot", slot)
    return placed.drop("shard").join(F.broadcast(table), "slot").select(
        *[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard out of 64."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
