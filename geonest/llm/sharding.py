"""Placing documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, and each claims its first free slot.  All shards so
hold nearly the same number of slots, and a change of the set of shards moves
few documents besides those that must move.  A document's hash names its slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.sources.tables import read_table

# A prime far above the number of shards keeps their shares within a percent of each other.
SLOTS = 65_537
SHARDS = 64


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``shards``."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    at = [crc32(f"start {s}".encode()) % slots for s in shards]
    step = [crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    owners = [-1] * slots
    claimed = 0
    while True:
        for i in range(len(shards)):
            while owners[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owners[at[i]] = i
            claimed += 1
            if claimed == slots:
                return owners


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)``, one row per slot."""
    order = sorted(shards)
    packed = b"".join(i.to_bytes(4, "big") for i in slot_owners(order, slots))
    owner = F.conv(F.hex(F.substring(F.lit(packed), F.col("id").cast("int") * 4 + 1, F.lit(4))), 16, 10).cast("int")
    return spark.range(slots).select(F.col("id").alias("slot"), F.get(F.lit(order), owner).alias("shard"))


def place(df: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``, in place of any such columns it has.

    Rows of equal keys share a shard; a null key is a key like any other.  The
    table has ``slots`` rows whatever the data, so it can be broadcast.
    """
    placed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots))).drop("shard")
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, slots)), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 64 shards: ``doc_id, slot, shard``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return place(docs, F.col("doc_id"), [f"shard-{i:03d}" for i in range(SHARDS)])
