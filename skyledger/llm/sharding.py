"""Sharding through fixed virtual slots.

Each record hashes into one of a fixed number of slots for good. A small,
versioned map says which shard holds each slot; rebalancing or adding a shard
edits that map and moves whole slots, so all other records stay in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.warehouse import shared_folder
from .columns import filled

SLOTS = 4096


def slot_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """One short row per record: doc_id, size (UTF-8 bytes of the text and 1), text_crc32, virtual_slot.

    A null text has no bytes. The slot hashes id and text, so rows that lack an id still spread.
    """
    text = filled(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def edit_map(slot_bytes: list[int], shards: int, old: list[int] | None = None) -> list[int]:
    """The shard of each slot, so that all shards hold nearly the same bytes.

    With an old map, only slots that must leave an overfull (or dropped) shard move. Slots are
    placed from the largest to the smallest, each into the shard that holds least.
    """
    held, new = [0] * shards, [-1] * len(slot_bytes)
    by_size = sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s))
    fair = sum(slot_bytes) / shards
    for s in by_size if old else []:
        if old[s] < shards and held[old[s]] + slot_bytes[s] <= fair:
            new[s] = old[s]
            held[old[s]] += slot_bytes[s]
    for s in by_size:
        if new[s] < 0:
            new[s] = min(range(shards), key=lambda k: (held[k], k))
            held[new[s]] += slot_bytes[s]
    return new


class SlotMap:
    """The stored map: one folder per version, each with a row (virtual_slot, shard) per slot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, version: int, shard_of: list[int]) -> None:
        """Write a version; a version that exists is never changed."""
        table = F.array(*map(F.lit, shard_of))
        slots = self.spark.range(0, len(shard_of), 1, 1).select(F.col("id").cast("int").alias("virtual_slot"))
        slots.withColumn("shard", F.get(table, "virtual_slot")).write.parquet(f"{self.path}/version={version}")

    def load(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={version}")


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's `shard` and its `slot`, the record's place in the shard (0, 1, 2, ... without gaps).

    Places come from counts per task and shard, so neither a shard nor a slot is gathered in one task.
    """
    placed = (
        records.join(F.broadcast(slot_map), "virtual_slot")  # one row per virtual slot
        .withColumn("task", F.spark_partition_id())
        .sortWithinPartitions("shard")
        .withColumn("at", F.monotonically_increasing_id())
        .checkpoint()
    )
    parts = placed.groupBy("task", "shard").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return placed.join(starts, ["task", "shard"]).withColumn("slot", F.col("before") + F.col("at") - F.col("first")).drop("task", "at", "first", "before")


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Put every record into a shard of nearly equal bytes, by a new slot map stored in the shared folder.

    Defined for null ids and texts, repeated rows and empty tables; further columns are not read.
    """
    spark = docs.sparkSession
    records = slot_records(docs, slots=slots).checkpoint()
    held = {r["virtual_slot"]: r["bytes"] for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}  # at most one row per slot
    stored = SlotMap(spark, f"{shared_folder(spark)}/slot-map-{uuid.uuid4().hex[:12]}")
    stored.save(1, edit_map([held.get(s, 0) for s in range(slots)], shards))
    return assign_shards(records, stored.load(1))
