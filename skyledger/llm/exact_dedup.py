"""Exact de-duplication by sorting contents.

Sampled splitters cut the order of all texts into ranges of about equal size,
each range is sorted, and a row starts a new group where its whole text
differs from the text before it. The order is (first characters, SHA-256,
id): equal texts are adjacent, keys stay short whatever the texts' length, and
a text held by a large part of the rows is cut into several ranges by id.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .columns import filled, task_count

HEAD_CHARS = 32
SAMPLES_PER_RANGE = 30
MOST_RANGES = 10_000  # so sample and splitters stay small at any size; beyond it ranges grow, and Spark sorts them on disk


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark, for each row, the row of the same text that stays: the one with the greatest id.

    Returns `row` (the input row as a struct, so its column names cannot clash), `keep_id`,
    `group_size`, `kept` and `text_sha256` (lower-case hex). Texts are compared as they are; a
    null text counts as empty. A null id is the least; of rows equal in id and text, one stays.
    An empty table gives an empty result.
    """
    text, row_id = filled(F.col("row")[text_col]), F.col("row")[id_col]
    rows = docs.select(F.struct("*").alias("row"))
    keyed = rows.select("row", F.substring(text, 1, HEAD_CHARS).alias("head"), F.sha2(text, 256).alias("sha"))
    key = F.struct("head", "sha", row_id.alias("id"))
    splitters = _splitters(keyed.select(key.alias("key"), F.octet_length(text).alias("size")))

    in_order = Window.partitionBy("range").orderBy("head", "sha", row_id.desc_nulls_last())
    compared = (
        keyed.withColumn("range", _range_of(key, splitters, docs.schema[id_col].dataType))
        .repartitionById(len(splitters) + 1, F.col("range"))
        .withColumn("text", text)
        .withColumn("starts", ~F.col("text").eqNullSafe(F.lag("text").over(in_order)))
        .drop("text")
    )
    runs = compared.withColumn("run", F.sum(F.col("starts").cast("long")).over(in_order)).withColumn(
        "first", F.last(F.when(F.col("starts"), F.struct(row_id.alias("id"))), ignorenulls=True).over(in_order)
    )
    sized = runs.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("range", "run")))

    # Only a splitter's own text can lie on both sides of a cut, so at most one text per range is counted here.
    cut = keyed.where(F.col("sha").isin(sorted({s["sha"] for s in splitters})))
    whole = cut.groupBy("sha").agg(F.max(F.struct(row_id.alias("id"))).alias("top"), F.count(F.lit(1)).alias("total"))
    return sized.join(F.broadcast(whole), "sha", "left").select(
        "row",
        F.coalesce("top", "first")["id"].alias("keep_id"),
        F.coalesce("total", "n").alias("group_size"),
        (F.col("starts") & (F.col("top").isNull() | F.col("top")["id"].eqNullSafe(row_id))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _splitters(keys: DataFrame) -> list:
    """Keys that cut the sorted rows into ranges of about equal bytes, from a sample of a fixed number of keys per range."""
    total = keys.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    ranges = min(MOST_RANGES, task_count(keys.sparkSession, total["bytes"]))
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(1, total["n"]))
    sample = keys.sample(share, seed=7).orderBy("key").collect()
    step, passed, cuts = sum(r["size"] + 1 for r in sample) / ranges, 0, []
    for r in sample:
        passed += r["size"] + 1
        if passed >= step * (len(cuts) + 1) and (not cuts or cuts[-1] != r["key"]):
            cuts.append(r["key"])
    return cuts


def _range_of(key: Column, splitters: list, id_type) -> Column:
    """How many splitters are not above the key, by binary search."""
    if not splitters:
        return F.lit(0)
    fields = StructType([StructField("head", StringType()), StructField("sha", StringType()), StructField("id", id_type)])
    table = F.from_json(F.lit(json.dumps([s.asDict() for s in splitters], default=str)), ArrayType(fields))  # one constant for all
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))
