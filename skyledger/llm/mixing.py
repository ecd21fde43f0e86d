"""Mixing sources to target weights by pivotal rounding.

Each source gets a target number of words, so each of its documents should appear target / size
times, which is no whole number. Two documents of a source with open fractions meet, and words move
from one to the other at random, without bias, until one fraction is 0 or 1. The words taken
never change in sum, so a source ends within one document of its target. Documents meet inside
cells of bounded size first; the one left open in each cell meets those of other cells, in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import WORD, filled, written

WEIGHTS = [3, 1, 2]
SHARE = 1.5
MOST_COPIES = 2
CELL_ROWS = 20_000
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Per source: source_size and target words.

    Sources take the weights in turn, by code point with null last. All targets add up to
    share times all words; none exceeds `most` times its source, and what a capped source cannot
    take goes to the others by weight. Capped sources are those with the least size per weight, so
    one pass in that order finds the level at which the rest share.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))  # a short row per source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    capped = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int")).cast("double")).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = capped.withColumn("level", left / F.sum("weight").over(rest))
    # The level only counts from the first source that it does not fill; it is the same for all after it.
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(whole)["level"]
    return level.select("source", "source_size", F.least("cap", F.coalesce(first * F.col("weight"), F.col("cap"))).alias("target"))


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the rows of each (cell, source) meet in order; at most one row of each keeps an open fraction.

    Rows stream through: besides a batch, only the open row is held.
    """
    held = None  # the open row, from an earlier batch
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = list(zip(batch["cell"].to_pylist(), batch["source"].to_pylist()))
        size, part, chance = (batch[c].to_numpy(zero_copy_only=False).tolist() for c in ("size", "part", "chance"))
        a = None
        for b, key in enumerate(keys):
            if a is not None and keys[a] != key:
                a = None
            if not 0 < part[b] < 1:
                continue
            if a is None:
                a = b
                continue
            up = min((1 - part[a]) * size[a], part[b] * size[b])  # words that can move to a
            down = min(part[a] * size[a], (1 - part[b]) * size[b])  # and from a
            moved = up if chance[b] * (up + down) < down else -down
            part[a], part[b] = _near_whole(part[a] + moved / size[a]), _near_whole(part[b] - moved / size[b])
            a = b if 0 < part[b] < 1 else a if 0 < part[a] < 1 else None
        out = batch.set_column(batch.schema.get_field_index("part"), "part", pa.array(part, pa.float64()))
        held = None
        if a is not None:
            held = out.slice(a, 1)
            out = pa.Table.from_batches([out.slice(0, a), out.slice(a + 1)]).combine_chunks()
            yield from out.to_batches()
        else:
            yield out
    if held is not None:
        yield held


def _near_whole(x: float) -> float:
    return round(x) if abs(x - round(x)) < 1e-9 else x


def mix(docs: DataFrame, weights: list[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: `row` (the input row as a struct), size, source_size, target, copies.

    size counts words; a null or empty text has none and is taken as often as its source's whole
    copies say. The choice depends on ids and texts only, so a rerun agrees. Null sources are one
    source. Rows are rounded one by one, so repeated rows and null ids need no care.
    """
    row = F.col("row")
    sized = docs.select(F.struct("*").alias("row")).select(
        "row", row[source_col].alias("source"), F.regexp_count(filled(row[text_col]), F.lit(WORD)).cast("long").alias("size")
    )
    targets = written(source_targets(sized.select("source", "size"), weights, share, most), "mixing-targets")
    cells = -(-docs.count() // CELL_ROWS) or 1
    same = sized["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    hashed = F.xxhash64(row[id_col], filled(row[text_col]))
    open_rows = sized.join(targets, same).select(
        "row", sized["source"], "size", "source_size", "target", F.floor(rate).alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("part"),
        F.pmod(hashed, F.lit(cells)).alias("cell"), _chance(hashed).alias("chance"),
    )
    done = []
    while True:
        dealt = open_rows.repartition(F.col("cell")).sortWithinPartitions("cell", "source", F.col("size").desc(), "chance")
        level = written(dealt.mapInArrow(settle, dealt.schema), "mixing-level")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        if cells == 1:
            done.append(level.withColumn("part", F.round("part")))  # the last open row of a source takes the nearer number
            break
        done.append(level.where(~is_open))
        cells = -(-cells // FAN_IN)
        open_rows = level.where(is_open).withColumn("cell", F.floor(F.col("cell") / FAN_IN))
    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    return settled.select("row", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def _chance(hashed: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.pmod(F.xxhash64(hashed), F.lit(1 << 30)) / float(1 << 30)
