"""Removing passages that an earlier document already holds.

A byte goes if it lies in a string of `length` bytes that also starts in a document with a smaller
id. In the order of all suffixes, the nearest places of smaller ids before and after a suffix hold
its longest previous factor: the longest string that an earlier document shares with it. A string
goes if that factor is at least `length` long. Only text around shared content needs to be put in
order: of each string, the least of its short substrings by hash is its anchor, so equal strings have
equal anchors.

1. Of equal texts the one with the smallest id is compared; the others go whole.
2. Anchors that only one text holds are dropped, and with them nearly all text.
3. The strings of one anchor in one document form a stretch of text. Where a smaller id holds the
   same stretch, all of it goes.
4. The different stretches of one anchor are sorted by their suffixes, and factor lengths decide.
   Anchors in very many different stretches would hold up one task: their strings are grouped by Spark.

A key that holds over a thousandth of the rows meets its group by broadcast (there are under a thousand
such keys), so no task of a join receives all its rows. Large tables are grouped and joined in shares of
the anchors, and released once nobody reads them, which keeps the disk space small beside the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import filled, release, written, written_by_share

LENGTH = 50
ANCHOR = 20
SORTED_TOGETHER = 4000  # different stretches of one anchor that one task sorts at once
COMMON = 1000

_CODES = np.random.default_rng(50).integers(1, 2**63, 256, np.uint64)
_TURN, _SPREAD = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**32 - 1)
STRETCH = ["near", "whole", "doc_id", "row", "first", "last", "part"]


def string_hashes(data: bytes, size: int) -> np.ndarray:
    """The hash of each string of `size` bytes, put together from strings of 1, 2, 4, 8... bytes."""

    def joined(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
        both = (left[: len(right) - apart] * _TURN + right[apart:]) * _SPREAD
        return both ^ (both >> np.uint64(31))

    power, width, hashes, done = _CODES[np.frombuffer(data, np.uint8)], 1, None, 0
    while True:
        if size & width:
            hashes = power if hashes is None else joined(hashes, power, done)
            done += width
        if done == size:
            return hashes
        power, width = joined(power, power, width), 2 * width


def least_places(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each run of `size` hashes, the place of its least one (by the upper half, then the first)."""
    least, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < size:
        step = min(width, size - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return (least & _PLACE).astype(np.int64)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of `length` bytes by its start: where its anchor starts, and the anchor's hash."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    size = min(ANCHOR, length)
    hashes = string_hashes(data, size)
    at = least_places(hashes, length - size + 1)
    return at, hashes[at].view(np.int64)


def stretches(data: bytes, shared: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per run of neighbouring strings with one anchor, if that is in `shared`: the anchor, the first and the last start."""
    at, hashes = anchors(data, length)
    starts = np.flatnonzero(np.isin(hashes, shared))
    cut = np.flatnonzero((np.diff(at[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return hashes[starts[cut]], starts[cut], starts[np.append(cut[1:], len(starts)) - 1] if len(cut) else starts


def nearest_smaller(ids: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """For each place, how many bytes it shares with the nearest place before it that has a smaller id.

    common[i] is what places i - 1 and i share. Places that share fewer than `least` bytes count as 0.
    """
    at, shared = np.arange(len(ids)) - 1, common.copy()
    going = np.flatnonzero((shared >= least) & (ids[at] >= ids))
    while len(going):  # whatever lies between a place and its `at` has no smaller id, so both can jump on
        before = at[going]
        shared[going], at[going] = np.minimum(shared[going], shared[before]), at[before]
        going = going[(shared[going] >= least) & (ids[at[going]] >= ids[going])]
    return np.where(shared >= least, shared, 0)


def previous_factors(texts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest previous factors of the suffixes of `length` bytes or more, from their suffix order.

    Returns each suffix's text, its start there, and how many bytes it shares with a text of a smaller
    id: suffixes are compared up to `length` bytes, shorter factors count as 0.
    """
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(text):
        return text, start, start
    every = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), length)
    suffixes = every[(np.cumsum(sizes) - sizes)[text] + start]
    order = np.argsort(suffixes.view(f"S{length}").ravel(), kind="stable")
    in_order, sorted_ids = suffixes[order], ids[text[order]]
    differs = in_order[1:] != in_order[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    before = nearest_smaller(sorted_ids, np.append(0, common), length)
    after = nearest_smaller(sorted_ids[::-1], np.append(0, common[::-1]), length)[::-1]
    return text[order], start[order], np.maximum(before, after)


def lists(column: pa.ListArray) -> list[np.ndarray]:
    """An Arrow column of lists as one array of numbers per row."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Rows sorted by `key` in tables of about `rows` rows that never part a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            end = int(np.searchsorted(keys, keys[-1]))
            if end:
                yield table.slice(0, end)
                held = table.slice(end).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def meet(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join written rows with their groups (keys, n rows and more), common groups by broadcast."""
    most = rows.count() // COMMON + 1
    common = groups.where(F.col("n") > most).drop("n")  # under COMMON groups, as their rows add up to all rows at most
    rest = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(common), keys).unionByName(rest.join(groups.where(F.col("n") <= most).drop("n"), keys))


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", sorted_together: int = SORTED_TOGETHER
) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and kept (the remaining bytes).

    Texts are taken as UTF-8 bytes, null as empty, and judged as they came in. Strings never cross
    documents. A row without an id has no place in the order, so it loses nothing and takes nothing from
    others; rows that share an id take nothing from each other. Other columns are not read.
    """
    text = filled(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.cast("binary").alias("data"), F.xxhash64(id_col, text).alias("row"))
    known = texts.where(F.col("doc_id").isNotNull()).withColumn("content", F.xxhash64("data"))

    rows = written(known.select("row", "doc_id", "content", F.hash("data").alias("check")).distinct(), "repeats-rows")
    same = rows.groupBy("content", "check").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    every, rows = rows, written(meet(rows, same, ["content", "check"]), "repeats-texts")
    release(every)
    firsts, copies = rows.where("doc_id = first_id").select("row", "content"), rows.where("doc_id > first_id").select("row")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(d, length)[1]) for d in batch["data"].to_pylist()]
            if found:
                contents = np.repeat(batch["content"].to_numpy(), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(contents)], ["anchor", "content"])

    held_by = written(known.select("data", "content").mapInArrow(held, "anchor long, content long"), "repeats-held")

    def common_anchors(share: Column) -> DataFrame:
        several = held_by.where(share).groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high"), F.count(F.lit(1)).alias("n"))
        return several.where("low < high").select("anchor", "n")

    several = written_by_share(common_anchors, "anchor", "repeats-anchors")
    by_content = written_by_share(lambda share: meet(held_by.where(share), several.where(share), ["anchor"]), "anchor", "repeats-shared")
    release(held_by, several)
    shared = by_content.groupBy("content").agg(F.collect_set("anchor").alias("shared")).join(firsts, "content").select("row", "shared")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, r, d, chosen in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "data")), lists(batch["shared"])):
                near, first, last = stretches(d, chosen, length)
                parts = [d[a : b + length] for a, b in zip(first.tolist(), last.tolist())]
                whole = np.array([xxhash.xxh3_64_intdigest(p) for p in parts], np.uint64).view(np.int64)
                columns = [near, whole, np.full(len(near), i), np.full(len(near), r), first, last]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(parts, pa.binary())], STRETCH)

    found = written(known.join(shared, "row").mapInArrow(cut, ", ".join(f"{c} long" for c in STRETCH[:-1]) + ", part binary"), "repeats-stretches")
    release(by_content)
    kinds = found.groupBy("near", "whole").agg(F.min("doc_id").alias("earliest"), F.count(F.lit(1)).alias("n"))
    kinds = written(kinds, "repeats-kinds")
    places = found.drop("part")

    # One text of each kind, by its earliest document, where an anchor has several kinds.
    varied = kinds.groupBy("near").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    chosen = kinds.join(varied, "near").select("near", "whole", F.col("earliest").alias("doc_id"), "kinds")

    def different(share: Column) -> DataFrame:
        parts = found.where(share).select("near", "whole", "doc_id", "part")
        return parts.join(chosen.where(share), ["near", "whole", "doc_id"]).dropDuplicates(["near", "whole"])

    compared = written_by_share(different, "near", "repeats-compared")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "near", sorted_together):
            which, start, factor = previous_factors(group["part"].to_pylist(), group["doc_id"].to_numpy(), length)
            gone = np.flatnonzero(factor >= length)
            gone = gone[np.lexsort((start[gone], which[gone]))]
            which, start = which[gone], start[gone]
            run = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            ends = start[np.append(run[1:], len(start)) - 1] if len(run) else start
            columns = [*(group[c].to_numpy()[which[run]] for c in ("near", "whole", "doc_id")), start[run], ends]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["near", "whole", "doc_id", "from", "to"])

    each = F.explode(F.sequence(F.lit(0), F.octet_length("part") - length)).alias("from")
    strings = compared.where(F.col("kinds") > sorted_together).select("near", "whole", "doc_id", "part", each)
    strings = written(strings.select("near", "whole", "doc_id", F.col("from").cast("long"), F.substring("part", F.col("from") + 1, F.lit(length)).alias("string")), "repeats-strings")
    earliest = strings.groupBy("string").agg(F.min("doc_id").alias("earliest"), F.count(F.lit(1)).alias("n"))
    single = written(meet(strings, earliest, ["string"]).where("earliest < doc_id").select("near", "whole", "doc_id", "from", F.col("from").alias("to")), "repeats-single")
    release(strings)

    def gone(share: Column) -> DataFrame:
        """Starts of the strings that go: row, first, last."""
        later = meet(places.where(share), kinds.where(share), ["near", "whole"]).where("earliest < doc_id").select("row", "first", "last")
        few = compared.where(share & (F.col("kinds") <= sorted_together)).repartition("near").sortWithinPartitions("near")
        runs = few.mapInArrow(sort_suffixes, "near long, whole long, doc_id long, from long, to long").union(single.where(share))
        parts = places.where(share).join(runs, ["near", "whole", "doc_id"])
        return later.union(parts.select("row", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")))

    starts = written_by_share(gone, "near", "repeats-starts")
    release(found, kinds, compared, single)
    removed = starts.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("removed"))
    removed = written(removed.withColumn("copy", F.lit(False)).union(copies.select("row", F.lit(None), F.lit(True))), "repeats-removed")
    release(starts, rows)

    result = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, d, spans, copy in zip(*(batch[c].to_pylist() for c in ("doc_id", "data", "removed", "copy"))):
                spans = [(0, len(d))] if copy and len(d) >= length else [(x["first"], x["last"] + length) for x in spans or []]
                rows.append((i, len(d), *without(d, spans)))
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, r)) for r in rows], result)

    return texts.join(removed, "row", "left").mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without(data: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and the rest."""
    kept, runs, end = [], 0, 0
    for a, b in sorted(spans):
        if a > end or not runs:
            runs += 1
            kept.append(data[end:a])
        end = max(end, b)
    kept.append(data[end:])
    rest = b"".join(kept)
    return len(data) - len(rest), runs, rest
