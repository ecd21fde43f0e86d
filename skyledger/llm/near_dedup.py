"""Near-duplicate documents: MinHash signatures, a Hamming join over several indexes, and full comparison.

A signature holds some bits of each of 60 minimum hashes, cut into 12 chunks of 5. Two signatures
that differ in fewer than 24 places have, by the pigeonhole principle, a chunk with at most one
difference. So each chunk is indexed five times, once without each of its hashes, and every such
pair meets under a key. At the similarity asked for, 15 differences are usual. Pairs that differ
in more than 30 places are not compared further: fewer than one link in 100,000 lies beyond that.

Documents with equal shingle sets are one class from the start. Under each key, all classes are
compared with the key's smallest and greatest; only classes that this leaves in different components are then
compared with each other. So a large group of near copies costs about one comparison per member,
and no link between components is lost. A passage that many unlike documents share brings them under
common keys. Such pairs never leave the join: it compares short sketches, which hold the signature and
a parity map of the set. The sets differ in at least as many shingles as their maps in bits, so that test
loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
CHUNKS, CHUNK_HASHES, BITS = 12, 5, 14
COMPARED_BITS = 4  # of each hash, when signatures are compared
MAP_BITS = 512
MOST_DIFFERENCES = 30

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 2**63, CHUNKS * CHUNK_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, CHUNKS * CHUNK_HASHES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of hashed word shingles, sorted. A shorter text is one shingle; one without words has none.

    Words are split at ASCII white space, and A-Z count as a-z.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k : len(words) - size + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Some bits of the least value that each of the random functions gives over the set."""
    least = np.min([(hashes[i : i + 4096, None] * _FACTORS + _TERMS).min(0) for i in range(0, len(hashes), 4096)], 0)
    return ((least >> np.uint64(5)) & np.uint64(2**BITS - 1)).astype(np.uint16)


def index_keys(places: np.ndarray) -> np.ndarray:
    """A signature's keys: for each chunk and each hash left out of it, the other hashes' bits and the two places."""
    bits, keys = places.astype(np.uint64).reshape(CHUNKS, CHUNK_HASHES), []
    for left_out in range(CHUNK_HASHES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_HASHES) + np.uint64(left_out)
        for k in range(CHUNK_HASHES):
            if k != left_out:
                key = (key << np.uint64(BITS)) | bits[:, k]
        keys.append(key)
    return np.concatenate(keys).astype(np.int64)


def sketch(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What pairs are first compared by, as 64-bit numbers: the set's size, the signature and the parity map.

    Of the signature, each number holds one bit of all hashes. A bit of the map tells whether an odd number of shingles falls on it.
    """
    bits = places.astype(np.int64) >> np.arange(COMPARED_BITS)[:, None] & 1
    odd = np.bincount((hashes % np.uint64(MAP_BITS)).astype(np.int64), minlength=MAP_BITS) & 1
    return np.concatenate([[len(hashes)], (bits << np.arange(CHUNKS * CHUNK_HASHES)).sum(1), np.packbits(odd.astype(bool)).view(np.int64)])


def may_be_similar(a: Column, b: Column, percent: int = SIMILAR_PERCENT) -> Column:
    """Whether two sketches leave it open that the sets share `percent` of their union."""
    apart = [a[k].bitwiseXOR(b[k]) for k in range(1 + COMPARED_BITS + MAP_BITS // 64)]
    places = F.bit_count(reduce(Column.bitwiseOR, apart[1 : 1 + COMPARED_BITS]))
    shingles_apart = reduce(Column.__add__, [F.bit_count(x) for x in apart[1 + COMPARED_BITS :]])
    return (places <= MOST_DIFFERENCES) & ((100 + percent) * shingles_apart <= (100 - percent) * (a[0] + b[0]))


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, set_key (a hash of the whole set), signature and sketch; the last three null for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            places = [signature(s) if len(s) else None for s in sets]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([None if p is None else p.tobytes() for p in places], pa.binary()),
                pa.array([None if p is None else sketch(s, p) for s, p in zip(sets, places)], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature", "sketch"])

    schema = "doc_id long, n_shingles long, set_key binary, signature binary, sketch array<bigint>"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sign, schema)


def index(classes: DataFrame) -> DataFrame:
    """A row (id, key) for each key of each class."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index_keys(np.frombuffer(s, np.uint16)) for s in batch.column(1).to_pylist()]
            if found:
                ids = np.repeat(batch.column(0).to_numpy(), CHUNKS * CHUNK_HASHES)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found))], ["id", "key"])

    return classes.select("id", "signature").mapInArrow(keys, "id long, key long")


def close_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that their sketches do not rule out."""
    left, right = (classes.select(F.col("id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(may_be_similar(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b")


def similar_pairs(pairs: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets share at least `percent` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple = (None, None)
        for batch in batches:
            same = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if seen[0] != right:  # many rows in a row share the right side
                    seen = (right, shingles(right))
                x, y = shingles(left), seen[1]
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    left, right = (docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    texts = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return texts.mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Per linked id, the smallest id that it reaches: rows (id, root); roots themselves have none.

    Links move to the smallest neighbour in turns (large star, small star) until none changes,
    which takes about log(n) turns. Only minima are gathered per id, never its list of neighbours.
    """
    tree, mark = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id != root").distinct().checkpoint(), None
    while True:
        both = tree.union(tree.select("root", "id")).toDF("id", "near")
        least = both.groupBy("id").agg(F.min("near").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.join(least, "id").where("near > id").select(F.col("near").alias("id"), F.col("least").alias("root")).distinct()
        lowest = large.groupBy("id").agg(F.min("root").alias("low"))
        small = large.join(lowest, "id").where("root != low").select("root", "low").union(lowest).toDF("id", "root").distinct()
        tree = small.checkpoint()
        now = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first()
        if now == mark:
            return tree
        mark = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest id among all it is linked to, itself included), kept.

    A null text or one without words has no shingles and no links. Rows with equal ids or without
    an id are defined: equal rows share a component, and a row without an id joins others only by an
    equal set and is not kept beside them. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(signatures(texts), "near-signatures")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("sketch").alias("sketch")
    )
    classes = written(classes, "near-classes")
    entries = written(index(classes.where("id is not null")), "near-index")

    shared = entries.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    in_shared = written(entries.join(shared, "key"), "near-candidates")
    first = in_shared.select(F.col("id").alias("a"), F.explode(F.array("head", "last")).alias("b")).where("a != b")
    first = written(first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near-first")
    links = similar_pairs(close_pairs(first, classes), texts).checkpoint()

    roots = components(links)
    placed = in_shared.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    members = written(placed.join(mixed, "key").join(classes.select("id", "sketch"), "id"), "near-members")
    lower, upper = (members.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "root", "sketch"))) for side in "ab")
    across = lower.join(upper, "key").where(
        (F.col("root_a") < F.col("root_b")) & may_be_similar(F.col("sketch_a"), F.col("sketch_b"))
    )
    second = across.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct().join(first, ["a", "b"], "left_anti")
    more = similar_pairs(second, texts)
    roots = components(links.union(more).checkpoint())
    found = classes.select("set_key", "id").join(roots, "id", "left").select("set_key", F.coalesce("root", "id").alias("root"))
    linked = signed.drop("signature", "sketch").join(found, "set_key", "left")
    component = F.coalesce("root", "doc_id")
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
