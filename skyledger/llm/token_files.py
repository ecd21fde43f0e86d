"""Token files: each document's ids compressed by themselves, with one dictionary for all.

A file row is a block of documents in id order. It holds their compressed ids back to back, an
index (doc_ids, n_tokens and the offset of each document in the block) and the hash of the
dictionary. So one short document is read by taking its block's row and decompressing its bytes only.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import shared_folder
from .columns import filled, small_batches, sums_before, task_count
from .packing import token_table
from .tokens import END_ID, encoder

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on about this many documents, on this much of each.
SAMPLE_DOCS, SAMPLE_BYTES = 2000, 16 << 10

BLOCKS = """task int, start_in_task long, block_tokens long, first_id long, last_id long, dictionary string,
    doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, data binary"""


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary from the ids of a bounded sample; empty if there is too little to learn from."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sample = token_table(docs.sample(share, seed=3), tokenizer_path).select(F.substring("ids", 1, SAMPLE_BYTES).alias("ids"))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r["ids"]) for r in sample.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


@cache
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write the ids of all documents (doc_id, text) under path, in ascending id order, null ids first.

    A null text counts as empty; each document ends with the end id. path must not exist yet.
    """
    spark, end = docs.sparkSession, np.array([END_ID], "<u4").tobytes()
    trained = train_dictionary(docs, tokenizer_path)
    name = hashlib.sha256(trained).hexdigest()
    spark.range(1).select(F.lit(name).alias("dictionary"), F.lit(bytearray(trained)).alias("data")).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained))
        task, at = TaskContext.get().partitionId(), 0
        doc_ids, sizes, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in frames])
            known = [i for i in doc_ids if i is not None]
            row = [task, at, sum(sizes), min(known, default=None), max(known, default=None), name, doc_ids, sizes, [0, *ends[:-1].tolist()], b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_TYPES)], BLOCK_NAMES)

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer_path).encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4 + 1)
                frames.append(packer.compress(ids + end))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    at += sum(sizes)
                    doc_ids, sizes, frames, held = [], [], [], 0
        if frames:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text").alias("text"))
    n_bytes = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    in_order = rows.repartitionByRange(task_count(spark, n_bytes), "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


BLOCK_NAMES = ["task", "start_in_task", "block_tokens", "first_id", "last_id", "dictionary", "doc_ids", "n_tokens", "offsets", "data"]
BLOCK_TYPES = [pa.int32(), *[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files: doc_id, start (ids of all documents before it), n_tokens, ids."""
    files = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    placed = files.join(F.broadcast(sums_before(files, "task", "block_tokens")), "task")  # one row per task
    blocks = placed.select((F.col("before") + F.col("start_in_task")).alias("start"), "dictionary", "doc_ids", "n_tokens", "offsets", "data")
    return _documents(blocks, path)


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """One document (or the rows that share its id); blocks of other ids are skipped by the files' own statistics."""
    files = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(f"first_id <= {int(doc_id)} and last_id >= {int(doc_id)}")
    index = F.filter(F.arrays_zip("doc_ids", "n_tokens", "offsets", F.slice(F.concat("offsets", F.array(F.octet_length("data").cast("long"))), 2, F.size("offsets")).alias("ends")), lambda d: d["doc_ids"] == doc_id)
    found = files.select("dictionary", "data", F.explode(index).alias("d"))
    one = found.select(
        F.lit(0).cast("long").alias("start"), "dictionary", F.array("d.doc_ids").alias("doc_ids"), F.array("d.n_tokens").alias("n_tokens"),
        F.array(F.lit(0).cast("long")).alias("offsets"), F.substring("data", (F.col("d.offsets") + 1).cast("int"), (F.col("d.ends") - F.col("d.offsets")).cast("int")).alias("data"),
    )
    return _documents(one, path).drop("start")


def _documents(blocks: DataFrame, path: str) -> DataFrame:
    stored = blocks.sparkSession.read.parquet(f"{path}/dictionary").first()
    name, trained = stored["dictionary"], bytes(stored["data"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))
        for batch in batches:
            for start, dictionary, doc_ids, sizes, offsets, data in zip(*(c.to_pylist() for c in batch.columns)):
                if dictionary != name:
                    raise ValueError(f"these documents need dictionary {dictionary}, the files hold {name}")
                ids = [unpacker.decompress(data[a:b]) for a, b in zip(offsets, [*offsets[1:], len(data)])]
                starts = start + np.cumsum(sizes) - np.array(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def new_folder(spark: SparkSession) -> str:
    """A path for new token files in the shared folder."""
    return f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex[:12]}"
