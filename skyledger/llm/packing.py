"""Packing documents into training sequences: concatenate everything, then cut at a fixed length.

The first pass encodes each document and writes its ids with their place among the ids of the same
task. The tasks' totals then give every document its place in the one long stream of ids, and the
second pass cuts the stream every `length` ids. A document across a cut becomes several pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import small_batches, sums_before, written
from .tokens import END_ID, encoder

LENGTH = 4096


def token_table(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit, with the end id), doc_tokens, and the place: task, start_in_task."""
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids = [x + end for x in encoder(tokenizer_path).encode(batch.column(1).to_pylist())]
            sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(np.full(len(ids), task, np.int32)), pa.array(starts)],
                ["doc_id", "ids", "doc_tokens", "task", "start_in_task"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, doc_tokens long, task int, start_in_task long"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Every sequence but the last is full. A null or empty text is its end id alone. Rows are packed
    one by one, so repeated rows and null ids keep their own pieces; other columns are not read.
    """
    tokens = written(token_table(docs, tokenizer_path, id_col, text_col), "packing-tokens")
    placed = tokens.join(F.broadcast(sums_before(tokens, "task", "doc_tokens")), "task")  # one row per task
    place = placed.select("doc_id", "ids", "doc_tokens", (F.col("before") + F.col("start_in_task")).alias("at"))

    def piece(k):
        start = F.greatest(k * length - F.col("at"), F.lit(0))
        n = F.least((k + 1) * length - F.col("at"), F.col("doc_tokens")) - start
        ids = F.substring(F.col("ids"), (4 * start + 1).cast("int"), (4 * n).cast("int"))
        return F.struct(start.alias("start"), n.alias("length"), ids.alias("ids"), k.alias("sequence_id"), (F.col("at") + start - k * length).alias("offset"))

    last = F.col("at") + F.col("doc_tokens") - 1
    cuts = F.sequence(F.floor(F.col("at") / length), F.floor(last / length))
    pieces = place.select("doc_id", "doc_tokens", F.explode(F.transform(cuts, piece)).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
