"""Column expressions and small readers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.warehouse import shared_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The stored documents; with columns given, only those (and only those are read)."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(*columns) if columns else docs


def filled(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The text's words as an array, in order."""
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with value computed once per row, however often body (or a lambda in it) reads it."""
    return F.transform(F.array(value), body)[0]


def small_batches(batches: Iterator[pa.RecordBatch], n_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about n_bytes, so that what a step holds beside its input stays small.

    A longer row is a batch of its own.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * n_bytes // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def task_count(spark: SparkSession, n_bytes: int, per_task: int = 64 << 20) -> int:
    """Tasks for n_bytes of rows, so that what one task holds stays the same at any input size."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // per_task))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from the files: nothing before them runs again, and a lost executor
    costs nothing that was written. Unlike a checkpoint, the table is compressed. As nobody needs
    the shuffle files behind a written table, Spark removes them once it is complete.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by_share(build: Callable[[Column], DataFrame], key: str, name: str, shares: int = 3) -> DataFrame:
    """Write a table in shares of a hashed key, one after the other, and read them back as one.

    `build` gets the condition that picks a share's rows. Each share's shuffle files are gone before the next
    one starts, so they take only a part of the disk space that the whole table would need at once.
    """
    return reduce(DataFrame.union, [written(build(F.pmod(F.hash(key), F.lit(shares)) == i), name) for i in range(shares)])


def release(*tables: DataFrame) -> None:
    """Empty tables that came from `written` and that nothing reads any more, to free their disk space."""
    for table in tables:
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            table.sparkSession.range(0).write.mode("overwrite").parquet(folder)


def sums_before(df: DataFrame, part: str, value: str) -> DataFrame:
    """Per part, the sum of `value` over all lower parts: a row (part, before) for each.

    A part is one task's rows, so only as many rows as tasks meet in the running sum.
    """
    totals = df.groupBy(part).agg(F.sum(value).alias("total"))
    lower = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("total").over(lower), F.lit(0)).alias("before"))
