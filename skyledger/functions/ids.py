"""Distributed numbering of rows in a key order (surrogate id assignment)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_cols: list[str], first: Column | int, name: str) -> DataFrame:
    """Add `name` = first, first + 1, ... following the order of order_cols.

    The rows are range-partitioned on the order and checkpointed, which fixes
    which partition holds which rows. Each partition then counts its rows,
    a running sum over the (few) partition counts gives its offset, and rows
    are numbered inside their own partition. No step gathers the rows in one
    task. The order columns must identify a row (ties get an arbitrary order).
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order_cols)
    first_col = first if isinstance(first, Column) else F.lit(first)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (first_col + F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_part", "_offset")
    )
