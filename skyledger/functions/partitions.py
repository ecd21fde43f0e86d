"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Round-robin df over the cluster when its scan has too few splits.

    A large input arrives in many files and row groups and is left as it is
    (no shuffle). A small landing of a few large row groups would otherwise
    be parsed by a few tasks while the other cores wait.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions.

    Given to repartition as a number, it is kept. Otherwise partitions are merged by the size of the rows
    that arrive, which is too much for a task that unfolds them into many more.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def location_share(partitions: int) -> Column:
    """Deals the locations of a month over a few of the partitions, so that it can be written as it lies."""
    return F.pmod(F.hash("location_id"), F.lit(max(2, partitions // 16))).alias("share")
