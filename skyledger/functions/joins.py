"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import BROADCAST_MAX_ROWS


def dimension(df: DataFrame) -> DataFrame:
    """A dimension read from files, joined without a hint.

    The planner broadcasts it only when its estimated size is under
    spark.sql.autoBroadcastJoinThreshold and otherwise shuffles both sides;
    AQE re-plans with the real size once the dimension side has run. That
    size check costs no extra job, unlike small_side.
    """
    return df


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark df for broadcast when it has at most max_rows rows.

    The bound is checked with a bounded count (it stops reading after
    max_rows + 1 rows). A larger side is returned unmarked, so the join falls
    back to a shuffle join that AQE can still turn into a broadcast at run
    time when the filtered side proves small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
