"""Repairs of the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import latest_per_key, months_with_repeats
from ..sources.warehouse import FACT_COLUMNS, Warehouse


def dedupe_facts(wh: Warehouse) -> DataFrame:
    """Keep one row per fact key (the latest loaded), rewriting only the
    months that held a repeated key; returns the whole repaired fact.

    Repeats are found with one aggregate over the keys. The months holding
    them are at most one per calendar month, so their list is collected and
    used as a partition filter; each such month is rewritten in full from
    its de-duplicated rows, and every other month keeps its files.
    """
    fact = wh.fact()
    months = [r["month_id"] for r in months_with_repeats(fact).collect()]
    if months:
        damaged = fact.where(F.col("month_id").isin(months))
        repaired = latest_per_key(damaged).withColumn("month_id", (F.col("date_id") / 100).cast("int"))
        wh.replace_fact_months(repaired)
    return wh.fact().select(*FACT_COLUMNS)
