"""Which days to fetch again after a load with failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import CALENDAR_END, CALENDAR_START
from ..sources.locations import latest_entries


def missing_days(assessed: DataFrame) -> DataFrame:
    """city, country and date of each day that a failed payload asked for and that no loaded one delivered.

    Days are merged before they are shuffled, so a location that is fetched again and again sends each day
    once per task. Only locations with a failure are looked at.
    """
    key = ["city", "country"]
    first, last = F.greatest("start_date", F.lit(CALENDAR_START)), F.least("end_date", F.lit(CALENDAR_END))
    failed = assessed.where(~F.col("loaded")).select(*key, first.alias("first"), last.alias("last")).where("first <= last")
    asked = failed.select(*key, F.explode(F.sequence("first", "last")).alias("date")).distinct()
    delivered = assessed.where("loaded").join(failed.select(*key).distinct(), key, "left_semi")
    return asked.join(delivered.select(*key, F.explode("days.time").alias("date")).distinct(), [*key, "date"], "left_anti")


def plan_retries(assessed: DataFrame, entries: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One request for each longest run of missing days of a listed location, with the columns of plan_requests.

    In a run, the date less its rank stays the same. A location has at most one row per calendar day here.
    """
    in_order = Window.partitionBy("city", "country").orderBy("date")
    runs = missing_days(assessed).withColumn("run", F.date_sub("date", F.row_number().over(in_order))).groupBy("city", "country", "run").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return runs.join(latest_entries(entries), ["city", "country"]).select(
        "city", "country", "latitude", "longitude", F.date_format("first", "yyyy-MM-dd").alias("start_date"), F.date_format("last", "yyyy-MM-dd").alias("end_date"), F.lit(",".join(codes)).alias("daily"), "timezone"
    )
