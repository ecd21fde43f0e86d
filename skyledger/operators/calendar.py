"""The calendar dimension, generated from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_key
from ..settings import CALENDAR_END, CALENDAR_START

# Full English month and weekday names (not the three-letter forms).
MONTH_NAME_PATTERN = "MMMM"
DAY_NAME_PATTERN = "EEEE"


def calendar_days(start: dt.date, end: dt.date) -> int:
    return max((end - start).days + 1, 0)


def build_calendar(
    spark: SparkSession,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
) -> DataFrame:
    """One row per day from start to end, both included, with its attributes.

    day_of_week counts from 0 = Sunday, so the weekend is 0 and 6. The row
    count is known from the range (5,844 for 2015 to 2030), which is what
    lets the star join broadcast it.
    """
    start, end = as_date(start), as_date(end)
    n = calendar_days(start, end)
    days = spark.range(0, n, numPartitions=max(1, min(8, n // 2000 + 1))).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    return days.select(date_key(F.col("date")).alias("date_id"), "date", *[value.alias(name) for name, value in day_attributes(F.col("date")).items()])


def day_attributes(date: Column) -> dict[str, Column]:
    """The calendar's columns behind the date, by name."""
    day_of_week = (F.dayofweek(date) - 1).cast("short")
    return {
        "year": F.year(date).cast("short"),
        "quarter": F.quarter(date).cast("short"),
        "month": F.month(date).cast("short"),
        "month_name": F.date_format(date, MONTH_NAME_PATTERN),
        "day": F.dayofmonth(date).cast("short"),
        "day_of_week": day_of_week,
        "day_name": F.date_format(date, DAY_NAME_PATTERN),
        "is_weekend": day_of_week.isin(0, 6),
    }


def missing_calendar_days(stored: DataFrame, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END) -> DataFrame:
    """The calendar rows of start to end whose date_id is not stored."""
    return build_calendar(stored.sparkSession, start, end).join(stored.select("date_id"), "date_id", "left_anti")


def wrong_attributes() -> Column:
    """For each stored calendar row, the names of the columns that don't fit its date_id.

    Only date_id itself is named if it is no real day.
    """
    day = F.try_to_date(F.lpad(F.col("date_id").cast("string"), 8, "0"), "yyyyMMdd")
    right = {"date": day} | day_attributes(day)
    names = F.array(*[F.when(~F.col(name).eqNullSafe(value), name) for name, value in right.items()])
    return F.when(day.isNull(), F.array(F.lit("date_id"))).otherwise(F.array_compact(names))


# The calendar of 2015 to 2030 in DuckDB SQL (used by the DuckDB SQL of the queries).
CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date
FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
"""
