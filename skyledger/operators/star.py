"""The star join and the measurement filters on top of it.

star_join is the base of every analytic query: the fact inner-joined to the
location, calendar and variable dimensions. The dimensions are small and are
broadcast (the calendar by construction, the others by the planner's size check),
so the fact is scanned once and never shuffled by the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import filters
from ..functions.dates import date_literal_key
from ..functions.joins import dimension
from ..settings import CALENDAR_END, CALENDAR_START
from .calendar import CALENDAR_SQL, build_calendar

STAR_COLUMNS = [
    "location_id",
    "city",
    "country",
    "date",
    "variable_code",
    "variable_name",
    "unit",
    "value",
    "loaded_at",
]


@dataclass(frozen=True)
class Filter:
    """The dashboard filter. Empty lists and None bounds mean "not given"."""

    cities: Sequence[str] | None = None
    codes: Sequence[str] | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None


def star_join(
    fact: DataFrame,
    dim_location: DataFrame,
    dim_variable: DataFrame,
    flt: Filter | None = None,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Fact rows with a parent in all three dimensions, with their attributes.

    With a filter, the city predicate runs on dim_location, the code on
    dim_variable and the date bounds on the calendar, and the bounds are
    repeated on the fact's date_id (and month_id when the fact carries it)
    so they reach the Parquet scan as pushed filters.
    """
    flt = flt or Filter()
    spark = fact.sparkSession
    locations = filters.keep(
        dim_location.select("location_id", "city", "country"),
        filters.city_matches(F.col("city"), flt.cities),
    )
    variables = filters.keep(
        dim_variable.select(
            "variable_id",
            F.col("code").alias("variable_code"),
            F.col("name").alias("variable_name"),
            "unit",
        ),
        filters.code_matches(F.col("variable_code"), flt.codes),
    )
    calendar = filters.keep(
        build_calendar(spark, calendar_start, calendar_end).select("date_id", "date"),
        filters.date_within(F.col("date"), flt.start, flt.end),
    )
    facts = fact.where(
        F.col("date_id").between(date_literal_key(calendar_start), date_literal_key(calendar_end))
    )
    facts = filters.keep(facts, filters.date_id_within(F.col("date_id"), flt.start, flt.end))
    if "month_id" in fact.columns:
        facts = filters.keep(
            facts, filters.date_id_within(F.col("month_id") * 100 + 1, _month_floor(flt.start), flt.end)
        )
    facts = facts.select("location_id", "date_id", "variable_id", "value", "loaded_at")
    joined = (
        facts.join(F.broadcast(calendar), "date_id")
        .join(dimension(variables), "variable_id")
        .join(dimension(locations), "location_id")
    )
    return joined.select(*STAR_COLUMNS)


def _month_floor(start):
    if start is None:
        return None
    start = filters.as_date(start)
    return start.replace(day=1)


def filter_measurements(joined: DataFrame, flt: Filter | None = None) -> DataFrame:
    """Apply any of the city, code and date filters to star_join rows."""
    flt = flt or Filter()
    pred = filters.all_of(
        [
            filters.city_matches(F.col("city"), flt.cities),
            filters.code_matches(F.col("variable_code"), flt.codes),
            filters.date_within(F.col("date"), flt.start, flt.end),
        ]
    )
    return filters.keep(joined, pred)



# The same query in DuckDB SQL (stored tables as views): the star join without filters.
STAR_JOIN_SQL = f"""
SELECT f.location_id, l.city, l.country, c.date, v.code AS variable_code,
       v.name AS variable_name, v.unit, f.value, f.loaded_at
FROM fact_weather_daily f
JOIN dim_location l ON l.location_id = f.location_id
JOIN ({CALENDAR_SQL}) c ON c.date_id = f.date_id
JOIN dim_variable v ON v.variable_id = f.variable_id
"""
