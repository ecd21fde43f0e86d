"""The location list: reading it strictly, choosing entries, planning requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.filters import any_of, city_matches
from ..schemas import LOCATION_LIST

LOCATION_COLUMNS = ["entry_id", "city", "country", "latitude", "longitude", "timezone", "listed_at"]
REQUIRED_FIELDS = ["city", "country", "latitude", "longitude", "timezone"]


class LocationListError(ValueError):
    """The location list holds an entry that breaks its schema."""

    def __init__(self, entry_id):
        super().__init__(f"invalid location list entry {entry_id}: all five fields are required")
        self.entry_id = entry_id


class NoMatchingLocation(ValueError):
    """A city filter matched no listed location."""


def check_locations(location_list: DataFrame) -> None:
    """Refuse a list with an entry that lacks one of the five fields.

    One invalid entry fails the whole list, as it is validated as one
    document; the error names the first offending entry_id. The check is one
    distributed aggregate that returns a single row.
    """
    invalid = any_of([F.col(c).isNull() for c in REQUIRED_FIELDS])
    bad = location_list.where(invalid).agg(F.count("*").alias("n"), F.min("entry_id").alias("first")).first()
    if bad["n"]:
        raise LocationListError(bad["first"])


def read_locations(location_list: DataFrame) -> DataFrame:
    """Every entry in entry_id order, after checking that all are valid."""
    check_locations(location_list)
    return location_list.select(*LOCATION_COLUMNS).orderBy("entry_id")


def read_location_file(spark: SparkSession, path: str, one_document: bool = True) -> DataFrame:
    """The entries of JSON location files: one array of objects per file, or else one object per line.

    A field of the wrong type is read as missing, which check_locations refuses.
    Entries without entry_id are numbered in file order.
    """
    opts = {"multiLine": str(one_document), "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    entries = spark.read.schema(LOCATION_LIST).options(**opts).json(path)
    return entries.withColumn("entry_id", F.coalesce("entry_id", F.monotonically_increasing_id())).select(*LOCATION_COLUMNS)


def select_locations(entries: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Entries whose city matches a name case-insensitively; all when none given.

    Raises NoMatchingLocation when names are given and none matches.
    """
    pred = city_matches(F.col("city"), cities)
    if pred is None:
        return entries
    chosen = entries.where(pred)
    if chosen.isEmpty():
        raise NoMatchingLocation(f"no listed city matches {list(cities)}")
    return chosen


def latest_entries(entries: DataFrame) -> DataFrame:
    """The winning entry per (city, country): latest (listed_at, entry_id).

    Keys compare exactly. max over a struct is combined map-side.
    """
    best = F.max(F.struct("listed_at", "entry_id", "latitude", "longitude", "timezone"))
    return entries.groupBy("city", "country").agg(best.alias("w")).select(
        "city",
        "country",
        F.col("w")["latitude"].alias("latitude"),
        F.col("w")["longitude"].alias("longitude"),
        F.col("w")["timezone"].alias("timezone"),
        F.col("w")["listed_at"].alias("listed_at"),
        F.col("w")["entry_id"].alias("entry_id"),
    )


def plan_requests(
    entries: DataFrame,
    codes: Sequence[str],
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """One archive request per listed location for [start, end].

    The request carries the entry's coordinates and time zone unchanged, the
    dates as yyyy-MM-dd and the variable codes joined with ','.
    """
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return latest_entries(entries).select(
        "city",
        "country",
        "latitude",
        "longitude",
        F.lit(start.isoformat()).alias("start_date"),
        F.lit(end.isoformat()).alias("end_date"),
        F.lit(",".join(codes)).alias("daily"),
        "timezone",
    )


def plan_refresh_requests(
    entries: DataFrame,
    codes: Sequence[str],
    as_of: dt.date | str,
    lookback_days: int,
) -> DataFrame:
    """Requests for the last lookback_days + 1 days up to as_of."""
    if lookback_days < 0:
        raise ValueError("lookback must not be negative")
    as_of = as_date(as_of)
    return plan_requests(entries, codes, as_of - dt.timedelta(days=lookback_days), as_of)


# The same query in DuckDB SQL: the whole list in entry order.
READ_LOCATIONS_SQL = """
SELECT entry_id, city, country, latitude, longitude, timezone, listed_at
FROM location_list ORDER BY entry_id
"""
