"""Maintaining the variable and location dimensions.

Both are insert-or-update on a natural key with stable surrogate ids: a key
keeps its id forever, and new keys are numbered from max(id) + 1 in a fixed
key order, so a re-run assigns nothing new and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import number_rows
from ..sources.locations import latest_entries

VARIABLE_COLUMNS = ["variable_id", "code", "name", "unit", "category", "description"]
LOCATION_COLUMNS = ["location_id", "city", "country", "latitude", "longitude", "timezone", "created_at"]


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).first()["m"]


def new_variables(catalog: DataFrame, dim_variable: DataFrame) -> DataFrame:
    """Catalogue codes missing from the dimension, with their new ids.

    Ids continue from max(variable_id) in catalog_pos order. Codes match
    exactly (case-sensitive).
    """
    missing = catalog.join(dim_variable.select("code"), "code", "left_anti")
    start = _max_id(dim_variable, "variable_id") + 1
    numbered = number_rows(missing, ["catalog_pos"], start, "variable_id")
    return numbered.select(*VARIABLE_COLUMNS)


def seed_variables(catalog: DataFrame, dim_variable: DataFrame) -> DataFrame:
    """The variable dimension after seeding: stored rows unchanged plus new ones."""
    return dim_variable.select(*VARIABLE_COLUMNS).unionByName(new_variables(catalog, dim_variable))


def _rounded(c: str):
    # Coordinates are stored as decimal(8,5), rounded half away from zero.
    return F.col(c).cast("decimal(8,5)")


def location_upsert_plan(
    entries: DataFrame, dim_location: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Every key of the dimension or the list, with its row after the upsert.

    Columns: the dimension's columns plus `change`: 'inserted' for a listed
    key not stored, 'kept' for a stored key not listed, 'updated' when the
    stored coordinates or time zone differ from the winning entry's
    (coordinates compared after rounding to 5 decimals), else 'unchanged'.
    """
    listed = latest_entries(entries).select(
        "city",
        "country",
        _rounded("latitude").alias("n_lat"),
        _rounded("longitude").alias("n_lon"),
        F.col("timezone").alias("n_tz"),
        F.lit(True).alias("listed"),
    )
    stored = dim_location.select(*LOCATION_COLUMNS).withColumn("stored", F.lit(True))
    j = stored.join(listed, ["city", "country"], "full_outer")
    is_new = F.col("stored").isNull()
    created = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")

    new_keys = j.where(is_new).select("city", "country")
    start = _max_id(dim_location, "location_id") + 1
    new_ids = number_rows(new_keys, ["city", "country"], start, "new_id")

    j = j.join(new_ids, ["city", "country"], "left")
    differs = (
        (F.col("latitude") != F.col("n_lat"))
        | (F.col("longitude") != F.col("n_lon"))
        | (F.col("timezone") != F.col("n_tz"))
    )
    change = (
        F.when(is_new, F.lit("inserted"))
        .when(F.col("listed").isNull(), F.lit("kept"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    take_new = F.col("listed").isNotNull()
    return j.select(
        F.coalesce(F.col("location_id"), F.col("new_id")).alias("location_id"),
        "city",
        "country",
        F.when(take_new, F.col("n_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(take_new, F.col("n_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(take_new, F.col("n_tz")).otherwise(F.col("timezone")).alias("timezone"),
        F.coalesce(F.col("created_at"), created).alias("created_at"),
        change.alias("change"),
    )


def upsert_locations(entries: DataFrame, dim_location: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The location dimension after upserting the list's winning entries."""
    return location_upsert_plan(entries, dim_location, now).select(*LOCATION_COLUMNS)


def location_changes(entries: DataFrame, dim_location: DataFrame) -> DataFrame:
    """What the upsert does to each key, with the id after it."""
    return location_upsert_plan(entries, dim_location).select("city", "country", "location_id", "change")


# The same query in DuckDB SQL of the variable seeding and the location audit.
SEED_VARIABLES_SQL = """
SELECT variable_id, code, name, unit, category, description FROM dim_variable
UNION ALL
SELECT (SELECT coalesce(max(variable_id), 0) FROM dim_variable)
         + row_number() OVER (ORDER BY c.catalog_pos) AS variable_id,
       c.code, c.name, c.unit, c.category, c.description
FROM variable_catalog c
WHERE c.code NOT IN (SELECT code FROM dim_variable)
"""

LOCATION_CHANGES_SQL = """
WITH w AS (
  SELECT city, country,
         CAST(arg_max(latitude, (listed_at, entry_id)) AS DECIMAL(8,5)) AS lat,
         CAST(arg_max(longitude, (listed_at, entry_id)) AS DECIMAL(8,5)) AS lon,
         arg_max(timezone, (listed_at, entry_id)) AS tz
  FROM location_list GROUP BY city, country),
j AS (
  SELECT coalesce(l.city, w.city) AS city, coalesce(l.country, w.country) AS country,
         l.location_id, l.latitude, l.longitude, l.timezone, w.lat, w.lon, w.tz,
         l.location_id IS NULL AS is_new, w.city IS NULL AS unlisted
  FROM dim_location l FULL OUTER JOIN w ON l.city = w.city AND l.country = w.country)
SELECT city, country,
       coalesce(location_id,
                (SELECT max(location_id) FROM dim_location)
                  + row_number() OVER (PARTITION BY is_new ORDER BY city, country)) AS location_id,
       CASE WHEN is_new THEN 'inserted' WHEN unlisted THEN 'kept'
            WHEN latitude <> lat OR longitude <> lon OR timezone <> tz THEN 'updated'
            ELSE 'unchanged' END AS change
FROM j
"""
