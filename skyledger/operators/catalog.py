"""Listings of the stored dimensions and the dashboard's catalogue helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import dimension
from ..functions.text import variable_title
from ..settings import CATEGORY_LABELS


def list_locations(dim_location: DataFrame) -> DataFrame:
    """Stored locations, coordinates as doubles, ordered by city (binary order)."""
    return dim_location.select(
        "location_id",
        "city",
        "country",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "timezone",
    ).orderBy("city")


def list_variables(dim_variable: DataFrame) -> DataFrame:
    """The variable catalogue as stored, ordered by category and code."""
    return dim_variable.select("code", "name", "unit", "category", "description").orderBy(
        "category", "code"
    )


def category_label(category):
    """Display label of a category; an unknown category shows as itself."""
    labels = F.create_map(*[F.lit(x) for kv in CATEGORY_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(labels, category), category)


def variables_by_category(dim_variable: DataFrame) -> DataFrame:
    """One row per category with its label and (code, 'name (unit)') items.

    Items keep the list_variables order (by code within a category).
    """
    return (
        dim_variable.groupBy("category")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("code", variable_title(F.col("name"), F.col("unit")).alias("text")))
            ).alias("items")
        )
        .select("category", category_label(F.col("category")).alias("label"), "items")
        .orderBy("category")
    )


def describe_variables(dim_variable: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Name, unit and title for each requested code, by list position.

    A code that is not stored gets itself as name and '' as unit.
    """
    spark = dim_variable.sparkSession
    wanted = spark.createDataFrame(list(enumerate(codes)), "pos int, code string")
    known = dimension(dim_variable.select("code", "name", "unit"))
    joined = wanted.join(known, "code", "left")
    name = F.coalesce(F.col("name"), F.col("code"))
    unit = F.coalesce(F.col("unit"), F.lit(""))
    return joined.select(
        "pos",
        "code",
        name.alias("name"),
        unit.alias("unit"),
        variable_title(name, unit).alias("title"),
    ).orderBy("pos")


def warehouse_counts(dim_location: DataFrame, dim_variable: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with the stored row counts (repeats and orphans included).

    The three tables are tagged and unioned, then counted by one aggregate
    (partial counts per task, one small final merge).
    """
    tagged = (
        dim_location.select(F.lit("l").alias("t"))
        .unionByName(dim_variable.select(F.lit("v").alias("t")))
        .unionByName(fact.select(F.lit("f").alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == "l").alias("locations"),
        F.count_if(F.col("t") == "v").alias("variables"),
        F.count_if(F.col("t") == "f").alias("measurements"),
    )


# The same query in DuckDB SQL of the listings.
LIST_LOCATIONS_SQL = """
SELECT location_id, city, country, CAST(latitude AS DOUBLE) AS latitude,
       CAST(longitude AS DOUBLE) AS longitude, timezone
FROM dim_location
ORDER BY city
"""

LIST_VARIABLES_SQL = """
SELECT code, name, unit, category, description FROM dim_variable ORDER BY category, code
"""

VARIABLES_BY_CATEGORY_SQL = """
SELECT category,
       CASE category WHEN 'temperature' THEN 'Temperature' WHEN 'precipitation' THEN 'Precipitation'
                     WHEN 'wind' THEN 'Wind' WHEN 'radiation' THEN 'Radiation' ELSE category END AS label,
       list(struct_pack(code := code, text := name || ' (' || unit || ')') ORDER BY code) AS items
FROM dim_variable
GROUP BY category
ORDER BY category
"""

# describe_variables with the whole catalogue requested, in catalogue order.
DESCRIBE_VARIABLES_SQL = """
SELECT CAST(c.catalog_pos - 1 AS INTEGER) AS pos, c.code,
       coalesce(v.name, c.code) AS name, coalesce(v.unit, '') AS unit,
       coalesce(v.name, c.code) || ' (' || coalesce(v.unit, '') || ')' AS title
FROM variable_catalog c LEFT JOIN dim_variable v ON v.code = c.code
ORDER BY pos
"""

WAREHOUSE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM dim_location) AS locations,
       (SELECT count(*) FROM dim_variable) AS variables,
       (SELECT count(*) FROM fact_weather_daily) AS measurements
"""
