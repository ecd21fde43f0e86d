"""Per-city statistics over the filtered measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .star import STAR_JOIN_SQL

STATS_COLUMNS = ["city", "variable", "variable_name", "unit", "min", "max", "avg", "count"]


def _stats(joined: DataFrame, keys: list) -> DataFrame:
    # name and unit follow from the (unique) code, so grouping on them is free.
    return joined.groupBy(*keys, F.col("variable_code").alias("variable"), "variable_name", "unit").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("avg"),
        F.count(F.lit(1)).alias("count"),
    )


def period_stats(joined: DataFrame) -> DataFrame:
    """min, max, avg over non-null values and count(*) per (city, variable).

    The country is not a key: namesake cities of different countries merge.
    count includes null values, avg skips them.
    """
    return _stats(joined, ["city"]).select(*STATS_COLUMNS).orderBy("city", "variable")


def period_stats_by_country(joined: DataFrame) -> DataFrame:
    """period_stats with (city, country, variable) as the key."""
    cols = STATS_COLUMNS[:1] + ["country"] + STATS_COLUMNS[1:]
    return _stats(joined, ["city", "country"]).select(*cols).orderBy("city", "country", "variable")


def period_quantiles_approx(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the non-null values per (city, variable).

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches across partitions, so a hot city does not gather its values in
    one place. With accuracy 10,000 the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        joined.where(F.col("value").isNotNull())
        .groupBy("city", F.col("variable_code").alias("variable"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "city",
            "variable",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
        .orderBy("city", "variable")
    )


# The same query in DuckDB SQL of the statistics without filters.
PERIOD_STATS_SQL = f"""
SELECT city, variable_code AS variable, variable_name, unit,
       min(value) AS min, max(value) AS max, avg(value) AS avg, count(*) AS count
FROM ({STAR_JOIN_SQL}) s
GROUP BY city, variable_code, variable_name, unit
ORDER BY city, variable
"""

PERIOD_STATS_BY_COUNTRY_SQL = f"""
SELECT city, country, variable_code AS variable, variable_name, unit,
       min(value) AS min, max(value) AS max, avg(value) AS avg, count(*) AS count
FROM ({STAR_JOIN_SQL}) s
GROUP BY city, country, variable_code, variable_name, unit
ORDER BY city, country, variable
"""
