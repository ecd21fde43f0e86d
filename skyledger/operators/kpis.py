"""The dashboard's KPI figures and ranking, computed from period_stats rows.

Everything is grouped by variable, so an empty statistics table gives no
rows (a global aggregate would give one row of nulls).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stats import PERIOD_STATS_SQL


def _extremes() -> list[Column]:
    """Aggregates lo and hi: the least (min, city) and the least (-max, city) of the rows that have both."""
    both = F.col("min").isNotNull() & F.col("max").isNotNull()
    return [
        F.min(F.when(both, F.struct(F.col("min").alias("v"), F.col("city").alias("c")))).alias("lo"),
        F.min(F.when(both, F.struct((-F.col("max")).alias("v"), F.col("city").alias("c")))).alias("hi"),
    ]


def _extreme_columns() -> list[Column]:
    lo, hi = F.col("lo"), F.col("hi")
    return [lo["v"].alias("min_value"), lo["c"].alias("min_city"), (-hi["v"]).alias("max_value"), hi["c"].alias("max_city")]


def _totals() -> list[Column]:
    has_avg = F.col("avg").isNotNull()
    weighted = F.sum(F.when(has_avg, F.col("avg") * F.col("count"))) / F.sum(F.when(has_avg, F.col("count")))
    return [
        weighted.alias("weighted_avg"),
        F.sum("count").cast("long").alias("total_count"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def kpi_extremes(stats: DataFrame) -> DataFrame:
    """Lowest minimum and highest maximum per variable, with the holding city.

    Ties go to the city that sorts first, for both. A variable without values has no row.
    """
    return stats.groupBy("variable").agg(*_extremes()).where("lo is not null").select("variable", *_extreme_columns())


def kpi_totals(stats: DataFrame) -> DataFrame:
    """Count-weighted mean of the city means, total count and row count.

    weighted_avg = sum(avg * count) / sum(count) over rows with a mean.
    """
    return stats.groupBy("variable").agg(*_totals())


def kpi_cards(stats: DataFrame) -> DataFrame:
    """The four KPI cards per variable in one row, from one pass over the statistics."""
    cards = stats.groupBy("variable").agg(F.max("unit").alias("unit"), *_extremes(), *_totals())
    return cards.select("variable", "unit", *_extreme_columns(), "weighted_avg", "n_rows", "total_count")


def rank_by_average(stats: DataFrame) -> DataFrame:
    """Cities ranked per variable by mean, highest first; null means last.

    Equal means keep the statistics order, so the city that sorts first ranks
    higher. The window is partitioned by variable and holds one row per city.
    """
    w = Window.partitionBy("variable").orderBy(F.col("avg").desc_nulls_last(), F.col("city"))
    return (
        stats.select("variable", F.row_number().over(w).alias("rank"), "city", "avg")
        .orderBy("variable", "rank")
    )


# The same query in DuckDB SQL of the KPI figures over the unfiltered statistics.
KPI_EXTREMES_SQL = f"""
SELECT variable,
       min(min) AS min_value, first(city ORDER BY min, city) AS min_city,
       max(max) AS max_value, first(city ORDER BY max DESC, city) AS max_city
FROM ({PERIOD_STATS_SQL}) s
WHERE min IS NOT NULL AND max IS NOT NULL
GROUP BY variable
"""

KPI_TOTALS_SQL = f"""
SELECT variable,
       sum(avg * count) FILTER (WHERE avg IS NOT NULL)
         / sum(count) FILTER (WHERE avg IS NOT NULL) AS weighted_avg,
       sum(count) AS total_count, count(*) AS n_rows
FROM ({PERIOD_STATS_SQL}) s
GROUP BY variable
"""

KPI_CARDS_SQL = f"""
SELECT t.variable, u.unit, e.min_value, e.min_city, e.max_value, e.max_city,
       t.weighted_avg, t.n_rows, t.total_count
FROM ({KPI_TOTALS_SQL}) t
JOIN (SELECT variable, max(unit) AS unit FROM ({PERIOD_STATS_SQL}) s GROUP BY variable) u USING (variable)
LEFT JOIN ({KPI_EXTREMES_SQL}) e USING (variable)
"""

RANK_BY_AVERAGE_SQL = f"""
SELECT variable,
       CAST(row_number() OVER (PARTITION BY variable ORDER BY avg DESC NULLS LAST, city) AS INTEGER) AS rank,
       city, avg
FROM ({PERIOD_STATS_SQL}) s
ORDER BY variable, rank
"""
