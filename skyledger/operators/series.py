"""Daily and monthly series, their nested (one record per series) form and JSON.

All work is grouping and sorting on the cluster. A nested series is one
record per (city, variable): its points are bounded by the calendar (one per
day per namesake location), so collecting them into one array is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .star import STAR_JOIN_SQL

SERIES_COLUMNS = ["city", "country", "variable", "variable_name", "unit", "date", "value"]
DOCUMENT_CHARS = 32 << 20


def series_points(joined: DataFrame, aggregation: str = "daily") -> DataFrame:
    """The rows of daily_series or monthly_series in no order, for whoever groups them next."""
    if aggregation not in ("daily", "monthly"):
        raise ValueError("aggregation must be 'daily' or 'monthly'")
    return _daily_points(joined) if aggregation == "daily" else _monthly_points(joined)


def daily_series(joined: DataFrame) -> DataFrame:
    """One row per (filtered) star_join row, ordered by city, variable and date."""
    return _daily_points(joined).orderBy("city", "variable", "date")


def _daily_points(joined: DataFrame) -> DataFrame:
    return joined.select(
        "city",
        "country",
        F.col("variable_code").alias("variable"),
        "variable_name",
        "unit",
        "date",
        "value",
    )


def monthly_series(joined: DataFrame) -> DataFrame:
    """Mean of the non-null values per city, country, variable and month.

    The month is dated on its first day. It is always a mean, also for sums,
    and filters apply before grouping, so a partial month averages only its
    selected days. The aggregate is partial (map-side) then final.
    """
    return _monthly_points(joined).orderBy("city", "variable", "date")


def _monthly_points(joined: DataFrame) -> DataFrame:
    return (
        joined.groupBy(
            "city",
            "country",
            F.col("variable_code").alias("variable"),
            "variable_name",
            "unit",
            F.trunc("date", "month").alias("date"),
        )
        .agg(F.avg("value").alias("value"))
        .select(*SERIES_COLUMNS)
    )


def year_over_year(joined: DataFrame) -> DataFrame:
    """Each monthly mean beside that of the same month one year earlier, with the difference.

    previous_value is null if that month has no row. The year before is looked up in a window
    over the months of one series, which the calendar bounds.
    """
    month = F.year("date") * 12 + F.month("date")
    year_before = Window.partitionBy("city", "country", "variable").orderBy(month).rangeBetween(-12, -12)
    compared = _monthly_points(joined).withColumn("previous_value", F.max("value").over(year_before))
    return compared.select("city", "country", "variable", "unit", "date", "value", "previous_value", (F.col("value") - F.col("previous_value")).alias("change"))


def wide_daily(joined: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per location and day with a column for each code, null where there is no value.

    Of repeated measurements the latest loaded counts, then the greater value. One aggregate chooses
    the winner of every cell, so the fact is shuffled once.
    """
    latest = F.struct("loaded_at", F.col("value").isNotNull().alias("filled"), "value")
    cells = [F.max(F.when(F.col("variable_code") == code, latest))["value"].alias(code) for code in codes]
    return joined.where(F.col("variable_code").isin(list(codes))).groupBy("location_id", "city", "country", "date").agg(*cells)


def _nest(rows: DataFrame, keys: list[str], by_country: bool) -> DataFrame:
    aggs = [
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("data"),
    ]
    if not by_country:
        # Namesakes merge: the series takes the country of its earliest point,
        # the smaller country on a tie.
        aggs.insert(0, F.min(F.struct("date", "country"))["country"].alias("country"))
    nested = rows.groupBy(*keys, "variable_name", "unit").agg(*aggs)
    return nested.select(
        "city", "country", "variable", "variable_name", "unit", "data"
    ).orderBy(*keys)


def nest_series(series_rows: DataFrame) -> DataFrame:
    """Fold series rows into one record per (city, variable), points sorted.

    Points sort by date, then value with null first; repeated dates stay.
    """
    return _nest(series_rows, ["city", "variable"], by_country=False)


def nest_series_by_country(series_rows: DataFrame) -> DataFrame:
    """As nest_series, but one record per (city, country, variable)."""
    return _nest(series_rows, ["city", "country", "variable"], by_country=True)


def series_documents(nested: DataFrame) -> DataFrame:
    """Rows holding {"series": [...]} for the nested series, in their order.

    Up to DOCUMENT_CHARS there is one document, the response the series
    endpoint returns for a dashboard filter. More series are dealt out by
    range to as many documents of about that size as it takes, so no task
    holds more, however large the fact is.
    """
    encoded = nested.select(
        "city",
        "country",
        "variable",
        F.to_json(
            F.struct(
                "city",
                "country",
                "variable",
                "variable_name",
                "unit",
                F.transform(
                    "data",
                    lambda p: F.struct(
                        F.date_format(p["date"], "yyyy-MM-dd").alias("date"), p["value"].alias("value")
                    ),
                ).alias("data"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("item"),
    )
    size = encoded.agg(F.sum(F.length("item"))).first()[0] or 0
    groups = encoded.groupBy()
    if size > DOCUMENT_CHARS:
        dealt = encoded.repartitionByRange(-(-size // DOCUMENT_CHARS), "city", "variable", "country")
        groups = dealt.groupBy(F.spark_partition_id().alias("part"))
    docs = groups.agg(
        F.sort_array(F.collect_list(F.struct("city", "variable", "country", "item"))).alias("items")
    )
    return (docs.orderBy("part") if size > DOCUMENT_CHARS else docs).select(
        F.concat(
            F.lit('{"series":['),
            F.coalesce(F.array_join(F.transform("items", lambda s: s["item"]), ","), F.lit("")),
            F.lit("]}"),
        ).alias("document")
    )


def series_totals(series_rows: DataFrame) -> DataFrame:
    """Number of series that nest_series makes of the rows, and of points in them; 0 and 0 without rows."""
    sizes = series_rows.groupBy("city", "variable", "variable_name", "unit").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.count(F.lit(1)).alias("n_series"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_points"),
    )


# The same query in DuckDB SQL of the series queries without filters.
DAILY_SERIES_SQL = f"""
SELECT city, country, variable_code AS variable, variable_name, unit, date, value
FROM ({STAR_JOIN_SQL}) s
ORDER BY city, variable, date
"""

MONTHLY_SERIES_SQL = f"""
SELECT city, country, variable_code AS variable, variable_name, unit,
       CAST(date_trunc('month', date) AS DATE) AS date, avg(value) AS value
FROM ({STAR_JOIN_SQL}) s
GROUP BY ALL
ORDER BY city, variable, date
"""


def _nest_sql(rows_sql: str, by_country: bool) -> str:
    keys = "city, country, variable" if by_country else "city, variable"
    country = "country" if by_country else "first(country ORDER BY date, country) AS country"
    return f"""
SELECT city, {country}, variable, any_value(variable_name) AS variable_name, any_value(unit) AS unit,
       list(struct_pack(date := date, value := value) ORDER BY date, value NULLS FIRST) AS data
FROM ({rows_sql}) r
GROUP BY {keys}
ORDER BY {keys}
"""


NEST_SERIES_SQL = _nest_sql(DAILY_SERIES_SQL, by_country=False)
NEST_SERIES_BY_COUNTRY_SQL = _nest_sql(DAILY_SERIES_SQL, by_country=True)
MONTHLY_SERIES_NESTED_SQL = _nest_sql(MONTHLY_SERIES_SQL, by_country=False)

SERIES_TOTALS_SQL = f"""
SELECT count(*) AS n_series, coalesce(sum(len(data)), 0) AS n_points
FROM ({NEST_SERIES_SQL}) n
"""


YEAR_OVER_YEAR_SQL = f"""
WITH months AS (
  SELECT city, country, variable_code AS variable, unit, CAST(date_trunc('month', date) AS DATE) AS date, avg(value) AS value
  FROM ({STAR_JOIN_SQL}) GROUP BY ALL)
SELECT m.city, m.country, m.variable, m.unit, m.date, m.value, p.value AS previous_value, m.value - p.value AS change
FROM months m LEFT JOIN months p
  ON m.city = p.city AND m.country = p.country AND m.variable = p.variable AND m.date = p.date + INTERVAL 1 YEAR
"""
