"""The dashboard as one job: series, statistics, KPI cards, ranking, totals.

The filtered star join is computed once and persisted; every panel is an
aggregate of it. Nothing is collected: the panels come back as DataFrames,
or as one DataFrame of JSON rows tagged by panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import kpis, series, stats
from ..operators.star import Filter, star_join
from ..sources.tables import Tables

# What the page shows when it opens: the mean temperature of 2020 to 2024, by month.
OPENING_VIEW = Filter(codes=["temperature_2m_mean"], start="2020-01-01", end="2024-12-31")


@dataclass
class Dashboard:
    series: DataFrame
    stats: DataFrame
    kpi_cards: DataFrame
    ranking: DataFrame
    totals: DataFrame

    def as_rows(self) -> DataFrame:
        """All panels in one DataFrame: (panel, item, document) with JSON rows."""
        parts = []
        for name, df in (
            ("series", self.series),
            ("stats", self.stats),
            ("kpi_cards", self.kpi_cards),
            ("ranking", self.ranking),
            ("totals", self.totals),
        ):
            parts.append(
                df.select(
                    F.lit(name).alias("panel"),
                    F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("document"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dashboard(tables: Tables, flt: Filter = Filter(), aggregation: str = "monthly") -> Dashboard:
    if aggregation not in ("daily", "monthly"):
        raise ValueError("aggregation must be 'daily' or 'monthly'")
    joined = star_join(tables.fact_weather_daily, tables.dim_location, tables.dim_variable, flt).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    rows = series.series_points(joined, aggregation)
    st = stats.period_stats(joined).persist(StorageLevel.MEMORY_AND_DISK)
    return Dashboard(
        series=series.nest_series(rows),
        stats=st,
        kpi_cards=kpis.kpi_cards(st),
        ranking=kpis.rank_by_average(st),
        totals=series.series_totals(rows),
    )
