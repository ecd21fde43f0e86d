"""Climate reports from the daily values: yearly indices, departures from normal, and a forecast.

All of them look at one location at a time. Its days are bounded by the calendar, so the fact is shuffled once,
by location, and every later grouping and window stays within a task's own rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.partitions import shuffle_partitions
from .series import wide_daily

MISSING = -999.0  # what some stations send for "no value"
LOWEST, HIGHEST, MEAN, RAIN = "temperature_2m_min", "temperature_2m_max", "temperature_2m_mean", "precipitation_sum"
PLACE = ["location_id", "city", "country"]

WET_DAY = 1.0  # millimetres
NORMAL_DAYS = 7  # a day's normal covers this many days before and after each anniversary

FORECAST_DAYS = 7
YEAR = 365.2425
LONGEST_LAG = 30  # after this many days, today's departure says nothing more
FIRST_GUESS = 15.0  # for a location without any value yet: about the mean temperature of the earth's surface


def daily_values(joined: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per location and day with a column for each code; -999 counts as no value."""
    # Later steps unfold each day into many rows, so partitions are small and stay so.
    days = wide_daily(joined.repartition(4 * shuffle_partitions(joined), "location_id"), codes)
    return days.select(*PLACE, "date", *[F.when(F.col(c) != MISSING, F.col(c)).alias(c) for c in codes])


def climate_indices(joined: DataFrame) -> DataFrame:
    """Per location and calendar year: frost days, tropical nights, ice and summer days, heaviest rain, longest spells.

    A day without a value ends a spell, and so does the year. Columns of a variable without any value in the year
    are null; rx5day also is where no five consecutive days have a value.
    """
    year = ["location_id", "year"]
    day = F.unix_date("date")
    days = daily_values(joined, [LOWEST, HIGHEST, RAIN]).where(F.coalesce(LOWEST, HIGHEST, RAIN).isNotNull()).withColumn("year", F.year("date"))
    five = Window.partitionBy(*year).orderBy(day).rangeBetween(-4, 0)
    alike = Window.partitionBy(*year, "wet").orderBy(day)
    marked = (
        days.withColumn("five_days", F.when(F.count(RAIN).over(five) == 5, F.sum(RAIN).over(five)))
        .withColumn("wet", F.col(RAIN) >= WET_DAY)
        .withColumn("spell", day - F.row_number().over(alike))  # the same for consecutive days of one kind
    )
    n = lambda condition: F.count_if(condition)
    spells = marked.groupBy(*PLACE, "year", "wet", "spell").agg(
        F.count(F.lit(1)).alias("length"), F.count(LOWEST).alias("n_lowest"), F.count(HIGHEST).alias("n_highest"),
        n(F.col(LOWEST) < 0).alias("frost"), n(F.col(LOWEST) > 20).alias("tropical"), n(F.col(HIGHEST) < 0).alias("ice"), n(F.col(HIGHEST) > 25).alias("summer"),
        F.max(RAIN).alias("rx1day"), F.max("five_days").alias("rx5day"),
    )
    total = lambda name, known: F.when(F.sum(known) > 0, F.sum(name)).cast("int")
    longest = lambda kind: F.when(F.count("wet") > 0, F.coalesce(F.max(F.when(kind, F.col("length"))), F.lit(0))).cast("int")
    return spells.groupBy(*PLACE, "year").agg(
        total("frost", "n_lowest").alias("frost_days"), total("tropical", "n_lowest").alias("tropical_nights"),
        total("ice", "n_highest").alias("ice_days"), total("summer", "n_highest").alias("summer_days"),
        F.max("rx1day").alias("rx1day"), F.max("rx5day").alias("rx5day"),
        longest(~F.col("wet")).alias("dry_spell"), longest(F.col("wet")).alias("wet_spell"),
    )


def daily_anomalies(joined: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Each value beside its normal: the mean of the values within a week of the day's anniversaries in all other years.

    In years without a 29 February, the 28th stands for it. Every day first adds its values to the fifteen days
    around it, all variables at once. What the same day of the year got in earlier and in later years is then added
    up, so nothing is ever subtracted and a normal is as exact as a mean.
    """
    names = [f"v{i}" for i in range(len(codes))]
    days = daily_values(joined, codes).select(*PLACE, "date", *[F.col(c).alias(v) for c, v in zip(codes, names)])
    near = days.withColumn("near", F.explode(F.sequence(F.date_sub("date", NORMAL_DAYS), F.date_add("date", NORMAL_DAYS))))
    day_of_year = F.month("near") * 100 + F.dayofmonth("near")
    no_leap_day = (day_of_year == 228) & (F.month(F.date_add("near", 1)) == 3)
    near = near.withColumn("day_of_year", F.explode(F.when(no_leap_day, F.array(F.lit(228), F.lit(229))).otherwise(F.array(day_of_year))))
    own = (F.col("near") == F.col("date")) & (F.col("day_of_year") == day_of_year)
    sums = near.groupBy(*PLACE, F.year("near").alias("year"), "day_of_year").agg(
        F.max(F.when(own, F.col("date"))).alias("date"),
        *[f(v).alias(f"{v}_{name}") for v in names for name, f in (("value", lambda v: F.max(F.when(own, F.col(v)))), ("sum", F.sum), ("n", F.count))],
    )
    same_day = Window.partitionBy("location_id", "day_of_year").orderBy("year")
    earlier, later = same_day.rowsBetween(Window.unboundedPreceding, -1), same_day.rowsBetween(1, Window.unboundedFollowing)

    def others(name):
        return F.coalesce(F.sum(name).over(earlier), F.lit(0)) + F.coalesce(F.sum(name).over(later), F.lit(0))

    cells = sums.select(*PLACE, "date", *[F.struct(F.lit(c).alias("variable_code"), F.col(f"{v}_value").alias("value"), others(f"{v}_sum").alias("sum"), others(f"{v}_n").alias("n_normal")).alias(v) for c, v in zip(codes, names)])
    values = cells.where(F.col("date").isNotNull()).select(*PLACE, "date", F.inline(F.array(*names))).where(F.col("value").isNotNull())
    normal = F.when(F.col("n_normal") > 0, F.try_divide("sum", "n_normal"))
    return values.select(*PLACE, "date", "variable_code", "value", normal.alias("normal"), (F.col("value") - normal).alias("anomaly"), "n_normal")


def _seasons(days: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * days / YEAR
    return np.stack([np.ones(len(days)), np.sin(angle), np.cos(angle), np.sin(2 * angle), np.cos(2 * angle)], 1)


def forecast_week(days: np.ndarray, values: np.ndarray, issued: int) -> np.ndarray:
    """The seven days after `issued`, from the values up to it: the season's course plus what is left of the latest departure.

    The course is a least-squares fit of yearly and half-yearly waves, held back while the history is short. How
    fast a departure fades is learned from the past departures.
    """
    known = days <= issued
    days, values = days[known].astype(np.int64), values[known]
    ahead = issued + np.arange(1, FORECAST_DAYS + 1)
    if not len(days):
        return np.full(FORECAST_DAYS, FIRST_GUESS)
    x, level = _seasons(days), values.mean()
    course = np.linalg.solve(x.T @ x + np.diag([1e-6, 5, 5, 30, 30]), x.T @ (values - level))
    left = np.zeros(days[-1] - days[0] + 1)  # departures by day, 0 where there is no value
    left[days - days[0]] = values - level - x @ course
    filled = np.zeros(len(left), bool)
    filled[days - days[0]] = True
    out = level + _seasons(ahead) @ course
    for i, lag in enumerate(ahead - days[-1]):
        if lag > LONGEST_LAG:
            continue
        both = filled[:-lag] & filled[lag:]
        before, after = left[:-lag][both], left[lag:][both]
        # As if ten more pairs had been seen in which the departure faded by a fifth each day.
        prior = 10 * max(np.mean(left[filled] ** 2), 1e-9)
        out[i] += (before @ after + prior * 0.8**lag) / (before @ before + prior) * left[-1]
    return out


def forecast_temperature(joined: DataFrame) -> DataFrame:
    """Forecasts of the daily mean temperature for the week after a location's last day and for the week up to it.

    The second week shows how good the forecasts are: they use only values up to the day they are issued on,
    and `actual` holds what came. Locations without a value have no rows.
    """
    days = daily_values(joined, [MEAN]).where(F.col(MEAN).isNotNull()).select(*PLACE, F.unix_date("date").alias("day"), F.col(MEAN).alias("value"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        day, value = rows["day"].to_numpy(), rows["value"].to_numpy()
        actual = dict(zip(day.tolist(), value.tolist()))
        date = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=int(n))
        out = [
            (*rows.iloc[0][PLACE], date(issued), date(issued + i + 1), float(guess), actual.get(issued + i + 1))
            for issued in (int(day[-1]) - FORECAST_DAYS, int(day[-1]))
            for i, guess in enumerate(forecast_week(day, value, issued))
        ]
        return pd.DataFrame(out, columns=[*PLACE, "issued_on", "date", "forecast", "actual"]).astype({"actual": float})

    schema = "location_id long, city string, country string, issued_on date, date date, forecast double, actual double"
    return days.groupBy("location_id").applyInPandas(forecast, schema)
